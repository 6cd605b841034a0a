"""Streaming jobs that ingest broker messages into staging and enrich the staged reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.plans.enrichment.records import enrich
from payloom.plans.enrichment.rules import LEDGER_INPUT_FIELDS
from payloom.sources.feeds import Feeds
from payloom.sources.messages import POSITION_COLUMNS, parse_messages
from payloom.sources.schemas import MESSAGES_SCHEMA, REPORT_BODY_SCHEMA
from payloom.sources.scratch import materialize
from payloom.sources.sizes import repartition_if_small
from payloom.sources.tables import StoredTable
from payloom.streaming.bookings import BookingIndex
from payloom.streaming.job import StreamJob, append_idempotent
from payloom.streaming.repeats import without_repeats

_VALIDATION_EXPR = """CASE WHEN NOT is_object THEN 'malformed'
                   WHEN NOT amount_is_number THEN 'bad_amount'
                   WHEN NOT time_is_readable THEN 'bad_time'
                   ELSE 'ok' END"""


class MessageIngest(StreamJob):
    """Deduplicates by broker position, then stages valid messages and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = StoredTable(spark, f"{self.folder}/quarantine")

    def open_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/staging")

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed_df = parse_messages(without_repeats(stream, *POSITION_COLUMNS))
        validated_df = parsed_df.withColumn("verdict", F.expr(_VALIDATION_EXPR))
        return validated_df.withColumn(
            "payload", F.expr("if(verdict = 'ok', NULL, payload)")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        invalid_df = batch_df.filter("verdict <> 'ok'").select(
            *MESSAGES_SCHEMA.names, "verdict"
        )
        valid_df = batch_df.filter("verdict = 'ok'").select(
            *POSITION_COLUMNS, "published_at", *REPORT_BODY_SCHEMA.names
        )
        append_idempotent(self.quarantine, invalid_df, batch_id)
        append_idempotent(self.table, valid_df, batch_id)

    def result(self) -> DataFrame:
        """Return each broker position with its validation result, plus report fields if ``ok``."""
        quarantined_df = self.quarantine.read().select(*POSITION_COLUMNS, "verdict")
        staged_df = self.table.read().withColumn("verdict", F.lit("ok"))
        return staged_df.unionByName(quarantined_df, allowMissingColumns=True)


class ContinuousEnrichment(StreamJob):
    """Enriches incoming reports and appends the records. ``processing_date`` defaults to today."""

    def __init__(
        self,
        feeds: Feeds,
        folder: str | None = None,
        processing_date: date | None = None,
    ):
        super().__init__(feeds.spark, folder)
        self.feeds = feeds
        self.processing_date = processing_date
        self.index = BookingIndex(feeds, f"{self.folder}/bookings", LEDGER_INPUT_FIELDS)

    def open_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/records")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bookings_df = self.index.bookings_for(batch_df)
        ref_codes_df = self.feeds.read("ref_codes")
        enriched_df = enrich(
            repartition_if_small(batch_df),
            bookings_df,
            ref_codes_df,
            self.processing_date,
            ["report_id"],
        )
        append_idempotent(self.table, enriched_df, batch_id)


def stream_message_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest broker messages and return each one's validation result and main report fields."""
    messages = Feeds(spark, data_dir).stream("report_messages")
    validated_df = MessageIngest(spark, out_dir).catch_up(messages)
    return validated_df.select(
        *POSITION_COLUMNS,
        "verdict",
        "src_txn_id",
        "acceptance_date_time",
        "amount",
        "creditor_memo",
    )


def stream_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Enrich the report stream and return the main fields of the stored records."""
    feeds = Feeds(spark, data_dir)
    enriched_df = ContinuousEnrichment(feeds, out_dir, day).catch_up(
        feeds.stream("payment_reports")
    )
    return enriched_df.select(
        "report_id", "posting_date", "card_number", "cust1_bank_name"
    )
