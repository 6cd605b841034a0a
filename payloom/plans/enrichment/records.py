"""Enrichment job that transforms payment reports into 64-field transaction records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.errors import ControlTotalError
from payloom.functions.dates import posting_date, utc_date
from payloom.plans.enrichment.codes import (
    join_ref_codes,
    add_bank_names_point_in_time,
    add_source_system_code,
)
from payloom.plans.enrichment.ledger import (
    find_hot_report_keys,
    join_earliest_booking,
    join_ledger,
)
from payloom.plans.enrichment.rules import LEDGER_INPUT_FIELDS, build_record_columns
from payloom.plans.payments import latest_reports
from payloom.sources.feeds import Feeds
from payloom.sources.parquet import write_and_read_back
from payloom.sources.schemas import LEDGER_SCHEMA
from payloom.sources.scratch import new_scratch_path


def enrich(
    reports: DataFrame,
    ledger: DataFrame,
    codes: DataFrame,
    processing_date: date | Column | None = None,
    keep: Sequence[str] = (),
    incremental: bool = False,
) -> DataFrame:
    """Build one record per combination of report, matching booking and matching code row.

    Both joins are left joins: unmatched reports still yield a record and multiple matches fan out.
    ``processing_date`` is a date or an expression over the report and defaults to today in UTC.
    The report columns in ``keep`` are prepended to the record's fields. ``incremental`` speeds up
    batches that match only a small part of the ledger.
    """
    date_col = (
        utc_date(F.current_timestamp())
        if processing_date is None
        else F.lit(processing_date)
    )
    with_bookings = join_ledger(reports, ledger, LEDGER_INPUT_FIELDS, incremental)
    with_codes = join_ref_codes(
        with_bookings.withColumn("processing_date", date_col), codes
    )
    return with_codes.select(*keep, *build_record_columns(*LEDGER_SCHEMA.names))


def enrich_payments(
    reports: DataFrame, ledger: DataFrame, codes: DataFrame, processing_date: date
) -> DataFrame:
    """Build exactly one record per payment, with ``src_txn_id`` and ``report_id`` prepended.

    Each record uses the payment's latest report and earliest booking. Payer and payee bank names
    are looked up as of the posting date.
    """
    payments = latest_reports(reports)
    enriched = join_earliest_booking(
        payments, ledger, LEDGER_INPUT_FIELDS, find_hot_report_keys(reports)
    )
    enriched = add_bank_names_point_in_time(enriched, codes, posting_date())
    enriched = add_source_system_code(enriched, codes, processing_date)
    lookup_field_map = {
        "cust1_bank_name": "cust1_bank_name",
        "cust2_bank_name": "cust2_bank_name",
        "instrg_agent_clearing_system": "cust1_bank_name",
        "source_system_cd": "source_system_cd",
    }
    records = enriched.withColumn("processing_date", F.lit(processing_date)).select(
        "src_txn_id",
        "report_id",
        *(F.col(source).alias(name) for name, source in lookup_field_map.items()),
        *build_record_columns(
            *(name for name in LEDGER_SCHEMA.names if name not in lookup_field_map)
        ),
    )
    return records.selectExpr("src_txn_id", "report_id", *LEDGER_SCHEMA.names)


def write_payment_records(feeds: Feeds, path: str, processing_date: date) -> DataFrame:
    """Write one record per payment, partitioned by posting date, and reconcile the row count."""
    records = enrich_payments(feeds.reports, feeds.ledger, feeds.codes, processing_date)
    written = write_and_read_back(records, path, partition_by="posting_date")
    payment_count = feeds.reports.select(F.count_distinct("src_txn_id")).first()[0]
    if (written_count := written.count()) != payment_count:
        raise ControlTotalError(
            f"{written_count} records were written for {payment_count} payments"
        )
    return written


def enriched_transactions(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return the enriched transaction records for all reports in the feed."""
    feeds = Feeds(spark, data_dir)
    return feeds.reports.transform(enrich, feeds.ledger, feeds.codes, day)


def payment_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Write one record per payment and return the ids, dates and bank names."""
    out_dir = out_dir or new_scratch_path(spark, "payment-records")
    return write_payment_records(
        Feeds(spark, data_dir), f"{out_dir}/records", day
    ).select(
        "src_txn_id",
        "report_id",
        "execution_local_date_time",
        "posting_date",
        "cust1_bank_name",
        "cust2_bank_name",
    )
