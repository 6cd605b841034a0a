"""Merge the staged report feed and raw broker messages into one current row per payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.operators.joins import prefilter_by_batch_keys
from payloom.operators.picks import first_per_key
from payloom.sources.feeds import Feeds
from payloom.sources.messages import POSITION_COLUMNS, parse_messages
from payloom.sources.schemas import MESSAGES_SCHEMA, REPORT_BODY_SCHEMA
from payloom.sources.scratch import materialize, new_scratch_path
from payloom.sources.sizes import repartition_if_small
from payloom.sources.tables import KeyedTable

_MERGE_KEY = ["src_txn_id"]
_IS_VALID_MESSAGE = "id_is_text AND amount_is_number"

# The record that sorts highest takes precedence; "report" sorts after "message".
_PRECEDENCE_COLUMNS = ("arrived_at", "origin", "position")
_PRECEDENCE_EXPR = f"struct({', '.join(_PRECEDENCE_COLUMNS)})"


class MergedPayments:
    """Stores each payment's latest record in ``payments`` and invalid messages in ``unusable``.

    Ties on arrival time prefer reports over messages, then the higher id or position.
    Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.payments = KeyedTable(spark, f"{folder}/payments", ["src_txn_id"])
        self.unusable = KeyedTable(spark, f"{folder}/unusable", POSITION_COLUMNS)

    def merge_reports(self, reports: DataFrame) -> None:
        """Upsert staged reports. A report superseded by a message still sets ``in_feed``."""
        incoming = reports.filter("src_txn_id IS NOT NULL").selectExpr(
            *REPORT_BODY_SCHEMA.names,
            "received_at AS arrived_at",
            "'report' AS origin",
            "array(report_id) AS position",
            "true AS in_feed",
        )
        changes = self._newer(incoming)
        if self.payments.version:
            latest = incoming.groupBy(*_MERGE_KEY).agg(
                F.expr(f"max({_PRECEDENCE_EXPR}) AS offered")
            )
            in_feed_updates = (
                self.payments.read()
                .filter("NOT in_feed")
                .join(latest, _MERGE_KEY)
                .filter(f"offered < {_PRECEDENCE_EXPR}")
                .withColumn("in_feed", F.lit(True))
            )
            changes = changes.unionByName(in_feed_updates.drop("offered"))
        self.payments.upsert(changes)

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert messages with a valid payment id and amount, and quarantine the rest."""
        payload_if_invalid = F.expr(f"if({_IS_VALID_MESSAGE}, NULL, payload)")
        parsed = parse_messages(repartition_if_small(messages))
        parsed = materialize(parsed.withColumn("payload", payload_if_invalid))
        incoming = parsed.filter(_IS_VALID_MESSAGE).selectExpr(
            *REPORT_BODY_SCHEMA.names,
            "published_at AS arrived_at",
            "'message' AS origin",
            "array(msg_shard, msg_offset) AS position",
            "false AS in_feed",
        )
        self.payments.upsert(self._newer(incoming))
        self.unusable.upsert(
            parsed.filter(f"NOT ({_IS_VALID_MESSAGE})")
            .select(*MESSAGES_SCHEMA.names)
            .distinct()
        )

    def _newer(self, incoming: DataFrame) -> DataFrame:
        """Return each payment's latest incoming row if it is new or supersedes the stored row."""
        latest = first_per_key(incoming, _MERGE_KEY, *map(F.desc, _PRECEDENCE_COLUMNS))
        if not self.payments.version:
            return latest
        existing = prefilter_by_batch_keys(
            self.payments.read(), incoming, "src_txn_id"
        ).selectExpr(
            *_MERGE_KEY, f"{_PRECEDENCE_EXPR} AS held", "in_feed AS was_in_feed"
        )
        return (
            latest.join(existing, _MERGE_KEY, "left")
            .filter(f"held IS NULL OR {_PRECEDENCE_EXPR} > held")
            .withColumn("in_feed", F.greatest("in_feed", "was_in_feed"))
            .drop("held", "was_in_feed")
        )


def message_report_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each payment's latest state across both sources, flagging those in the report feed."""
    feeds = Feeds(spark, data_dir)
    merged = MergedPayments(spark, out_dir or new_scratch_path(spark, "message-merge"))
    merged.merge_reports(feeds.reports)
    merged.merge_messages(feeds.messages)
    return merged.payments.read().select(
        "src_txn_id", "origin", "arrived_at", "payment_status", "amount", "in_feed"
    )
