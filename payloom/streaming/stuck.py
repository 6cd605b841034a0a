"""Alerts on payments that stay open for too long."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import OPEN_STATUSES
from payloom.functions.dates import HOUR, to_micros
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize
from payloom.sources.tables import KeyedTable, StoredTable
from payloom.streaming.job import StreamJob, is_batch_pending

_PAYMENT_KEY = "src_txn_id"


class StuckPayments(StreamJob):
    """Maintain an alert for each payment with no final status within ``patience`` of opening.

    Stream time is the maximum ``received_at`` seen so far. Open payments that are not yet overdue
    are stored in a small state table that every micro-batch scans, so an alert can fire without a
    new report for that payment. The alert is retracted if a late-arriving report shows that the
    payment was resolved in time.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        patience: timedelta = HOUR,
    ):
        super().__init__(spark, output_dir)
        self.patience = patience
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", [_PAYMENT_KEY])

    def open_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/waiting")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        received_at = F.col("received_at")
        is_open = F.col("payment_status").isin(*OPEN_STATUSES)
        # Keep reports with a null ID or status, because they also advance stream time.
        return stream_df.groupBy(_PAYMENT_KEY).agg(
            F.min(F.when(is_open, received_at)).alias("opened_at"),
            F.min(F.when(~is_open, received_at)).alias("resolved_at"),
            F.max(F.unix_micros(received_at)).alias("last_seen"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        max_last_seen = F.greatest(
            F.max("last_seen"), F.lit(self.table.progress.get("now"))
        )
        stream_time = batch_df.agg(max_last_seen).first()[0]

        updates_df = batch_df.dropna(subset=[_PAYMENT_KEY, "opened_at"]).drop(
            "last_seen"
        )
        payments_df = updates_df
        if self.table.version:
            payments_df = updates_df.unionByName(
                self.table.read().join(updates_df, _PAYMENT_KEY, "anti")
            )
        deadline = F.unix_micros("opened_at") + to_micros(self.patience)
        is_overdue = (
            F.coalesce(F.unix_micros("resolved_at"), F.lit(stream_time)) > deadline
        )

        if is_batch_pending(self.alerts, batch_id):
            retracted_df = None
            if self.alerts.version:
                retracted_df = self.alerts.read().join(
                    updates_df.filter(~is_overdue), _PAYMENT_KEY, "semi"
                )
            self.alerts.upsert(
                payments_df.filter(is_overdue), retracted_df, batch_id=batch_id
            )
        pending_df = payments_df.filter(F.isnull("resolved_at") & ~is_overdue)
        self.table.replace(pending_df, batch_id=batch_id, now=stream_time)

    def result(self) -> DataFrame:
        """Return the current alerts; ``resolved_at`` is set once a final status has arrived."""
        return self.alerts.read()


def stream_stuck_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the report stream and return payments with no final status an hour after opening."""
    return StuckPayments(spark, out_dir).catch_up(
        Feeds(spark, data_dir).stream("payment_reports")
    )
