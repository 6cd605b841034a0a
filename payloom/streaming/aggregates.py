"""Stateful streaming aggregations. Each micro-batch upserts only the rows that changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import BLOCKED, HELD
from payloom.functions.dates import HOUR, period_start
from payloom.functions.money import round_to_cents, total
from payloom.sources.feeds import Feeds
from payloom.sources.tables import KeyedTable
from payloom.streaming.job import StreamJob
from payloom.streaming.repeats import without_repeats

_EVENT_TIME_COLUMN = "acceptance_date_time"


class _UpsertStreamJob(StreamJob):
    output_mode = "update"
    name: str
    keys: tuple[str, ...]

    def open_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{self.name}", self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id=batch_id)


class CurrentPayments(_UpsertStreamJob):
    """Tracks each payment's state by highest report ID, regardless of order or duplicates."""

    name, keys = "current_payments", ("src_txn_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        state = F.struct(
            "report_id", "payment_status", "creditor_account", "amount"
        ).alias("state")
        return (
            stream.filter("src_txn_id IS NOT NULL")
            .select("src_txn_id", "report_id", "received_at", state)
            .transform(without_repeats, "report_id")
            .groupBy(*self.keys)
            .agg(
                F.max("state").alias("latest"),
                F.min("received_at").alias("first_received"),
                F.count("*").alias("reports"),
            )
            .select(*self.keys, "latest.*", "first_received", "reports")
        )


class HourlyTotals(_UpsertStreamJob):
    """Aggregates reports, fraud flags and amounts by acceptance hour, sending bank and currency."""

    name, keys = "hourly_totals", ("hour_start", "instructing_agent_fi", "currency")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(F.isnotnull(_EVENT_TIME_COLUMN))
            .withColumn("hour_start", period_start(_EVENT_TIME_COLUMN, HOUR))
            .select("report_id", *self.keys, "fraud_check_action", "amount")
            .transform(without_repeats, "report_id")
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("reports"),
                F.count_if(F.col("fraud_check_action").isin(HELD, BLOCKED)).alias(
                    "flagged"
                ),
                total(round_to_cents("amount")).alias("total_amount"),
            )
        )


class VelocityAlerts(_UpsertStreamJob):
    """Flags sliding windows in which a payer made at least ``min_payments`` distinct payments."""

    name, keys = "velocity_alerts", ("debtor_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_payments: int = 5,
        length: timedelta = timedelta(minutes=30),
        slide: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.min_payments = min_payments
        self.length = length
        self.slide = slide

    def transform(self, stream: DataFrame) -> DataFrame:
        durations = (
            f"{duration.total_seconds()} seconds"
            for duration in (self.length, self.slide)
        )
        return (
            stream.dropna(subset=["debtor_id", "src_txn_id", _EVENT_TIME_COLUMN])
            .select(
                "debtor_id",
                F.window(_EVENT_TIME_COLUMN, *durations).start.alias("window_start"),
                "src_txn_id",
            )
            .transform(without_repeats, *self.keys, "src_txn_id")
            .groupBy(*self.keys)
            .agg(F.count("*").alias("payments"))
            .filter(F.col("payments") >= self.min_payments)
        )


def stream_current_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the report stream and return the current state of every payment."""
    reports = Feeds(spark, data_dir).stream("payment_reports")
    return CurrentPayments(spark, out_dir).catch_up(reports)


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly totals from the report stream, deduplicated and updated for late reports."""
    return HourlyTotals(spark, out_dir).catch_up(
        Feeds(spark, data_dir).stream("payment_reports")
    )


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the report stream and flag payers with five or more payments in 30 minutes."""
    return VelocityAlerts(spark, out_dir).catch_up(
        Feeds(spark, data_dir).stream("payment_reports")
    )
