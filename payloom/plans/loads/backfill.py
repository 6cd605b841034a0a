"""Backfill of late-arriving reports into the date-partitioned table of current payments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import posting_date
from payloom.operators.joins import prefilter_by_batch_keys
from payloom.plans.payments import latest_reports
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize, new_scratch_path
from payloom.sources.tables import StoredTable

DEFAULT_INITIAL_LOAD_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)


def open_payments_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table holding each payment's latest report, partitioned by posting date."""
    return StoredTable(spark, path, partition_by="posting_date")


def upsert_reports(table: StoredTable, reports: DataFrame) -> None:
    """Run the initial load, or upsert the reports that are newer than the stored ones.

    A correction may change a payment's posting date, so both its old and new partitions are
    rewritten. Other partitions are untouched, and a batch with no newer reports writes nothing.
    """
    incoming = latest_reports(reports).withColumn("posting_date", posting_date())
    if not table.version:
        table.append(incoming)
        return

    existing = prefilter_by_batch_keys(table.read(), reports, "src_txn_id").selectExpr(
        "src_txn_id", "report_id AS held_id", "posting_date AS held_on"
    )
    upserts = materialize(
        incoming.join(existing, "src_txn_id", "left").filter(
            "held_id IS NULL OR report_id > held_id"
        )
    )
    dates_expr = (
        "if(held_id IS NULL, array(posting_date), array(posting_date, held_on))"
    )
    if affected_dates := {
        day
        for (day,) in upserts.selectExpr(f"explode({dates_expr})").distinct().collect()
    }:
        unchanged = table.read(affected_dates).join(
            upserts.select("src_txn_id"), "src_txn_id", "anti"
        )
        merged = unchanged.unionByName(upserts.drop("held_id", "held_on"))
        table.replace(merged.selectExpr(*incoming.columns), affected_dates)


def diff_snapshots_by_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the reports in each snapshot, and those added and removed, per posting date."""
    key_cols = ("posting_date", "report_id")
    deltas = before.selectExpr(*key_cols, "-1 AS move").union(
        after.selectExpr(*key_cols, "1 AS move")
    )
    return (
        deltas.groupBy(*key_cols)
        .agg(F.sum("move").alias("move"))
        .groupBy("posting_date")
        .agg(
            F.expr("count_if(move <= 0) AS rows_before"),
            F.expr("count_if(move > 0) AS rows_added"),
            F.expr("count_if(move < 0) AS rows_removed"),
            F.expr("count_if(move >= 0) AS rows_after"),
        )
    )


def late_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_load_cutoff: datetime = DEFAULT_INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load reports received before the cutoff, upsert later ones and return the diff by date."""
    reports = Feeds(spark, data_dir).reports
    table = open_payments_table(
        spark, f"{out_dir or new_scratch_path(spark, 'backfill')}/payments"
    )
    if not table.version:
        upsert_reports(
            table, reports.filter(F.col("received_at") < initial_load_cutoff)
        )
    before = table.read()
    upsert_reports(table, reports.filter(F.col("received_at") >= initial_load_cutoff))
    return diff_snapshots_by_date(before, table.read())
