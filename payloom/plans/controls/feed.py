"""Completeness and timeliness checks for the report feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import DAY, posting_date, seconds_between
from payloom.functions.keys import direction_code
from payloom.functions.money import round_to_cents, total
from payloom.operators.picks import first_per_key
from payloom.sources.feeds import Feeds


def compute_control_totals(reports: DataFrame) -> DataFrame:
    """Compute row, report, payment and amount totals at the ``detail``, ``day`` and ``all`` levels.

    A payment whose reports differ in date or currency counts once in each group it appears in.
    """
    detail_cols = ["posting_date", "currency", "cr_dr_code"]
    # Duplicates of a report fall in one group, so report counts are additive after deduplication.
    deduplicated = reports.groupBy(
        "report_id",
        "src_txn_id",
        posting_date().alias("posting_date"),
        "currency",
        direction_code().alias("cr_dr_code"),
    ).agg(F.count("*").alias("copies"), F.sum(round_to_cents("amount")).alias("amount"))
    metrics = [
        F.coalesce(F.sum("copies"), F.lit(0)).alias("report_rows"),
        F.count("*").alias("reports"),
        F.count_distinct("src_txn_id").alias("payments"),
        total("amount").alias("total_amount"),
    ]
    level = F.when(F.grouping_id() == 0, "detail").otherwise("day").alias("level")
    daily_totals = deduplicated.groupingSets(
        [detail_cols, ["posting_date"]], *detail_cols
    ).agg(level, *metrics)
    # Unlike an empty grouping set, a global aggregate returns a row even for an empty feed.
    grand_total = deduplicated.agg(F.lit("all").alias("level"), *metrics)
    return daily_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *detail_cols, "report_rows", "reports", "payments", "total_amount"
    )


def compute_arrival_lags(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag in seconds to a payment's first report, per posting date.

    Ranks come from a histogram with one-second buckets, which avoids sorting a date's payments.
    """
    report_lags = reports.filter(
        "src_txn_id IS NOT NULL AND acceptance_date_time IS NOT NULL"
    ).select(
        "src_txn_id",
        "report_id",
        posting_date().alias("posting_date"),
        seconds_between("acceptance_date_time", "received_at").alias("lag"),
    )
    first_reports = first_per_key(report_lags, ["src_txn_id"], "report_id")
    window = Window.partitionBy("posting_date").orderBy("lag")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        first_reports.groupBy("posting_date", "lag")
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(window),
                "n": F.sum("count").over(unbounded_window),
            }
        )
        .groupBy("posting_date")
        .agg(
            F.expr("max(n) AS payments"),
            F.expr("min(lag) FILTER (WHERE 2 * rank >= n) AS median_lag"),
            F.expr("min(lag) FILTER (WHERE 100 * rank >= 99 * n) AS p99_lag"),
            F.expr("max(lag) AS max_lag"),
            F.expr(f"sum(if(lag > {DAY.total_seconds():.0f}, count, 0)) AS late"),
            F.expr("sum(if(lag < 0, count, 0)) AS early"),
        )
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by posting date, currency and direction to reconcile against the sender's."""
    return compute_control_totals(Feeds(spark, data_dir).reports)


def report_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment arrival lag per posting date to determine when a day can be closed."""
    return compute_arrival_lags(Feeds(spark, data_dir).reports)
