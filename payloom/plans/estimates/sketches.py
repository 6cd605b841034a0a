"""Distinct counts, percentiles and heavy hitters estimated from mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import posting_date
from payloom.functions.money import is_finite
from payloom.plans.payments import Payments
from payloom.sources.feeds import Feeds
from payloom.sources.parquet import write_and_read_back
from payloom.sources.scratch import new_scratch_path

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# Rank error is at most 1/5,000 of the group size.
QUANTILE_ACCURACY = 5_000

# Count error is at most 3.5/16,384 of the row count, about 0.02%.
MAX_TRACKED_ITEMS = 10_000

# Partial sketches are merged into this many groups first, so no single task merges them all.
MERGE_GROUPS = 256

KEY_FIELDS = ("debtor_account", "creditor_account", "creditor_ip_address")


def daily_payer_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of payer ids per receiving bank and posting date."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("debtor_id"), HLL_PRECISION)
    return (
        reports.dropna(
            subset=["instructed_agent_fi", "debtor_id", "acceptance_date_time"]
        )
        .groupBy("instructed_agent_fi", posting_date().alias("posting_date"))
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per bank and month; a null ``month_start`` marks the bank total."""
    periods = F.explode(F.array(F.trunc("posting_date", "month"), F.lit(None)))
    return (
        sketches.withColumn("month_start", periods)
        .groupBy("instructed_agent_fi", "month_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("payers"))
    )


def estimate_amount_quantiles(payments: Payments) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per currency and transaction type."""
    group_cols = ("currency", "transaction_type")
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        payments.rows.filter(is_finite("amount"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("payments"), quantiles.alias("q"))
        .selectExpr(
            *group_cols, "payments", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each field's non-null rows.

    The threshold is lowered by 10%, well beyond the sketch's error, to avoid false negatives. A
    single scan builds frequent-item sketches, and only the sketches are shuffled.
    """
    threshold = 0.9 * min_share
    sketch = F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS})")
    merged_sketch = F.expr(f"approx_top_k_combine(top, {MAX_TRACKED_ITEMS})")
    return (
        df.unpivot([], list(fields), "field", "value")
        .filter("value IS NOT NULL")
        .withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("field", "part")
        .agg(F.count("*").alias("n"), sketch.alias("top"))
        .groupBy("field")
        .agg(F.sum("n").alias("n"), merged_sketch.alias("top"))
        .selectExpr(
            "field", "n", f"inline(approx_top_k_estimate(top, {ceil(2 / threshold)}))"
        )
        .filter(F.col("count") >= F.col("n") * threshold)
        .selectExpr("field", "item AS value", "count AS estimated_rows")
    )


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily payer sketches, then estimate monthly and overall distinct payers from them."""
    sketches = daily_payer_sketches(Feeds(spark, data_dir).reports)
    path = (
        f"{out_dir or new_scratch_path(spark, 'payer-sketches')}/daily_payer_sketches"
    )
    return estimate_distinct_payers(write_and_read_back(sketches, path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount percentiles by currency and type, for setting thresholds."""
    return estimate_amount_quantiles(Payments.from_folder(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and IP addresses that each make up about 0.5% or more of the feed."""
    return find_heavy_hitters(Feeds(spark, data_dir).reports, KEY_FIELDS)
