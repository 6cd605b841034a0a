"""Reproducible stratified sampling for audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import posting_month
from payloom.operators.picks import top_per_key
from payloom.plans.payments import Payments

_STRATUM_COLUMNS = ("month_start", "fraud_check_action")


def draw_stratified_sample(
    payments: Payments, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` payments per month and fraud check outcome, with sample weights.

    Payments with the lowest seeded id hashes are selected, so the sample is independent of the
    feed's row order and partitioning.
    """
    population = payments.rows.withColumn("month_start", posting_month()).select(
        "src_txn_id", *_STRATUM_COLUMNS
    )
    sample_hash = F.xxhash64(F.lit(seed), "src_txn_id")
    sampled = top_per_key(
        population, _STRATUM_COLUMNS, sample_hash, "src_txn_id", count=per_stratum
    )
    # Each window partition holds only the stratum's sampled payments and one row with its size.
    stratum_counts = population.groupBy(*_STRATUM_COLUMNS).count()
    stratum_size = F.max("count").over(Window.partitionBy(*_STRATUM_COLUMNS))
    return (
        sampled.unionByName(stratum_counts, allowMissingColumns=True)
        .select("src_txn_id", *_STRATUM_COLUMNS, stratum_size.alias("stratum_payments"))
        .filter("src_txn_id IS NOT NULL")
        .withColumn(
            "weight",
            F.expr(f"stratum_payments / least(stratum_payments, {per_stratum})"),
        )
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of up to 25 payments per month and fraud check outcome."""
    return draw_stratified_sample(Payments.from_folder(spark, data_dir))
