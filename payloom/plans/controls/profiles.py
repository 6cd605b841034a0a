"""Column profiling and drift detection for the report feed and the enriched records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.config import UNKNOWN
from payloom.functions.dates import posting_week
from payloom.plans.enrichment.records import enriched_transactions
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.feeds import Feeds

DRIFT_FIELDS = (
    "currency",
    "transaction_type",
    "fraud_check_action",
    "instructing_agent_fi",
)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts, the maximum length and the most frequent value of each string column.

    All columns are profiled in one scan, and only distinct values are shuffled.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(F.posexplode(F.array(*string_cols)).alias("column", "value"))
    value_counts = unpivoted.groupBy("column", "value").count()
    # Ensure each column has an output row even if the input is empty.
    zero_counts = df.sparkSession.range(len(string_cols), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    most_frequent = F.min(
        F.expr("if(value IS NULL, NULL, struct(-count AS rank, value))")
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(trim(value) = '', count, 0)) AS blank_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_rows"),
        )
        .select(F.lit(string_cols)[F.col("column")].alias("column_name"), "*")
        .drop("column")
    )


def compute_field_completeness(records: DataFrame) -> DataFrame:
    """Count the records in which each field is populated, missing (null), blank or an unknown code."""
    string_exprs = (
        name if dtype == "string" else f"if({name} IS NULL, NULL, '{dtype}')"
        for name, dtype in records.dtypes
    )
    return (
        records.selectExpr(
            f"posexplode(array({', '.join(string_exprs)})) AS (number, value)"
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("value")).alias("missing"),
            F.count_if(F.trim("value") == "").alias("blank"),
            F.count_if(F.col("value") == UNKNOWN).alias("unknown"),
        )
        .withColumn("field", F.lit(records.columns)[F.col("number")])
        .withColumn("filled", F.expr("records - missing - blank - unknown"))
        .select("field", "records", "filled", "missing", "blank", "unknown")
    )


def compute_weekly_drift(payments: Payments) -> DataFrame:
    """Measure how far each feature's weekly distribution drifts from its baseline over all weeks.

    The features (``aspect``) are ``DRIFT_FIELDS`` and the amount's digit count. ``shift`` is the total
    variation distance: the share of the week's payments that would have to change to match the
    baseline. ``grown_value`` is the value whose share most exceeds its baseline share.
    """
    features = {name: F.col(name) for name in DRIFT_FIELDS}
    features["amount_digits"] = F.length(F.floor("amount").cast("string")).cast(
        "string"
    )
    feature_map = F.map_from_arrays(F.lit(list(features)), F.array(*features.values()))
    value_counts = (
        payments.valued(ACCEPTED_AT_COLUMN, optional=DRIFT_FIELDS)
        .select(
            posting_week().alias("week_start"),
            F.explode(feature_map).alias("aspect", "value"),
        )
        .groupBy("week_start", "aspect", "value")
        .count()
    )
    # The broadcast table and each window partition have at most one row per week and feature.
    weekly_totals = value_counts.groupBy("week_start", "aspect").agg(
        F.sum("count").alias("payments")
    )
    weekly_totals = weekly_totals.withColumn(
        "all_payments", F.sum("payments").over(Window.partitionBy("aspect"))
    )
    baseline_count = F.sum("count").over(Window.partitionBy("aspect", "value"))
    return (
        value_counts.withColumn("usual_count", baseline_count)
        .join(F.broadcast(weekly_totals), ["week_start", "aspect"])
        .withColumn("excess", F.expr("count / payments - usual_count / all_payments"))
        .groupBy("week_start", "aspect", "payments")
        .agg(
            F.sum(F.greatest("excess", F.lit(0.0))).alias("shift"),
            F.max_by("value", F.struct("excess", "value")).alias("grown_value"),
        )
    )


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the report feed."""
    return profile_text_columns(Feeds(spark, data_dir).reports)


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each of the 64 enriched fields that monitoring consumes."""
    return compute_field_completeness(enriched_transactions(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly payment distribution drift to show when thresholds and models need review."""
    return compute_weekly_drift(Payments.from_folder(spark, data_dir))
