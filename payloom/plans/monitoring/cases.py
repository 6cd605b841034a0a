"""Consolidation of per-rule alerts into one case per member and week."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import posting_week
from payloom.plans.monitoring.amounts import large_transfers, spikes, detect_structuring
from payloom.plans.monitoring.behaviour import funnels
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.scratch import materialize


def build_weekly_cases(payments: Payments) -> DataFrame:
    """Count alerts by rule, and distinct ``rules`` triggered, for each alerted member and week.

    A structuring session counts in the week in which it ends. Payments are materialized so that
    the rules share one scan of the reports.
    """
    columns = ("src_txn_id", "debtor_id", "creditor_id", ACCEPTED_AT_COLUMN, "amount")
    materialized = Payments.from_table(materialize(payments.rows.select(*columns)))
    alerts = {
        "large_transfers": large_transfers(materialized).select(
            "debtor_id", posting_week()
        ),
        "structuring": detect_structuring(materialized).select(
            "debtor_id", posting_week("ended_at")
        ),
        "spikes": spikes(materialized).select(
            "debtor_id", F.trunc("posting_date", "week")
        ),
        "funnels": funnels(materialized).select("creditor_id", "week_start"),
    }
    labelled_alerts = (
        rule_alerts.toDF("member_id", "week_start").withColumn("rule", F.lit(rule))
        for rule, rule_alerts in alerts.items()
    )
    return (
        reduce(DataFrame.union, labelled_alerts)
        .groupBy("member_id", "week_start")
        .agg(*(F.count_if(F.col("rule") == rule).alias(rule) for rule in alerts))
        .withColumn("rules", sum((F.col(rule) > 0).cast("int") for rule in alerts))
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases to investigate by member and week, with the number of rules triggered."""
    return build_weekly_cases(Payments.from_folder(spark, data_dir))
