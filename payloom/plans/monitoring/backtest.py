"""Backtest of the large-transfer rule across candidate windows and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import ALLOWED, BLOCKED, HELD
from payloom.functions.dates import HOUR, shift_timestamp
from payloom.operators.windows import Running, with_running_aggregates
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments

WINDOW_HOURS = (1, 24, 72, 168)

_METRICS = ("flagged", "payers", "caught", "false_alarms")


def _compute_rolling_totals(
    payments: Payments, window_hours: Sequence[int]
) -> DataFrame:
    """Return one row per payment and ``window_hours``, with the payer's rolling ``total``.

    All windows share one event timeline: an entry event adds a payment to every running sum, and
    one expiry event per window subtracts it again.
    """
    running_sums = {
        f"total_{hours}": Running.sum(f"step_{hours}") for hours in window_hours
    }

    def build_event(offset_hours: int) -> Column:
        deltas = (
            (F.col("amount") * (-(hours == offset_hours) if offset_hours else 1)).alias(
                f"step_{hours}"
            )
            for hours in window_hours
        )
        event_time = shift_timestamp(ACCEPTED_AT_COLUMN, offset_hours * HOUR).alias(
            "at"
        )
        return F.struct(event_time, F.lit(not offset_hours).alias("enters"), *deltas)

    outgoing = payments.valued(
        "debtor_id", ACCEPTED_AT_COLUMN, optional=["fraud_check_action"]
    )
    events = outgoing.select(
        "debtor_id",
        "fraud_check_action",
        F.inline(F.array(*map(build_event, (0, *window_hours)))),
    )
    totals = F.map_from_arrays(F.lit(list(window_hours)), F.array(*running_sums))
    return (
        with_running_aggregates(
            events, ["debtor_id"], "at", running_sums, payments.hot("debtor_id")
        )
        .filter("enters")
        .select(
            "debtor_id",
            "fraud_check_action",
            F.explode(totals).alias("window_hours", "total"),
        )
    )


def backtest(
    payments: Payments,
    window_hours: Sequence[int] = WINDOW_HOURS,
    step: int = 1_000,
    num_steps: int = 50,
) -> DataFrame:
    """Compute alert volume and detection metrics for every window and threshold.

    Thresholds are the multiples of ``step`` up to ``step * num_steps``. A payment is flagged when
    its payer's rolling total reaches the threshold. Payments and payers are counted once, at the
    highest threshold they reach, and that small table of counts is then summed for each threshold.
    """
    action = F.col("fraud_check_action")
    level = F.expr(f"least(total div {step}, {num_steps}) AS level")
    by_level = (
        _compute_rolling_totals(payments, window_hours)
        .groupBy("window_hours", "debtor_id", level)
        .agg(
            F.count("*").alias("flagged"),
            F.count_if(action.isin(HELD, BLOCKED)).alias("caught"),
            F.count_if(action == ALLOWED).alias("false_alarms"),
        )
        .selectExpr(
            "*",
            "bigint(level = max(level) OVER (PARTITION BY window_hours, debtor_id)) AS payers",
        )
        .groupBy("window_hours", "level")
        .agg(*(F.sum(name).alias(name) for name in _METRICS))
    )
    zero_counts = payments.rows.sparkSession.range(1).select(
        F.explode(F.lit(list(window_hours))), *(F.lit(0) for _ in ("level", *_METRICS))
    )
    meets_threshold = F.col("level") * step >= F.col("threshold")
    return (
        by_level.union(zero_counts)
        .withColumn(
            "threshold",
            F.expr(f"explode(sequence({step}, {step * num_steps}, {step}))"),
        )
        .groupBy("window_hours", "threshold")
        .agg(
            *(
                F.sum(F.when(meets_threshold, F.col(name)).otherwise(0)).alias(name)
                for name in _METRICS
            ),
            F.sum(F.when(meets_threshold, 0).otherwise(F.col("caught"))).alias(
                "missed"
            ),
        )
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts, detected fraud and missed fraud for each candidate threshold and window."""
    return backtest(Payments.from_folder(spark, data_dir))
