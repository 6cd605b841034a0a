"""Payment amount and velocity rules. Amounts are compared without currency conversion."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.config import REPORTING_LIMIT
from payloom.functions.dates import DAY, MICROSECOND, posting_date
from payloom.functions.money import TOTAL_TYPE, total
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import sessionize, with_trailing_totals
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.scratch import materialize


def large_transfers(
    payments: Payments, limit: int = REPORTING_LIMIT, lookback: timedelta = DAY
) -> DataFrame:
    """Flag payments where the payer's rolling total is at least ``limit``.

    The window includes the current payment and excludes payments exactly ``lookback`` earlier.
    """
    outgoing = payments.valued("debtor_id", ACCEPTED_AT_COLUMN)
    window_bounds = (timedelta(), lookback - MICROSECOND)
    return (
        with_trailing_totals(
            outgoing,
            outgoing,
            "debtor_id",
            ACCEPTED_AT_COLUMN,
            window_bounds,
            payments.hot("debtor_id"),
        )
        .filter(F.col("recent_amount") >= limit)
        .selectExpr(
            "src_txn_id",
            "debtor_id",
            ACCEPTED_AT_COLUMN,
            "recent_events AS window_payments",
            "recent_amount AS window_amount",
        )
    )


def detect_structuring(
    payments: Payments,
    min_amount: int = 9_000,
    limit: int = REPORTING_LIMIT,
    max_gap: timedelta = timedelta(hours=72),
    min_payments: int = 3,
) -> DataFrame:
    """Find sessions of a payer's payments just under ``limit``, with gaps of up to ``max_gap``."""
    is_near_limit = (F.col("amount") >= min_amount) & (F.col("amount") < limit)
    outgoing = payments.valued(
        "debtor_id", ACCEPTED_AT_COLUMN, optional=["creditor_id"]
    ).filter(is_near_limit)
    hot_keys = find_hot_keys(payments.source.filter(is_near_limit), "debtor_id")
    return (
        sessionize(
            materialize(outgoing) if hot_keys else outgoing,
            "debtor_id",
            ACCEPTED_AT_COLUMN,
            max_gap,
            hot_keys,
        )
        .groupBy("debtor_id", "started_at")
        .agg(
            F.max(ACCEPTED_AT_COLUMN).alias("ended_at"),
            F.count("*").alias("payments"),
            total("amount").alias("total_amount"),
            F.count_distinct("creditor_id").alias("payees"),
        )
        .filter(F.col("payments") >= min_payments)
    )


def detect_pass_through(
    payments: Payments,
    min_amount: int = 1_000,
    min_share: Decimal = Decimal("0.8"),
    lookback: timedelta = DAY,
) -> DataFrame:
    """Flag payments of ``min_share`` to 100% of the account's inflow over the last ``lookback``."""
    transfers = payments.between_accounts()
    outgoing = transfers.filter(F.col("amount") >= min_amount).drop("creditor_account")
    incoming = transfers.selectExpr(
        "creditor_account AS debtor_account", ACCEPTED_AT_COLUMN, "amount"
    )
    hot_keys = payments.hot("debtor_account") | payments.hot("creditor_account")
    inflow_amount = F.col("recent_amount")
    return (
        with_trailing_totals(
            outgoing,
            incoming,
            "debtor_account",
            ACCEPTED_AT_COLUMN,
            (MICROSECOND, lookback),
            hot_keys,
        )
        .filter(F.col("amount").between(inflow_amount * min_share, inflow_amount))
        .selectExpr(
            "src_txn_id",
            "debtor_account",
            "amount",
            "recent_events AS inflows",
            "recent_amount AS inflow_amount",
        )
    )


def spikes(
    payments: Payments, factor: int = 5, history_days: int = 90, min_history: int = 5
) -> DataFrame:
    """Flag payments of at least ``factor`` times the payer's mean over the preceding posting dates.

    The history is pre-aggregated to one row per payer and day. Only days whose largest payment is
    a spike are joined back to their payments.
    """
    payer_day_keys = ("debtor_id", "posting_date")
    outgoing = payments.valued("debtor_id", ACCEPTED_AT_COLUMN).withColumn(
        "posting_date", posting_date()
    )
    history_window = Window.partitionBy("debtor_id").orderBy(
        F.unix_date("posting_date")
    )
    history_window = history_window.rangeBetween(-history_days, -1)
    is_spike = (
        F.col("amount") * F.col("history_payments") >= F.col("history_amount") * factor
    )
    spike_days = (
        outgoing.groupBy(*payer_day_keys)
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("amount"),
        )
        .select(
            *payer_day_keys,
            "amount",
            F.sum("payments").over(history_window).alias("history_payments"),
            F.sum("total")
            .over(history_window)
            .cast(TOTAL_TYPE)
            .alias("history_amount"),
        )
        .filter((F.col("history_payments") >= min_history) & is_spike)
        .drop("amount")
    )
    hot_keys = payments.hot("debtor_id", posting_date().alias("posting_date"))
    return (
        salted_join(outgoing, spike_days, payer_day_keys, hot_left=hot_keys)
        .filter(is_spike)
        .select(
            "src_txn_id",
            *payer_day_keys,
            "amount",
            "history_payments",
            "history_amount",
        )
    )


def large_transfers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments where the payer's rolling 24-hour total reaches the reporting limit."""
    return large_transfers(Payments.from_folder(spark, data_dir))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per session of three or more payments just under the reporting limit."""
    return detect_structuring(Payments.from_folder(spark, data_dir))


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that forward 80% to 100% of the account's inflow over the last 24 hours."""
    return detect_pass_through(Payments.from_folder(spark, data_dir))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments of at least five times the payer's 90-day mean."""
    return spikes(Payments.from_folder(spark, data_dir))
