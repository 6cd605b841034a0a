"""Behavioural rules that detect changes in counterparties, payment timing and devices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.config import SHORT_DEBIT
from payloom.functions.accounts import is_proper
from payloom.functions.dates import (
    MICROSECOND,
    to_micros,
    micros_between,
    posting_date,
    posting_week,
    seconds_between,
    shift_timestamp,
)
from payloom.functions.money import round_to_cents, total
from payloom.operators.skew import find_hot_keys
from payloom.operators.windows import Running, with_running_aggregates, with_sequence
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.feeds import Feeds


def funnels(payments: Payments, min_new_payers: int = 5) -> DataFrame:
    """Flag payees with at least ``min_new_payers`` first-time payers in a week starting Monday."""
    pair_window = Window.partitionBy("creditor_id", "debtor_id")
    return (
        payments.between_members(ACCEPTED_AT_COLUMN)
        .groupBy("creditor_id", "debtor_id", posting_week().alias("week_start"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "is_new", F.col("week_start") == F.min("week_start").over(pair_window)
        )
        .groupBy("creditor_id", "week_start")
        .agg(
            F.count_if("is_new").alias("new_payers"),
            F.count("*").alias("payers"),
            total("amount").alias("total_amount"),
        )
        .filter(F.col("new_payers") >= min_new_payers)
    )


def detect_dormant_reactivations(
    payments: Payments, min_idle_days: int = 60
) -> DataFrame:
    """Return the days on which an account resumes paying after at least ``min_idle_days``."""
    account_window = Window.partitionBy("debtor_account").orderBy("posting_date")
    return (
        payments.valued("debtor_account", ACCEPTED_AT_COLUMN)
        .filter(is_proper("debtor_account"))
        .groupBy("debtor_account", posting_date().alias("posting_date"))
        .agg(F.count("*").alias("payments"), total("amount").alias("total_amount"))
        .withColumn("previous_date", F.lag("posting_date").over(account_window))
        .select(
            "debtor_account",
            "posting_date",
            "previous_date",
            F.datediff("posting_date", "previous_date").alias("idle_days"),
            "payments",
            "total_amount",
        )
        .filter(F.col("idle_days") >= min_idle_days)
    )


def detect_duplicate_payments(
    payments: Payments, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Flag payments up to ``max_gap`` after another with the same accounts, currency and amount."""
    key_columns = ("debtor_account", "creditor_account", "currency")
    outgoing = payments.valued(*key_columns, ACCEPTED_AT_COLUMN).filter(
        is_proper("debtor_account") & is_proper("creditor_account")
    )
    order_by = (ACCEPTED_AT_COLUMN, "src_txn_id")
    previous_time = f"previous.{ACCEPTED_AT_COLUMN}"
    hot_keys = payments.hot(*key_columns, round_to_cents("amount").alias("amount"))
    return (
        with_sequence(
            outgoing, (*key_columns, "amount"), order_by, shown=order_by, hot=hot_keys
        )
        .filter(micros_between(previous_time, ACCEPTED_AT_COLUMN) <= to_micros(max_gap))
        .select(
            "src_txn_id",
            F.col("previous.src_txn_id").alias("previous_txn_id"),
            "amount",
            seconds_between(previous_time, ACCEPTED_AT_COLUMN).alias("gap_seconds"),
        )
    )


def detect_new_device_debits(
    ledger: DataFrame, min_tenure: timedelta = timedelta(days=7)
) -> DataFrame:
    """Flag (IP address, device type) pairs whose first use by an established user is a debit."""
    device_usage = ledger.select(
        "user_id",
        "ip_address",
        F.upper(F.trim("user_device_type")).alias("device"),
        F.col("execution_local_date_time").alias("at"),
        F.col("cr_dr_code").eqNullSafe(SHORT_DEBIT).alias("is_debit"),
    ).dropna()
    devices = device_usage.groupBy("user_id", "ip_address", "device").agg(
        F.expr("min(at) AS first_seen"),
        F.expr("min(at) FILTER (WHERE is_debit) AS first_debit"),
    )
    # Evaluate each device at its first use, and count it as known one microsecond later.
    events = F.array(
        F.struct(F.col("first_seen").alias("at"), F.lit(0).alias("learned")),
        F.struct(
            shift_timestamp("first_seen", MICROSECOND).alias("at"),
            F.lit(1).alias("learned"),
        ),
    )
    timeline = devices.select("*", F.inline(events))
    timeline = timeline.filter("learned = 1 OR first_debit = first_seen")
    aggregates = {
        "user_since": Running.min("first_seen"),
        "known_devices": Running.sum("learned"),
    }
    is_established = micros_between("user_since", "first_seen") >= to_micros(min_tenure)
    return (
        with_running_aggregates(
            timeline, ["user_id"], "at", aggregates, find_hot_keys(ledger, "user_id")
        )
        .filter((F.col("learned") == 0) & is_established)
        .select(
            "user_id",
            "ip_address",
            "device",
            "first_seen",
            "user_since",
            "known_devices",
        )
    )


def funnel_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payees with five or more first-time payers in a week, a sign of a mule account."""
    return funnels(Payments.from_folder(spark, data_dir))


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that resume paying after at least 60 idle days."""
    return detect_dormant_reactivations(Payments.from_folder(spark, data_dir))


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely duplicate payments submitted within five minutes of each other."""
    return detect_duplicate_payments(Payments.from_folder(spark, data_dir))


def new_device_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible account takeovers: new-device debits by users with at least a week's tenure."""
    return detect_new_device_debits(Feeds(spark, data_dir).ledger)
