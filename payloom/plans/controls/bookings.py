"""Internal consistency checks on the ledger: statements, currency conversions and reversals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import HOME_CURRENCY, REVERSAL, SHORT_CREDIT, SHORT_DEBIT
from payloom.functions.columns import all_of, evaluate_once, null_as_false
from payloom.functions.money import RATE_TYPE, parse_number, round_to_cents
from payloom.operators.joins import prefilter_by_batch_keys
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import as_of_join
from payloom.operators.windows import Running, with_running_aggregates
from payloom.sources.feeds import Feeds

_TIME_COLUMN = "execution_local_date_time"


def build_account_statements(ledger: DataFrame) -> DataFrame:
    """Return each parseable credit and debit in CAD with its account's running net total.

    Bookings with the same account and timestamp are unordered and get the same total.
    """
    amount = parse_number("cad_equivalent_amt")
    direction = F.col("cr_dr_code")
    signed_amount = F.when(direction == SHORT_CREDIT, amount).when(
        direction == SHORT_DEBIT, -amount
    )
    movements = ledger.select(
        "account_key",
        "txn_id",
        _TIME_COLUMN,
        evaluate_once(signed_amount.alias("signed_amount")),
    ).dropna(subset=["account_key", _TIME_COLUMN, "signed_amount"])
    aggregates = {"running_total": Running.sum("signed_amount")}
    return with_running_aggregates(
        movements,
        ["account_key"],
        _TIME_COLUMN,
        aggregates,
        find_hot_keys(ledger, "account_key"),
    )


def find_conversion_breaks(
    ledger: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return bookings whose original and CAD amounts parse but fail the exchange rate check.

    The ``reason`` is ``no_rate`` unless the rate is parseable and positive, ``not_at_par`` for home
    currency at a rate other than 1, and otherwise ``miscalculated``.
    """
    parsed = ledger.select(
        "txn_id",
        F.col("orig_curr_cd").alias("currency"),
        evaluate_once(
            parse_number("orig_curr_amount").alias("amount"),
            parse_number("txn_to_cad_rate", RATE_TYPE).alias("rate"),
            parse_number("cad_equivalent_amt").alias("booked_cad"),
        ),
    ).dropna(subset=["amount", "booked_cad"])
    rate = F.col("rate")
    reason = (
        F.when(~null_as_false(rate > 0), "no_rate")
        .when((F.col("currency") == HOME_CURRENCY) & (rate != 1), "not_at_par")
        .when(
            ~null_as_false(F.expr("abs(booked_cad - expected_cad)") <= tolerance),
            "miscalculated",
        )
    )
    return (
        parsed.withColumn(
            "expected_cad", F.when(rate > 0, round_to_cents(F.col("amount") * rate))
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def match_reversals(ledger: DataFrame) -> DataFrame:
    """Match each reversal to its original booking, with nulls if there is none.

    The original is the latest booking at or before it with the same source id and opposite amount.
    """
    join_keys = ("source_transaction_id", "undone_amount")
    is_reversal = F.col("operation_type").eqNullSafe(REVERSAL)
    amount = parse_number("orig_curr_amount")
    is_joinable = all_of(F.isnotnull(name) for name in (*join_keys, _TIME_COLUMN))
    reversals = ledger.filter(is_reversal).select(
        "txn_id",
        "source_transaction_id",
        _TIME_COLUMN,
        (-amount).alias("undone_amount"),
    )
    bookings = ledger.filter(~is_reversal).select(
        "source_transaction_id",
        _TIME_COLUMN,
        evaluate_once(amount.alias("undone_amount")),
        F.struct("txn_id", _TIME_COLUMN).alias("original"),
    )
    hot_keys = find_hot_keys(reversals, *join_keys) | find_hot_keys(
        bookings, *join_keys
    )
    candidates = prefilter_by_batch_keys(
        bookings, reversals, "source_transaction_id"
    ).filter(is_joinable)
    joined = as_of_join(
        reversals.filter(is_joinable),
        candidates,
        join_keys,
        _TIME_COLUMN,
        "original",
        hot_keys,
    )
    return joined.unionByName(
        reversals.filter(~is_joinable), allowMissingColumns=True
    ).select(
        *reversals.columns,
        F.col("original.txn_id").alias("original_txn_id"),
        F.col(f"original.{_TIME_COLUMN}").alias("original_booked_at"),
    )


def ledger_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with its account's running total."""
    return build_account_statements(Feeds(spark, data_dir).ledger)


def ledger_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose CAD amount, which monitoring relies on, is inconsistent with their rate."""
    return find_conversion_breaks(Feeds(spark, data_dir).ledger)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original booking to surface orphaned reversals."""
    return match_reversals(Feeds(spark, data_dir).ledger)
