"""Attribute outgoing payments to the receipts that funded them, in FIFO order.

Instead of simulating a queue, an account's receipts are mapped to consecutive ranges of its
cumulative amount received. Each outgoing payment consumes the next range and is funded by the
receipts it overlaps. The bounds come from running sums, so even the most skewed account is
distributed across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.accounts import is_proper
from payloom.functions.dates import seconds_between
from payloom.functions.money import MONEY_TYPE
from payloom.operators.skew import HotKeys
from payloom.operators.windows import Running, with_running_aggregates
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.scratch import materialize

_ACCOUNT_KEY = ["account"]


def _compute_cumulative_ranges(payments: Payments, hot_keys: HotKeys) -> DataFrame:
    """Compute the per-account cumulative ``start`` and ``end`` of each receipt and sent payment."""
    sides_sql = "array(named_struct('account', debtor_account, 'is_receipt', false),"
    sides_sql += " named_struct('account', creditor_account, 'is_receipt', true))"
    entries = (
        payments.valued(
            ACCEPTED_AT_COLUMN, optional=["debtor_account", "creditor_account"]
        )
        .selectExpr(
            "src_txn_id",
            "amount",
            f"{ACCEPTED_AT_COLUMN} AS at",
            f"inline({sides_sql})",
        )
        .filter(is_proper("account"))
        .selectExpr(
            "account",
            "struct(at, is_receipt, src_txn_id) AS turn",
            "if(is_receipt, amount, 0) AS credit",
            "if(is_receipt, 0, amount) AS debit",
        )
    )
    running_sums = {"received": Running.sum("credit"), "sent": Running.sum("debit")}
    with_totals = with_running_aggregates(
        entries, _ACCOUNT_KEY, "turn", running_sums, hot_keys
    )
    # Own funds contributed before an entry equal the account's maximum overdraft up to that point.
    with_overdraft = with_totals.selectExpr(
        "*", "(sent - debit) - (received - credit) AS overdrawn"
    )
    with_own_funds = with_running_aggregates(
        with_overdraft,
        _ACCOUNT_KEY,
        "turn",
        {"own": Running.max("overdrawn")},
        hot_keys,
    )
    return with_own_funds.selectExpr(
        "account",
        "turn.*",
        "debit",
        "if(turn.is_receipt, received - credit, sent - debit - own) AS start",
        "if(turn.is_receipt, received, least(sent - own, received)) AS end",
    )


def attribute_funds(payments: Payments) -> DataFrame:
    """Return one row per outgoing payment and funding receipt, plus one for any shortfall.

    On equal timestamps, debits are ordered before credits. A shortfall is attributed to the
    account's own funds: it has a null ``funding_txn_id``, and later receipts do not repay it.
    """
    hot_keys = payments.hot("debtor_account") | payments.hot("creditor_account")
    ranges = materialize(_compute_cumulative_ranges(payments, hot_keys))
    range_sql = "struct(start, end, at, src_txn_id)"
    range_starts = ranges.filter("start < end").selectExpr(
        "account",
        "start",
        f"if(is_receipt, {range_sql}, NULL) AS _receipt",
        f"if(is_receipt, NULL, {range_sql}) AS _draw",
    )
    latest_ranges = {"receipt": Running.max("_receipt"), "draw": Running.max("_draw")}
    overlaps = (
        with_running_aggregates(
            range_starts, _ACCOUNT_KEY, "start", latest_ranges, hot_keys
        )
        # An overlap starts where either range does. If both do, keep only the outgoing payment's row.
        .filter(
            "start < draw.end AND (_draw IS NOT NULL OR draw.start < start)"
        ).select(
            "draw.src_txn_id",
            F.col("account").alias("debtor_account"),
            F.col("receipt.src_txn_id").alias("funding_txn_id"),
            F.expr("least(draw.end, receipt.end) - start AS amount"),
            seconds_between("receipt.at", "draw.at").alias("held_seconds"),
        )
    )
    shortfalls = ranges.filter("debit > end - start").selectExpr(
        "src_txn_id", "account AS debtor_account", "debit - (end - start) AS amount"
    )
    attributions = overlaps.unionByName(shortfalls, allowMissingColumns=True)
    return attributions.withColumn("amount", F.col("amount").cast(MONEY_TYPE))


def source_of_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that funded each outgoing payment and how long the funds were held."""
    return attribute_funds(Payments.from_folder(spark, data_dir))
