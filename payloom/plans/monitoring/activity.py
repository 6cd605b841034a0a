"""Activity tables by account, customer, bank and counterparty."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.config import SETTLED
from payloom.functions.accounts import is_proper
from payloom.functions.dates import posting_date, posting_month
from payloom.functions.keys import is_credit, is_debit
from payloom.functions.money import TOTAL_TYPE, total
from payloom.operators.joins import salted_join
from payloom.operators.picks import top_per_key
from payloom.operators.skew import find_hot_keys
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.feeds import Feeds
from payloom.sources.parquet import write_and_read_back
from payloom.sources.scratch import new_scratch_path


def daily_flows(payments: Payments) -> DataFrame:
    """Compute sent and received totals per valid account and active day, with 30-day rolling sums.

    The window runs over daily aggregates, so even the busiest account has at most one row per day.
    """
    account_columns = ("debtor_account", "creditor_account")
    legs = payments.valued(ACCEPTED_AT_COLUMN, optional=account_columns).select(
        posting_date().alias("posting_date"),
        "amount",
        F.posexplode(F.array(*account_columns)).alias("side", "account"),
    )
    is_outgoing = F.col("side") == 0
    window_30d = (
        Window.partitionBy("account")
        .orderBy(F.unix_date("posting_date"))
        .rangeBetween(-29, 0)
    )
    return (
        legs.filter(is_proper("account"))
        .groupBy("account", "posting_date")
        .agg(
            F.count_if(is_outgoing).alias("sent_count"),
            total("amount", is_outgoing).alias("sent_amount"),
            F.count_if(~is_outgoing).alias("received_count"),
            total("amount", ~is_outgoing).alias("received_amount"),
        )
        .withColumns(
            {
                "sent_30d": F.sum("sent_amount").over(window_30d).cast(TOTAL_TYPE),
                "received_30d": F.sum("received_amount")
                .over(window_30d)
                .cast(TOTAL_TYPE),
            }
        )
    )


def aggregate_monthly_activity(payments: Payments, parties: DataFrame) -> DataFrame:
    """Aggregate payments per customer and month, across their sole and joint accounts.

    Payments are pre-aggregated by account, so the join to account holders fans out monthly totals
    rather than individual payments.
    """
    by_account = (
        payments.valued("account_key", ACCEPTED_AT_COLUMN, optional=["cr_dr_ind"])
        .groupBy("account_key", posting_month().alias("month_start"))
        .agg(
            F.count("*").alias("payments"),
            total("amount", is_credit()).alias("credits"),
            total("amount", is_debit()).alias("debits"),
            F.max("amount").alias("largest"),
        )
    )
    holders = parties.selectExpr(
        "amount_key AS account_key", "ecif_composite_key"
    ).dropna()
    hot_keys = find_hot_keys(holders, "account_key")
    return (
        salted_join(holders.distinct(), by_account, ["account_key"], hot_left=hot_keys)
        .groupBy("ecif_composite_key", "month_start")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("accounts"),
            total("credits").alias("credit_amount"),
            total("debits").alias("debit_amount"),
            F.max("largest").alias("largest_amount"),
        )
    )


def compute_net_positions(payments: Payments) -> DataFrame:
    """Compute gross and net settled amounts per bank pair, posting date and currency."""
    payer_bank = "instructing_agent_fi"
    payee_bank = "instructed_agent_fi"
    is_a_to_b = F.col(payer_bank) < F.col(payee_bank)
    return (
        payments.valued(
            payer_bank, payee_bank, "currency", "payment_status", ACCEPTED_AT_COLUMN
        )
        .filter(
            (F.col("payment_status") == SETTLED)
            & (F.col(payer_bank) != F.col(payee_bank))
        )
        .groupBy(
            posting_date().alias("posting_date"),
            "currency",
            F.least(payer_bank, payee_bank).alias("agent_a"),
            F.greatest(payer_bank, payee_bank).alias("agent_b"),
        )
        .agg(
            F.count("*").alias("payments"),
            total("amount", is_a_to_b).alias("a_to_b"),
            total("amount", ~is_a_to_b).alias("b_to_a"),
        )
        .withColumn("net_a_to_b", F.expr("a_to_b - b_to_a").cast(TOTAL_TYPE))
    )


def find_top_payees(payments: Payments, top_n: int = 3) -> DataFrame:
    """Return each payer's top payees by amount, with their share of the payer's total outflow."""
    outgoing = payments.valued("debtor_id", "creditor_id")
    outflows = outgoing.groupBy("debtor_id").agg(F.sum("amount").alias("outflow"))
    pair_totals = outgoing.groupBy("debtor_id", "creditor_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("total_amount")
    )
    top_payees = top_per_key(
        pair_totals, ["debtor_id"], F.desc("total_amount"), "creditor_id", count=top_n
    )
    return top_payees.join(outflows, "debtor_id").selectExpr(
        "debtor_id",
        "place",
        "creditor_id",
        "payments",
        "total_amount",
        "double(total_amount) / double(outflow) AS share",
    )


def account_daily_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the daily flows of every account."""
    flows = daily_flows(Payments.from_folder(spark, data_dir))
    return write_and_read_back(
        flows, f"{out_dir or new_scratch_path(spark, 'daily-flows')}/daily_flows"
    )


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity metrics per customer, for periodic review."""
    feeds = Feeds(spark, data_dir)
    return aggregate_monthly_activity(
        Payments.from_reports(feeds.reports), feeds.parties
    )


def interbank_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily net position between each pair of banks."""
    return compute_net_positions(Payments.from_folder(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's top three payees by amount."""
    return find_top_payees(Payments.from_folder(spark, data_dir))
