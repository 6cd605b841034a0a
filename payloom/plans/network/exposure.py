"""Measure the downstream exposure of members and accounts to blocked payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import BLOCKED
from payloom.operators.diffusion import personalised_pagerank
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.plans.payments import Payments
from payloom.sources.scratch import materialize

_IS_BLOCKED = f"fraud_check_action <=> '{BLOCKED}'"


def propagate_risk(
    payments: Payments, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score member risk with personalised PageRank, seeded from the payees of blocked payments.

    In each iteration, members pass the ``damping`` fraction of their risk to their payees, weighted
    by amount paid. The rest returns to the seeds. Scores sum to 1, or are all 0 without seeds.
    """
    edges = materialize(
        payments.between_members(optional=["fraud_check_action"])
        .groupBy(F.col("debtor_id").alias("src"), F.col("creditor_id").alias("dst"))
        .agg(
            F.expr("double(sum(amount)) AS weight"),
            F.expr(f"any({_IS_BLOCKED}) AS blocked"),
        )
    )
    seeds = edges.filter("blocked").select("dst")
    risk_scores = personalised_pagerank(
        edges.drop("blocked"), seeds, damping, iterations
    )
    return risk_scores.toDF("member_id", "suspect", "risk")


def trace_funds(payments: Payments, max_hops: int = 4) -> DataFrame:
    """Find the accounts reachable from a blocked payment through successively later payments.

    Paths are never enumerated. Any payment that can follow an arrival can also follow an earlier
    one, so each hop keeps only the earliest arrival per account.
    """
    transfers = materialize(
        payments.between_accounts(optional=["fraud_check_action"]).selectExpr(
            "debtor_account AS account",
            "creditor_account AS payee",
            "acceptance_date_time AS at",
            f"{_IS_BLOCKED} AS blocked",
        )
    )
    hot_keys = find_hot_keys(transfers, "account")

    def get_earliest_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("payee").alias("account")).agg(
            F.min("at").alias("reached_at")
        )

    frontier = get_earliest_arrivals(transfers.filter("blocked"))
    reached = frontier.withColumn("hops", F.lit(0))
    for hops in range(1, max_hops + 1):
        outgoing = salted_join(transfers, frontier, ["account"], hot_left=hot_keys)
        frontier = get_earliest_arrivals(outgoing.filter("at > reached_at"))
        reached = reached.union(frontier.withColumn("hops", F.lit(hops)))
    return reached.groupBy("account").agg(
        F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at")
    )


def member_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members by their exposure to funds from the payees of blocked payments."""
    return propagate_risk(Payments.from_folder(spark, data_dir))


def funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts up to four hops downstream of the payee account of a blocked payment."""
    return trace_funds(Payments.from_folder(spark, data_dir))
