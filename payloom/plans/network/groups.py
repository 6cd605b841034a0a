"""Cluster related parties by shared contact details, shared accounts or payment activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.accounts import is_proper
from payloom.functions.text import contact
from payloom.operators.communities import find_communities
from payloom.operators.components import group_linked_members
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.plans.enrichment.customers import build_account_customer_links
from payloom.plans.payments import Payments
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize


def build_identity_clusters(reports: DataFrame) -> DataFrame:
    """Assign each valid payee account to a cluster based on shared emails and phone numbers."""
    contact_cols = ("creditor_email_phone", "creditor_mobile_no")
    links = (
        reports.select(F.col("creditor_account").alias("member"), *contact_cols)
        .filter(is_proper("member"))
        .select("member", F.explode(F.array(*map(contact, contact_cols))).alias("link"))
    )
    return group_linked_members(links).selectExpr(
        "member AS creditor_account",
        "group_id AS cluster_id",
        "members AS cluster_size",
    )


def build_households(parties: DataFrame, openings: DataFrame) -> DataFrame:
    """Assign each customer to a household based on jointly held or opened accounts."""
    account_sql = "if(branch IS NULL OR account IS NULL, NULL, struct(branch, account))"
    links = build_account_customer_links(parties, openings).filter(
        "customer IS NOT NULL"
    )
    return group_linked_members(
        links.selectExpr("customer AS member", f"{account_sql} AS link")
    ).selectExpr(
        "member AS ecif_composite_key",
        "group_id AS household_id",
        "members AS customers",
        "links AS accounts",
    )


def communities(payments: Payments, resolution: float = 1.0) -> DataFrame:
    """Assign each payer and payee to a community, identified by its minimum member id.

    Edges are weighted by payment count. ``internal_share`` measures how self-contained a community
    is: the fraction of its members' payments, sent or received, whose counterparty is also in it.
    """
    edges = materialize(
        payments.between_members().groupBy("debtor_id", "creditor_id").count()
    )
    labels = find_communities(edges, resolution=resolution)
    labeled_edges = edges
    for id_col, community_col in (
        ("debtor_id", "payer_in"),
        ("creditor_id", "payee_in"),
    ):
        hot_keys = find_hot_keys(edges, id_col)
        labeled_edges = salted_join(
            labeled_edges,
            labels.toDF(id_col, community_col),
            [id_col],
            hot_left=hot_keys,
        )
    internal_shares = (
        labeled_edges.withColumn(
            "community", F.explode(F.array("payer_in", "payee_in"))
        )
        .groupBy("community")
        .agg(
            F.expr(
                "sum(if(payer_in = payee_in, count, 0)) / sum(count) AS internal_share"
            )
        )
    )
    summary = (
        labels.groupBy("community")
        .agg(F.min("node").alias("community_id"), F.count("*").alias("community_size"))
        .join(internal_shares, "community")
    )
    members = salted_join(
        labels, summary, ["community"], hot_left=find_hot_keys(labels, "community")
    )
    return members.selectExpr(
        "node AS member_id", "community_id", "community_size", "internal_share"
    )


def payee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payee accounts by shared contact details, which may indicate common control."""
    return build_identity_clusters(Feeds(spark, data_dir).reports)


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared accounts so that they can be monitored together."""
    feeds = Feeds(spark, data_dir)
    return build_households(feeds.parties, feeds.openings)


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members with their main counterparties so that rings can be reviewed as a whole."""
    return communities(Payments.from_folder(spark, data_dir))
