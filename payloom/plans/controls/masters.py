"""Reconciliation of the two account master feeds with each other and with the reported accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.accounts import normalize_account
from payloom.plans.enrichment.customers import (
    ACCOUNT_KEY_COLUMNS,
    build_account_customer_links,
)
from payloom.sources.feeds import Feeds


def reconcile_accounts(
    reports: DataFrame, parties: DataFrame, openings: DataFrame
) -> DataFrame:
    """Return one row per account in any feed, with its holder count, report count and ``status``.

    The status is ``agreed`` if the customer who opened the account is one of its holders.
    """
    master_accounts = (
        build_account_customer_links(parties, openings)
        .dropna(subset=list(ACCOUNT_KEY_COLUMNS))
        .groupBy(*ACCOUNT_KEY_COLUMNS, "customer")
        .agg(F.expr("any(is_holder) AS holds"), F.expr("any(NOT is_holder) AS opened"))
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            F.expr("count_if(holds AND customer IS NOT NULL) AS holders"),
            F.expr("""CASE WHEN NOT any(opened) THEN 'party_only'
                        WHEN NOT any(holds) THEN 'opening_only'
                        WHEN any(holds AND opened AND customer IS NOT NULL) THEN 'agreed'
                        ELSE 'customer_differs' END AS status"""),
        )
    )
    reported_accounts = (
        reports.select("report_id", *normalize_account())
        .dropna()
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(F.count_distinct("report_id").alias("reports"))
    )
    return (
        master_accounts.join(reported_accounts, list(ACCOUNT_KEY_COLUMNS), "full")
        .select(*ACCOUNT_KEY_COLUMNS, "holders", "reports", "status")
        .fillna({"holders": 0, "reports": 0, "status": "unknown"})
    )


def account_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the party and account opening feeds, and flag accounts missing from both."""
    feeds = Feeds(spark, data_dir)
    return reconcile_accounts(feeds.reports, feeds.parties, feeds.openings)
