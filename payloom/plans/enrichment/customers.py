"""Customer key resolution for payment reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.accounts import normalize_account
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.sources.feeds import Feeds

ACCOUNT_KEY_COLUMNS = ("branch", "account")


def build_account_customer_links(parties: DataFrame, openings: DataFrame) -> DataFrame:
    """Union both master feeds as normalized account key, ``customer`` and ``is_holder``."""
    customer = F.col("ecif_composite_key").alias("customer")
    holders = parties.select(
        *normalize_account(), customer, F.lit(True).alias("is_holder")
    )
    opening_account_cols = normalize_account(
        "holding_branch_key_source", "curr_plc_acc_num"
    )
    return holders.union(openings.select(*opening_account_cols, customer, F.lit(False)))


def _customer_match_agg(level: str, customer: Column) -> Column:
    """Aggregate deduplicated customer keys to their minimum and count; null if there are none."""
    min_key = F.min(customer).alias("customer")
    candidate_count = F.count(customer).alias("candidates")
    return F.when(
        F.count(customer) > 0,
        F.struct(min_key, F.lit(level).alias("level"), candidate_count),
    )


def resolve_customer_keys(
    reports: DataFrame, parties: DataFrame, openings: DataFrame
) -> DataFrame:
    """Return one row per report with the customer key from its most specific match.

    ``found_in`` is ``party`` for a match on account and party, ``account`` for any account holder
    and ``opening`` for the account opener. With multiple ``candidates``, the smallest key is used.
    Unmatched reports are flagged as orphans.
    """
    customer = F.col("customer")
    is_holder = F.col("is_holder")
    party_cols = (*ACCOUNT_KEY_COLUMNS, "party_key")
    party_lookup = (
        parties.select(*normalize_account(), "party_key", "ecif_composite_key")
        .distinct()
        .groupBy(*party_cols)
        .agg(
            _customer_match_agg("party", F.col("ecif_composite_key")).alias("as_party")
        )
    )
    account_lookup = (
        build_account_customer_links(parties, openings)
        .distinct()
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            _customer_match_agg("account", F.when(is_holder, customer)).alias(
                "as_holder"
            ),
            _customer_match_agg("opening", F.when(~is_holder, customer)).alias(
                "as_opener"
            ),
        )
    )

    report_keys = reports.select("report_id", *normalize_account(), "party_key")
    joined = salted_join(
        report_keys.distinct(),
        party_lookup,
        party_cols,
        "left",
        hot_left=find_hot_keys(report_keys, *party_cols),
    )
    joined = salted_join(
        joined,
        account_lookup,
        ACCOUNT_KEY_COLUMNS,
        "left",
        hot_left=find_hot_keys(report_keys, *ACCOUNT_KEY_COLUMNS),
    )
    return joined.withColumn(
        "best", F.coalesce("as_party", "as_holder", "as_opener")
    ).selectExpr(
        "report_id",
        "best.customer AS ecif_composite_key",
        "best.level AS found_in",
        "coalesce(best.candidates, 0) AS candidates",
        "if(best IS NULL, 'Y', 'N') AS orph_ind",
    )


def customer_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each report's customer key in the party and opening feeds, flagging orphans."""
    feeds = Feeds(spark, data_dir)
    return resolve_customer_keys(feeds.reports, feeds.parties, feeds.openings)
