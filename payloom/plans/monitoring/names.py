"""Rules that validate and screen the party names on a payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import BLOCKED
from payloom.functions.accounts import is_proper
from payloom.functions.columns import all_of, evaluate_once, null_as_false
from payloom.functions.dates import posting_month
from payloom.functions.text import normalize_name, sorted_words
from payloom.operators.spelling import find_fuzzy_matches
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize


def detect_name_mismatches(
    payments: Payments, max_distance_ratio: float = 0.25
) -> DataFrame:
    """Flag payments whose entered payee name differs too much from the legal name.

    A mismatch is a Levenshtein distance above ``max_distance_ratio`` times the length of the
    longer name. Case, word order, separators and legal suffixes are ignored.
    """
    names = (
        payments.rows.filter("creditor_name <> creditor_legal_name")
        .select(
            "src_txn_id",
            evaluate_once(
                sorted_words("creditor_name").alias("typed_name"),
                sorted_words("creditor_legal_name").alias("legal_name"),
            ),
        )
        .filter("typed_name <> legal_name AND typed_name <> '' AND legal_name <> ''")
        .select(
            "*",
            evaluate_once(F.levenshtein("typed_name", "legal_name").alias("distance")),
        )
    )
    max_length = F.greatest(F.length("typed_name"), F.length("legal_name"))
    return names.filter(F.col("distance") > max_length * max_distance_ratio)


def screen_names(reports: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find payee names within ``max_distance`` edits of a name on a blocked report."""
    names = materialize(
        reports.groupBy(normalize_name("creditor_name").alias("name"))
        .agg(F.bool_or(F.col("fraud_check_action") == BLOCKED).alias("is_listed"))
        .filter("name <> ''")
    )
    blocklist = names.filter("is_listed")
    matches = find_fuzzy_matches(
        names.select("name"), blocklist.select("name"), max_distance
    )
    return matches.toDF("payee_name", "listed_name", "distance")


def _is_not_blank(name: str) -> Column:
    return F.trim(name) != ""


def count_missing_party_details(
    payments: Payments, min_amount: int = 1_000
) -> DataFrame:
    """Count payments of at least ``min_amount`` missing party details, per sending bank and month.

    Both payer and payee must have a non-blank name and a valid account.
    """
    checks = {
        "no_payer_name": ("debtor_name", _is_not_blank),
        "no_payer_account": ("debtor_account", is_proper),
        "no_payee_name": ("creditor_name", _is_not_blank),
        "no_payee_account": ("creditor_account", is_proper),
    }
    presence_flags = {
        metric: null_as_false(predicate(column))
        for metric, (column, predicate) in checks.items()
    }
    columns = [
        "instructing_agent_fi",
        ACCEPTED_AT_COLUMN,
        *(column for column, _ in checks.values()),
    ]
    return (
        payments.valued(optional=columns)
        .filter(F.col("amount") >= min_amount)
        .groupBy("instructing_agent_fi", posting_month().alias("month_start"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(~all_of(presence_flags.values())).alias("incomplete"),
            *(
                F.count_if(~is_present).alias(metric)
                for metric, is_present in presence_flags.items()
            ),
        )
    )


def payee_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments whose payee name differs substantially from the account's legal name."""
    return detect_name_mismatches(Payments.from_folder(spark, data_dir))


def blocked_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payee names that are exact or fuzzy matches for the name on a blocked payment."""
    return screen_names(Feeds(spark, data_dir).reports)


def travel_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sending bank's payments of 1,000 or more that lack a party's name or account."""
    return count_missing_party_details(Payments.from_folder(spark, data_dir))
