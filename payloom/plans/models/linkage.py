"""Probabilistic record linkage of reports to bookings, for when the join keys are missing.

A report and its booking agree on the account, the amount or both, and often on the counterparty.
Among bookings with the same agreement pattern, the nearest in time is the most likely match, so a
report has one candidate per pattern. A candidate's score is the share of true links among
historical candidates with the same features.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.accounts import extract_account_number
from payloom.functions.columns import evaluate_once
from payloom.functions.dates import seconds_between
from payloom.functions.keys import is_credit, match_key
from payloom.functions.money import parse_number, round_to_cents
from payloom.functions.text import strip_zeros
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import nearest
from payloom.plans.enrichment.ledger import (
    LEDGER_JOIN_KEYS,
    find_hot_report_keys,
    prepare_bookings_for_join,
)
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize

DEFAULT_TRAINING_END = datetime(2024, 6, 1, tzinfo=UTC)

# Comparison features, most important first. Together they have under 1,500 combinations.
_AGREEMENT_FEATURES = ("same_account", "same_amount", "untimed")
_LINK_FEATURES = (*_AGREEMENT_FEATURES, "gap_band", "same_counterparty")

# Smoothing weight of the next coarser feature group's estimate, as a pseudo-count of candidates.
_PRIOR_WEIGHT = 2


def _fingerprint(value: Column) -> Column:
    """Hash a value for equality comparisons, preserving nulls."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def _comparison_fingerprints(amount: Column, counterparty: Column) -> Column:
    """Select the fingerprints that a report and its booking should share."""
    fallback_key = F.concat("holding_branch_key", F.lit("-"), "account_number")
    return evaluate_once(
        _fingerprint(F.coalesce("account_key", fallback_key)).alias("account"),
        _fingerprint(amount).alias("amount"),
        _fingerprint(counterparty).alias("counterparty"),
    )


def _explode_blocking_keys(df: DataFrame, *composite_key_exprs: str) -> DataFrame:
    """Explode each row by blocking key (``block``): account, amount and the composite keys."""
    blocking_keys = F.explode(
        F.array("account", "amount", *map(F.expr, composite_key_exprs))
    )
    return df.withColumn("block", blocking_keys).filter(
        "block IS NOT NULL AND at IS NOT NULL"
    )


def extract_report_features(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return deduplicated report features, with ``true_key`` set if the key is in the ledger."""
    ledger_keys = (
        prepare_bookings_for_join(ledger)
        .distinct()
        .withColumn("true_key", F.col("match_key"))
    )
    counterparty = F.when(is_credit(), F.col("debtor_account")).otherwise(
        F.col("creditor_account")
    )
    report_features = reports.select(
        "report_id",
        "received_at",
        match_key(),
        F.coalesce("acceptance_date_time", "received_at").alias("at"),
        _comparison_fingerprints(
            round_to_cents("amount"), extract_account_number(counterparty)
        ),
    ).distinct()
    hot_keys = find_hot_report_keys(reports)
    return salted_join(
        report_features, ledger_keys, LEDGER_JOIN_KEYS, "left", hot_left=hot_keys
    ).drop(*LEDGER_JOIN_KEYS)


def generate_candidate_links(
    report_features: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per report and candidate booking, with its ``key`` and comparison features.

    Each ``same_`` column is 1 where the two sides agree, 0 where they differ and -1 if unknown.
    An ``untimed`` booking has only a date.
    """
    bookings = ledger.select(
        _comparison_fingerprints(
            parse_number("orig_curr_amount"), strip_zeros("opp_account_number")
        ),
        F.coalesce("execution_local_date_time", "posting_date").alias("at"),
        F.isnull("execution_local_date_time").alias("untimed"),
        F.col("source_transaction_id").alias("key"),
    )
    # Composite keys XOR the fingerprints. Many bookings have no counterparty, so a report is
    # compared both to bookings with the same counterparty and to bookings without one.
    booking_blocks = _explode_blocking_keys(
        bookings, "account ^ amount ^ coalesce(counterparty, 0)"
    )
    report_blocks = _explode_blocking_keys(
        report_features, "account ^ amount ^ counterparty", "account ^ amount"
    )
    hot_keys = find_hot_keys(report_blocks, "block") | find_hot_keys(
        booking_blocks, "block"
    )

    gap = seconds_between("at", "nearest.at")
    # Bucket the time gap on a base-4 log scale, capped at seven weeks in either direction.
    gap_band = F.signum(gap) * F.least(F.floor(F.log(4.0, F.abs(gap) + 1)), F.lit(11))
    link_features = {
        f"same_{name}": F.expr(f"coalesce(int({name} = nearest.{name}), -1)")
        for name in ("account", "amount", "counterparty")
    }
    link_features["gap_band"] = gap_band.cast("int")
    link_features["untimed"] = F.col("nearest.untimed")
    # Drop single-field matches that a composite block covers, to avoid counting them twice.
    is_duplicate = """block IN (account, amount) AND counterparty IS NOT NULL
        AND same_account = 1 AND same_amount = 1 AND same_counterparty <> 0"""
    return (
        nearest(report_blocks, booking_blocks, ["block"], "at", hot_keys)
        .filter("nearest IS NOT NULL")
        .withColumns({"key": F.col("nearest.key"), **link_features})
        .filter(~F.expr(is_duplicate))
    )


def estimate_link_probabilities(counts: DataFrame) -> DataFrame:
    """Estimate the probability of a true link (``score``) for each feature combination.

    ``counts`` holds the number of historical candidates (``seen``) and true links (``linked``).
    Estimates are smoothed hierarchically: a combination towards its time gap band, the band
    towards all bands with at least as large a gap, and those towards zero. A gap larger than any
    in the training data therefore produces no link.
    """
    totals = (
        counts.groupBy(*_LINK_FEATURES)
        .sum("seen", "linked")
        .toDF(*_LINK_FEATURES, "seen", "linked")
    )
    score = F.lit(0.0)
    for window in (
        Window.partitionBy(*_AGREEMENT_FEATURES).orderBy(F.abs("gap_band").desc()),
        Window.partitionBy(*_AGREEMENT_FEATURES, "gap_band"),
        Window.partitionBy(*_LINK_FEATURES),
    ):
        link_count = F.sum("linked").over(window)
        candidate_count = F.sum("seen").over(window)
        score = (link_count + _PRIOR_WEIGHT * score) / (candidate_count + _PRIOR_WEIGHT)
    return totals.select(*_LINK_FEATURES, score.alias("score"))


def link_reports(
    reports: DataFrame,
    ledger: DataFrame,
    training_end: datetime,
    min_score: float = 0.5,
) -> DataFrame:
    """Train on the matched reports received before ``training_end`` and link the later ones.

    The ``true_key`` of a later report is included for evaluation only.
    """
    is_recent = F.col("received_at") >= training_end
    # Training reports are only counted, so null out their IDs to aggregate them together.
    report_features = materialize(
        extract_report_features(reports, ledger)
        .filter(is_recent | F.isnotnull("true_key"))
        .withColumn("report_id", F.when(is_recent, F.col("report_id")))
        .drop("received_at")
    )
    candidates = materialize(
        generate_candidate_links(report_features, ledger)
        .groupBy(
            "report_id",
            F.expr("if(report_id IS NULL, NULL, key) AS offered"),
            *_LINK_FEATURES,
        )
        .agg(
            F.expr("count_if(report_id IS NULL) AS seen"),
            F.expr("count_if(report_id IS NULL AND key = true_key) AS linked"),
        )
    )
    best_links = (
        candidates.filter("report_id IS NOT NULL")
        .join(
            F.broadcast(estimate_link_probabilities(candidates)), list(_LINK_FEATURES)
        )
        .filter(F.col("score") >= min_score)
        .groupBy("report_id")
        .agg(F.expr("max(struct(score, -abs(gap_band), offered)) AS link"))
    )
    return (
        report_features.filter("report_id IS NOT NULL")
        .join(best_links, "report_id", "left")
        .selectExpr(
            "report_id",
            "true_key",
            "link.offered AS predicted_key",
            "if(link.offered IS NULL, NULL, link.score) AS score",
        )
    )


def learned_ledger_linkage(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict the matching booking for each recent report without using IDs."""
    feeds = Feeds(spark, data_dir)
    return link_reports(feeds.reports, feeds.ledger, training_end)
