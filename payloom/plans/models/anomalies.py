"""Unsupervised anomaly scoring for payments.

Each score component is a surprisal: the negative log of a probability estimated from the payer's
other payments. Estimates are smoothed toward the peer group mean, more strongly for payers with
little history. Peers are payers with a similar payment count, within a factor of two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import HOME_CURRENCY
from payloom.functions.columns import null_as_false
from payloom.functions.dates import is_night
from payloom.functions.keys import match_key
from payloom.functions.money import AMOUNT_UPPER_BOUND, round_to_cents
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.plans.enrichment.ledger import LEDGER_JOIN_KEYS
from payloom.plans.payments import Payments
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize

# Smoothing pseudo-count: the peer mean has the weight of this many of the payer's own payments.
PEER_WEIGHT = 5

# Variance floor, so tiny deviations are not anomalous for a payer with a constant amount.
MIN_VARIANCE = 0.05

# Features averaged per payer and per peer group. "size" is the log-transformed amount.
_FEATURES = (
    "size",
    "size_squared",
    "not_positive",
    "at_night",
    "foreign",
    "one_off_payee",
)


def _smoothed_mean(feature: str) -> Column:
    """Return the payer's leave-one-out mean of a feature, smoothed toward the peer mean."""
    others_sum = F.coalesce(F.col(f"own_{feature}") - F.col(feature), F.lit(0))
    others_count = F.coalesce(F.col("payments") - 1, F.lit(0))
    return (others_sum + PEER_WEIGHT * F.col(f"peer_{feature}")) / (
        others_count + PEER_WEIGHT
    )


def _amount_surprisal(mean: Column, mean_square: Column) -> Column:
    """Compute surprisal under a t distribution (4 degrees of freedom), as amounts are heavy-tailed.

    Only deviations above the mean count. Otherwise zero-amount payments would rank highest.
    """
    variance = F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE))
    excess = F.greatest(F.col("size") - mean, F.lit(0.0))
    return 2.5 * F.log1p(excess**2 / variance / 4)


def _event_surprisal(feature: str) -> Column:
    return F.when(
        F.col(feature) == 1, F.greatest(-F.ln(_smoothed_mean(feature)), F.lit(0.0))
    ).otherwise(0.0)


def _build_surprisal_columns() -> dict[str, Column]:
    return {
        "amount_for_payer": _amount_surprisal(
            _smoothed_mean("size"), _smoothed_mean("size_squared")
        ),
        "amount_for_peers": _amount_surprisal(
            F.col("peer_size"), F.col("peer_size_squared")
        ),
        "sign": _event_surprisal("not_positive"),
        "night": _event_surprisal("at_night"),
        "currency": _event_surprisal("foreign"),
        "payee": _event_surprisal("one_off_payee"),
        "device": F.coalesce("device_rarity", F.lit(0.0)),
    }


def score_device_rarity(ledger: DataFrame) -> DataFrame:
    """Score the rarity of each match key's IP and device pair against the user's most frequent."""
    device_key = ["user_id", "ip_address", "user_device_type"]
    usage = ledger.selectExpr(*device_key, "source_transaction_id AS match_key").dropna(
        subset=device_key
    )
    counts = usage.groupBy(*device_key).count()
    max_counts = counts.groupBy("user_id").agg(F.max("count").alias("usual"))
    device_stats = salted_join(
        counts, max_counts, ["user_id"], hot_left=find_hot_keys(usage, "user_id")
    )
    return (
        salted_join(
            usage.dropna(),
            device_stats,
            device_key,
            hot_left=find_hot_keys(usage, *device_key),
        )
        .groupBy(*LEDGER_JOIN_KEYS)
        .agg(F.expr("max(ln(usual / count)) AS device_rarity"))
    )


def _extract_features(payments: Payments) -> DataFrame:
    """Return each payment with its feature columns."""
    pair_key = ("debtor_id", "creditor_id")
    features = materialize(
        payments.rows.select(
            "src_txn_id",
            *pair_key,
            match_key(),
            round_to_cents("amount").alias("amount"),
            F.log1p(F.least(F.abs("amount"), F.lit(AMOUNT_UPPER_BOUND))).alias("size"),
            (F.col("amount") <= 0).cast("int").alias("not_positive"),
            is_night().cast("int").alias("at_night"),
            null_as_false(F.col("currency") != HOME_CURRENCY)
            .cast("int")
            .alias("foreign"),
        )
    )
    repeat_pairs = features.groupBy(*pair_key).count().filter("count > 1")
    with_pair_counts = salted_join(
        features,
        repeat_pairs,
        pair_key,
        "left",
        hot_left=find_hot_keys(features, *pair_key),
    )
    return with_pair_counts.selectExpr(
        *features.columns,
        "size * size AS size_squared",
        "int(count IS NULL AND debtor_id IS NOT NULL AND creditor_id IS NOT NULL) AS one_off_payee",
    )


def score_anomalies(payments: Payments, ledger: DataFrame) -> DataFrame:
    """Return each payment's component surprisals, their sum and the name of the largest component.

    Payments with an unknown payer are compared with the peer group of single-payment payers.
    """
    features = materialize(_extract_features(payments))
    peer_group = (
        F.floor(F.log2(F.coalesce("payments", F.lit(1))))
        .cast("int")
        .alias("peer_group")
    )
    payer_stats = features.groupBy("debtor_id").agg(
        F.count("*").alias("rows"),
        F.nullif(F.count("debtor_id"), F.lit(0)).alias("payments"),
        *(F.sum(feature).alias(f"own_{feature}") for feature in _FEATURES),
    )
    # One row per power of two (64 at most), so this is safe to broadcast.
    peer_means = payer_stats.groupBy(peer_group).agg(
        *(
            (F.sum(f"own_{feature}") / F.sum("rows")).alias(f"peer_{feature}")
            for feature in _FEATURES
        )
    )

    hot_keys = find_hot_keys(features, *LEDGER_JOIN_KEYS)
    joined = salted_join(
        features,
        score_device_rarity(ledger),
        LEDGER_JOIN_KEYS,
        "left",
        hot_left=hot_keys,
    )
    joined = salted_join(
        joined,
        payer_stats,
        ["debtor_id"],
        "left",
        hot_left=find_hot_keys(features, "debtor_id"),
    )
    joined = joined.select("*", peer_group).join(F.broadcast(peer_means), "peer_group")

    surprisals = _build_surprisal_columns()
    score_cols = {component: f"{component}_surprise" for component in surprisals}
    score_structs = (
        F.struct(F.col(score_col).alias("surprise"), F.lit(component).alias("aspect"))
        for component, score_col in score_cols.items()
    )
    return joined.withColumns(
        {score_cols[component]: value for component, value in surprisals.items()}
    ).select(
        "src_txn_id",
        "debtor_id",
        "amount",
        "peer_group",
        sum(map(F.col, score_cols.values())).alias("score"),
        F.greatest(*score_structs)["aspect"].alias("main_reason"),
        *score_cols.values(),
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment against its payer and peer group, with a breakdown by component."""
    feeds = Feeds(spark, data_dir)
    return score_anomalies(Payments.from_reports(feeds.reports), feeds.ledger)
