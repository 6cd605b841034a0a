"""Clustering of payers into peer groups, so that thresholds can be set per group."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.plans.payments import Payments
from payloom.sources.scratch import materialize

_FEATURE_EXPRS = ("ln(payments)", "ln(mean_amount)", "ln(payees + 1)")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_payer_profiles(payments: Payments) -> DataFrame:
    """Compute each payer's payment count, mean amount and number of distinct payees."""
    return (
        payments.valued("debtor_id", optional=["creditor_id"])
        .groupBy("debtor_id")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("double(sum(amount)) / count(*) AS mean_amount"),
            F.expr("count(DISTINCT creditor_id) AS payees"),
        )
    )


def assign_peer_groups(
    profiles: DataFrame, num_groups: int = 6, seed: int = 0
) -> DataFrame:
    """Add ``peer_group`` using k-means on the log-transformed, standardised profile features."""
    profiles = materialize(profiles)
    stats = profiles.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in _FEATURE_EXPRS
        )
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, stats.first())
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("peer_group", F.lit(0))
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimator = KMeans(
        k=num_groups, seed=seed, maxIter=50, tol=0.01, predictionCol="peer_group"
    )
    return estimator.fit(features).transform(features).drop("features")


def payer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payer and assign it to one of six peer groups."""
    return assign_peer_groups(
        build_payer_profiles(Payments.from_folder(spark, data_dir))
    )
