"""Model that predicts the fraud check decision, including for payments the check skipped."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import ALLOWED, BLOCKED, HELD, HOME_CURRENCY
from payloom.functions.columns import null_as_false
from payloom.functions.dates import is_night
from payloom.functions.money import round_to_cents
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.scratch import materialize, new_scratch_path

DEFAULT_TRAINING_END = datetime(2024, 6, 1, 5, tzinfo=UTC)

_FEATURES = ["size", "size_over_1000", "odd_amount", "at_night", "foreign", "kind"]


def extract_payment_features(payments: Payments) -> DataFrame:
    """Return the timestamp, ``label`` and features of each payment.

    Features are never null and do not leak the label. They have low cardinality, so any amount of
    history aggregates to a small table of counts before the model is fitted.
    """
    action = F.col("fraud_check_action")
    amount = round_to_cents("amount")
    log_amount = F.round(F.log10(F.greatest(F.abs(amount), F.lit(1))) * 20) / 20
    return payments.rows.select(
        "src_txn_id",
        ACCEPTED_AT_COLUMN,
        F.when(action.isin(HELD, BLOCKED), 1).when(action == ALLOWED, 0).alias("label"),
        log_amount.alias("size"),
        F.greatest(log_amount - 3, F.lit(0.0)).alias("size_over_1000"),
        F.coalesce(amount <= 0, F.lit(True)).cast("double").alias("odd_amount"),
        is_night().cast("double").alias("at_night"),
        null_as_false(F.upper(F.trim("currency")) != HOME_CURRENCY)
        .cast("double")
        .alias("foreign"),
        F.coalesce("transaction_type", F.lit("")).alias("kind"),
    )


def _hash_features(features: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no vocabulary, so unseen categories are safe."""
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=1 << 12
    )
    return hasher.transform(features)


def fit_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled payments."""
    counts = features.filter("label IS NOT NULL").groupBy("label", *_FEATURES).count()
    # A pseudo-count of 0.5 per label keeps the fit defined when the training data lacks a class.
    prior = features.sparkSession.sql(
        "SELECT explode(array(0, 1)) AS label, 0.5D AS count"
    )
    training_data = (
        counts.unionByName(prior, allowMissingColumns=True).fillna(0).fillna("")
    )
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    return estimator.fit(_hash_features(materialize(training_data)))


def score_payments(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each payment's probability of being held or blocked, and its label if it has one."""
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(_hash_features(features)).select(
        "src_txn_id", "label", score
    )


def fraud_action_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Fit and save a model on payments before ``training_end``, then score the later payments."""
    features = materialize(
        extract_payment_features(Payments.from_folder(spark, data_dir))
    )
    path = f"{out_dir or new_scratch_path(spark, 'fraud-model')}/model"
    accepted_at = F.col(ACCEPTED_AT_COLUMN)
    fit_model(features.filter(accepted_at < training_end)).save(path)
    saved_model = LogisticRegressionModel.load(path)
    return score_payments(features.filter(accepted_at >= training_end), saved_model)
