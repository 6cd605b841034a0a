"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on all texts, and a label model turns their votes into soft labels. These
train a logistic regression on hashed features, which also scores texts the heuristics abstain on.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import iter_text_blocks
from payloom.llm.columns import (
    AliasedTable,
    has_word,
    null_as_empty,
    hash_to_unit_interval,
)
from payloom.llm.features import SparseFeatures, TextProfile
from payloom.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    logistic,
    compute_votes,
)

_BLOCK_BYTES = 4 << 20

# Approximate bytes of text per training shard. One model is fit per shard, then they are averaged.
_SHARD_BYTES = 6 << 20

_TRAINING_STEPS = 200
_REGULARIZATION = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The labellers, their fitted label model, and the weights of the hashed features."""

    labellers: Sequence[Labeller]
    labels: LabelModel
    weights: np.ndarray


def _iter_profiles(texts: pa.Array) -> Iterator[TextProfile]:
    for block in iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES):
        yield TextProfile(block["text"])


def _fit_logistic_regression(
    features: SparseFeatures, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit soft targets by accelerated gradient descent. Return active feature ids and weights."""
    feature_ids, column = np.unique(features.column, return_inverse=True)
    features = features._replace(column=column)
    learning_rate = 4 * features.texts / (features.value**2).sum()
    weights = lookahead = np.zeros(len(feature_ids))
    for step in range(_TRAINING_STEPS):
        errors = (logistic(features.times(lookahead)) - targets) / features.texts
        gradient = (
            np.bincount(column, features.value * errors[features.row])
            + _REGULARIZATION * lookahead
        )
        prev_weights = weights
        weights = lookahead - learning_rate * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return feature_ids, weights


def _count_vote_patterns(texts: DataFrame, labellers: Sequence[Labeller]) -> pa.Table:
    """Count distinct texts and their bytes per vote pattern (at most 3^labellers rows)."""

    def vote_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            votes = np.vstack(
                [
                    compute_votes(labellers, profile.measures)
                    for profile in _iter_profiles(batch)
                ]
            )
            yield pa.array(list(votes))

    votes = F.arrow_udf(vote_batches, "array<tinyint>")("text")
    return (
        texts.select(
            votes.alias("votes"),
            F.xxhash64("text"),
            F.octet_length("text").alias("bytes"),
        )
        .distinct()
        .groupBy("votes")
        .agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
        .toArrow()
    )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    *,
    sample_size: int = 20_000,
    dimensions: int = 1 << 18,
) -> QualityModel:
    """Fit the label model on all documents' ``text``, then the classifier on a sample it labels.

    Hash-based sampling selects up to roughly ``sample_size`` full texts. Texts are deduplicated,
    and blank ones are dropped. With no training text, the classifier predicts 0.5.
    """
    texts = docs.select("text").filter(has_word(F.col("text")))
    patterns = _count_vote_patterns(texts, labellers)
    votes = np.array(patterns["votes"].to_pylist(), np.int8).reshape(-1, len(labellers))
    counts = patterns["texts"].to_numpy()
    label_model = LabelModel.fitted(votes, counts)

    def fit_shard(shard: pa.Table) -> pa.Table:
        profile = TextProfile(shard["text"].combine_chunks().sort())
        targets = label_model.posterior(compute_votes(labellers, profile.measures))
        feature_ids, weights = _fit_logistic_regression(
            profile.features(dimensions), targets
        )
        # Append a sentinel feature of weight 1. Its sum is the denominator of the weighted average.
        scaled_weights = np.append(weights, 1) * len(shard)
        return pa.table(
            {"feature": np.append(feature_ids, dimensions), "weight": scaled_weights}
        )

    sample_fraction = min(sample_size / max(counts.sum(), 1), 1.0)
    n_shards = max(
        math.ceil(sample_fraction * patterns["bytes"].to_numpy().sum() / _SHARD_BYTES),
        1,
    )
    weight_sums = (
        texts.filter(hash_to_unit_interval(F.xxhash64("text")) < float(sample_fraction))
        .distinct()
        .withColumn("shard", F.pmod(F.hash("text"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(dimensions + 1)
    weights[weight_sums["feature"].to_numpy()] = weight_sums["weight"].to_numpy()
    return QualityModel(labellers, label_model, weights[:-1] / max(weights[-1], 1))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the classifier's ``quality_score``, the label model's ``weak_label``, and ``kept``.

    Both scores are probabilities that ``text`` is good; ``kept`` is ``quality_score >= threshold``.
    Null or blank texts get 0 for both, and long texts are not truncated. Rows are scored
    independently without a shuffle, so duplicates are preserved. Other columns pass through, nulls
    included, unless an output column has the same name. Empty input returns no rows.
    """

    def score_profile(profile: TextProfile) -> np.ndarray:
        score = logistic(profile.features(len(model.weights)).times(model.weights))
        label = model.labels.posterior(compute_votes(model.labellers, profile.measures))
        return np.array([score, label]) * (profile.measures["words"] > 0)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            probabilities = np.hstack(
                [score_profile(profile) for profile in _iter_profiles(batch)]
            )
            yield pa.StructArray.from_arrays(list(probabilities), ["score", "label"])

    aliased = AliasedTable(docs)
    prediction = F.arrow_udf(score_batches, "score double, label double")(
        null_as_empty(aliased["text"])
    )
    return aliased.restored(
        aliased.rows.withColumn("verdict", prediction),
        quality_score=F.col("verdict.score"),
        weak_label=F.col("verdict.label"),
        kept=F.col("verdict.score") >= threshold,
    )
