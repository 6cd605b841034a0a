"""Tests for the label model on simulated labellers and the classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from payloom.llm.classifier import fit_quality_model, score_quality
from payloom.llm.features import TextProfile
from payloom.llm.labellers import LabelModel
from payloom.llm.queries import read_table
from tests.llm.samples import documents, edge_case_documents, words
from tests.support import assert_rows_equal, data_dir


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    specificity = np.array([0.6, 0.9, 0.75, 0.85, 0.5])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, sensitivity, specificity
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = LabelModel.fitted(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.015)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.015)
    is_good = true_labels[:, 0] == 1
    majority_vote_accuracy = ((votes.sum(axis=1) >= 0) == is_good).mean()
    assert (
        (model.posterior(votes) > 0.5) == is_good
    ).mean() > majority_vote_accuracy + 0.02


def test_computes_features_for_short_text():
    features = TextProfile(pa.array(["", "Ab, ab ab ab | x1", "ab"])).measures
    expected = {
        "words": 6,
        "word_length": 2,
        "letter_share": 9 / 12,
        "capital_share": 1 / 12,
        "symbols_per_word": 1 / 6,
        "plain_word_share": 4 / 6,
        "letterless_share": 1 / 6,
        "variety": np.log(5) / np.log(7),
        "top_word_share": 2 / 6,
        "echo_share": 2 / 6,
        "repeated_pair_share": 1 / 6,
    }
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        expected
    )


def test_held_out_predictions_match_manual_labels(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df.join(labels_df, "doc_id", "anti"), sample_size=3_000
    )
    scored_df = score_quality(docs_df.join(labels_df, "doc_id"), model)
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_edge_case_rows_preserve_columns_and_blank_texts_score_zero(spark):
    docs_df = documents(spark, edge_case_documents())
    scored_df = score_quality(docs_df, fit_quality_model(docs_df))
    expected = [(*row, "extra", bool(words(row[1]))) for row in edge_case_documents()]
    select_exprs = (
        "doc_id",
        "text",
        "source",
        "verdict",
        "quality_score > 0 AND quality_score <= 1",
    )
    assert_rows_equal(scored_df.selectExpr(*select_exprs), expected)


def test_empty_training_set_yields_neutral_model(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert (
        score_quality(documents(spark, [(1, "a b", "s")]), model).first().quality_score
        == 0.5
    )
