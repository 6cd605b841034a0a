"""Tests for the sampler against exact posteriors, and for scores against counts and held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.llm.arrays import mix64
from payloom.llm.language_model import SamplerConfig, score_texts
from payloom.llm.seating import sample_gamma, log_stirling, sample_table_counts
from tests.llm.samples import documents, edge_case_documents, generate_text, words

SHORT_CHAIN = SamplerConfig(burn_in=1, samples=2)
VOCABULARY = words(generate_text("vocabulary", 30))


def seeds(count, stream=0):
    return mix64(np.arange(stream * count, (stream + 1) * count, dtype=np.uint64))


def test_blocked_sampler_converges_to_exact_posterior():
    discount = 0.6
    strength = 1.0
    parent_probs = (0.7, 0.3)
    customers = (5, 3)
    # Enumerate all seating arrangements of the Chinese restaurant process, one customer at a time.
    seatings = [((), 1.0)]
    for dish in (0,) * customers[0] + (1,) * customers[1]:
        prev_seatings, seatings = seatings, []
        for tables, weight in prev_seatings:
            new_table_weight = (strength + discount * len(tables)) * parent_probs[dish]
            seatings.append(((*tables, (dish, 1)), weight * new_table_weight))
            for i, (table_dish, table_size) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = (
                        *tables[:i],
                        (dish, table_size + 1),
                        *tables[i + 1 :],
                    )
                    seatings.append((updated_tables, weight * (table_size - discount)))
    exact_weights = Counter()
    for tables, weight in seatings:
        exact_weights[
            tuple(
                sum(table_dish == dish for table_dish, _ in tables) for dish in (0, 1)
            )
        ] += weight

    n_chains = 40_000
    tables = np.ones((n_chains, 2))
    for sweep in range(10):
        auxiliary = sample_gamma(
            strength / discount + tables.sum(axis=1), seeds(n_chains, 99 + sweep)
        )
        rates = (discount * auxiliary[:, None] * parent_probs).ravel()
        tables = sample_table_counts(
            np.tile(customers, n_chains), rates, discount, seeds(2 * n_chains, sweep)
        )
        tables = tables.reshape(n_chains, 2)
    frequencies = Counter(map(tuple, tables.tolist()))
    for counts, weight in exact_weights.items():
        assert frequencies[counts] / n_chains == pytest.approx(
            weight / exact_weights.total(), abs=0.006
        )


@pytest.mark.parametrize("discount", [0.5, 0.85])
def test_sampler_approximates_exact_distribution_for_large_counts(discount):
    customers, n_samples = 600, 20_000
    tables = np.arange(customers + 1)
    stirling = log_stirling(discount, customers)[-1]
    for rate in (0.01, 1.5, 20.0, 150.0, 2_000.0):
        log_weights = stirling + tables * math.log(rate)
        probs = (
            np.exp(log_weights - log_weights.max())
            / np.exp(log_weights - log_weights.max()).sum()
        )
        mean = probs @ tables
        samples = sample_table_counts(
            np.full(n_samples, customers),
            np.full(n_samples, rate),
            discount,
            seeds(n_samples),
        )
        assert samples.mean() == pytest.approx(mean, rel=0.02)
        assert samples.std() == pytest.approx(
            math.sqrt(probs @ (tables - mean) ** 2), rel=0.15
        )


def generate_markov_text(rng):
    """Generate text from a first-order Markov chain over the vocabulary."""
    word_ids = [rng.randrange(3)]
    while rng.random() > 0.02:
        word_ids.append(
            rng.choice([0, word_ids[-1] + 1, word_ids[-1] + 1, rng.randrange(30)]) % 30
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    training = [generate_markov_text(rng) for _ in range(300)] + ["lone"]
    held_out = [generate_markov_text(rng) for _ in range(30)]
    texts = [(text, "training") for text in training] + [
        (text, "held out") for text in held_out
    ]
    return [(i, *text) for i, text in enumerate(texts)]


def collect_scores(spark, rows, sampler_config):
    scored_df = score_texts(
        documents(spark, rows), F.col("source") == "training", sampler_config
    )
    return scored_df.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def scores(spark, rows):
    return collect_scores(spark, rows, SHORT_CHAIN)


def test_held_out_log_likelihood_is_close_to_true_model(rows, scores):
    def compute_true_log_likelihood(text):
        word_ids = [VOCABULARY.index(word) for word in words(text)]
        transition_probs = (
            0.98 * ((curr_id == 0) + 2 * (curr_id == (prev_id + 1) % 30) + 1 / 30) / 4
            for prev_id, curr_id in zip(word_ids, word_ids[1:])
        )
        return math.log10(0.02 / 3) + sum(map(math.log10, transition_probs))

    held_out = [
        (row[1], score) for row, score in zip(rows, scores) if row[2] == "held out"
    ]
    model_score = sum(row.score for _, row in held_out)
    true_score = sum(compute_true_log_likelihood(text) for text, _ in held_out)
    assert 1.04 * true_score < model_score < true_score
    assert sum(row.base_score for _, row in held_out) < 1.3 * model_score


def test_scores_are_independent_of_block_and_shard_size(spark, rows, scores):
    sharded_config = SamplerConfig(
        burn_in=1, samples=2, block_bytes=20_000, shard_tokens=1_000
    )
    actual = [row.score for row in collect_scores(spark, rows, sharded_config)]
    assert actual == pytest.approx([row.score for row in scores], rel=1e-12)


def test_edge_case_counts_and_baseline_match_unigram_reference(spark):
    def tokenize(text):
        return [
            *words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
            None,
        ]

    rows = [*edge_case_documents(), (1, "ONE Ünï unseen", "other"), (2, None, "other")]
    counts = Counter(
        token for _, text, source in rows if source == "odd" for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            source != "odd",
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            round(
                math.fsum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokenize(text)
                ),
                5,
            ),
        )
        for doc_id, text, source in rows
    )
    sampler_config = SamplerConfig(burn_in=0, samples=1, shard_tokens=10_000)
    scored_rows = score_texts(
        documents(spark, rows), F.col("source") == "odd", sampler_config
    ).collect()
    assert (
        Counter((*row[:5], round(row.base_score, 5)) for row in scored_rows) == expected
    )
    assert all(
        -math.inf < row.score < 0 < math.log(row.perplexity) for row in scored_rows
    )


def test_deterministic_seating_matches_closed_form_probabilities(spark):
    # Training on "a b" gives one customer to each of the three contexts and each word in the parent.
    # Both discounts are then 4/5, the strength is 1, and the base distribution has four outcomes.
    base_weight = (1 + 0.8 * 3) / 4
    p_known = (0.2 + base_weight) / 4
    p_unknown = base_weight / 4
    p_seen_bigram = (0.2 + 1.8 * p_known) / 2
    backoff_weight = 1.8 / 2
    rows = [(1, "a b", "training"), (2, "b ?", "held out")]
    expected = [
        p_seen_bigram**3,
        (backoff_weight * p_known) * (backoff_weight * p_unknown) * p_known,
    ]
    actual = [
        10**row.score
        for row in collect_scores(spark, rows, SamplerConfig(burn_in=0, samples=1))
    ]
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("untrained", [[], [(1, "a b", "held out")]])
def test_empty_training_set_yields_zero_scores(spark, untrained):
    scored_rows = collect_scores(spark, untrained, SamplerConfig(burn_in=0, samples=1))
    assert scored_rows == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(untrained)
