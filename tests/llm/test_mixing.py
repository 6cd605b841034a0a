"""Tests for Poisson quantiles against the CDF and source mixing against target proportions."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from payloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.samples import documents, edge_case_documents
from tests.support import assert_rows_equal, make_df


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_quantile(prob, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= prob)
            if mean
            else 0
        )

    probs = (1e-12, 0.1, 0.36, 0.37, 0.9, 1 - 1e-9)
    cases = [(prob, mean) for prob in probs for mean in (0.0, 1e-4, 1.0, 7.5, 3_000.0)]
    input_df = make_df(spark, cases, "chance double, mean double")
    actual_df = input_df.select("*", poisson_quantile(F.col("chance"), F.col("mean")))
    assert_rows_equal(actual_df, [(*case, compute_quantile(*case)) for case in cases])


def test_mix_matches_source_weights_and_shuffles_deterministically(spark, either_size):
    sources = ["large"] * 6_000 + [None] * 1_000 + ["unwanted"] * 1_000
    docs_df = documents(
        spark, [(i, "text", source) for i, source in enumerate(sources)]
    )
    weights = {"large": 1, None: 3, "absent": 5}
    columns = ("doc_id", "source", "copy", "shuffle_key")
    mixed_rows = mix_sources(docs_df, weights).select(*columns).collect()

    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"large": 2_000, None: 6_000}, 0.06
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source is None)
    variance = (
        sum((copy_counts[doc_id] - 6) ** 2 for doc_id in range(6_000, 7_000)) / 1_000
    )
    assert variance == pytest.approx(6, 0.15)
    assert all(
        row.copy < copy_counts[row.doc_id] for row in mixed_rows if row.source is None
    )
    assert all(
        first.shuffle_key < second.shuffle_key for first, second in pairwise(mixed_rows)
    )
    assert (
        sum(first.doc_id == second.doc_id for first, second in pairwise(mixed_rows))
        < 20
    )
    assert (
        mix_sources(docs_df.coalesce(1), weights).select(*columns).collect()
        == mixed_rows
    )
    assert (
        mix_sources(docs_df, weights, seed=1).select(*columns).collect() != mixed_rows
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    docs_df = documents(spark, [(1, "x" * 9, "a"), (2, "🙂", "b"), (3, None, "blank")])
    expected = [("a", 9, 0.75, 15 / 9), ("b", 1, 0.25, 5.0), ("blank", 0, 0.0, 0.0)]
    assert_rows_equal(compute_sampling_rates(docs_df, volume=2), expected)
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs_df, {"a": -1})


def test_upsampling_preserves_edge_case_rows(spark):
    rows = edge_case_documents()
    mixed_df = mix_sources(documents(spark, rows), volume=15)
    row_counts = Counter(
        map(tuple, mixed_df.select("doc_id", "text", "source", "draw").collect())
    )
    assert row_counts.keys() == {(*row, "extra") for row in rows}
    assert all(row_counts[*row, "extra"] % rows.count(row) == 0 for row in rows)
