"""Tests for the edit-distance join against a brute-force comparison of all pairs."""

import random
from itertools import product
from unittest import mock

import pytest

from payloom.operators import spelling
from tests.support import assert_rows_equal, make_df


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def assert_finds_all(spark, texts, targets, max_distance, **options):
    distances = ((*pair, edit_distance(*pair)) for pair in product(texts, targets))
    input_dfs = (
        make_df(spark, zip(values), "name string") for values in (texts, targets)
    )
    assert_rows_equal(
        spelling.find_fuzzy_matches(*input_dfs, max_distance, **options),
        [pair for pair in distances if pair[2] <= max_distance],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_matches_short_long_and_multibyte_strings(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "ab é岚𝒳"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = sorted(
        {"".join(rng.choices(alphabet, k=length)) for length in (*range(15), 40)}
    )
    texts = {add_typos(target) for target in targets * 20}
    assert_finds_all(spark, texts, targets, max_distance)


def test_splitting_oversized_buckets_preserves_matches(spark, as_if_large):
    # These company names are synthetic.
    names = [f"{number} holdings inc" for number in range(90, 150)]
    assert_finds_all(spark, names, names[::2], 2, crowd=4)


@pytest.mark.parametrize(("count", "is_divided"), [(20, False), (100, True)])
def test_bucket_is_split_only_if_both_sides_are_oversized(spark, count, is_divided):
    # These company names are synthetic.
    names = [f"{number:02d} holdings ltd" for number in range(count)]
    with mock.patch.object(
        spelling, "materialize", wraps=spelling.materialize
    ) as materialize_spy:
        assert_finds_all(spark, names, [*names[:20:4], "7 holdings ltd"], 2, crowd=4)
    assert materialize_spy.called == is_divided
