"""Tests for LSH recall, and for collision counts and similarity groups against brute force."""

import numpy as np
import pytest

from payloom.llm.collisions import Search
from payloom.llm.embeddings import group_similar_vectors
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_sorted_window_collision_counts_match_brute_force():
    search = Search.calibrated(0.9, 0.99, cells=1)
    rng = np.random.default_rng(0)
    queries, points = (
        normalize_vectors(rng.standard_normal((count, 8))) for count in (40, 255)
    )
    directions = np.random.default_rng([search.seed, 1]).standard_normal(
        (8, search.projections)
    )
    distances = np.abs((queries[:, None] - points) @ directions)
    assert (
        search.collision_counts(queries, points)
        == (distances <= search.window).sum(axis=2)
    ).all()


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_pairs_at_threshold_meet_target_recall_without_duplicates(recall):
    search = Search.calibrated(0.9, recall, cells=64)
    rng = np.random.default_rng(0)
    match_counts = []
    for _ in range(20):
        queries = normalize_vectors(rng.standard_normal((100, 64)))
        points = rotate_vectors(queries, 0.900001, rng)
        same_cell = search.cells(queries) == search.cells(points)
        trial_counts = np.zeros(len(queries))
        for table, indices in enumerate(map(np.flatnonzero, same_cell.T)):
            trial_counts[
                indices[search.links(table, queries[indices], points[indices])[0]]
            ] += 1
        match_counts.extend(trial_counts)
    assert max(match_counts) == 1
    assert np.mean(match_counts) >= recall - 3 * np.sqrt(
        recall * (1 - recall) / len(match_counts)
    )


def test_degrees_and_components_match_brute_force_cosine_similarity(spark, as_if_large):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((700, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    dense_cluster = rotate_vectors(base[[1] * 400], 0.99, rng)
    boundary_cases = [
        rotate_vectors(base[2:40], 0.9001, rng),
        rotate_vectors(base[40:80], 0.8999, rng),
        base[[2, 2, 90]],
    ]
    vectors = np.vstack([base, *chain[1:], dense_cluster, *boundary_cases])

    adjacency = vectors @ vectors.T >= 0.9
    component = np.arange(len(vectors))
    for _ in chain:
        component = np.where(adjacency, component, len(vectors)).min(axis=1)
    expected = [
        (i, adjacency[i].sum() - 1, component[i], component[i] == i)
        for i in range(len(vectors))
    ]
    vectors_df = make_df(spark, enumerate((3 * vectors).tolist()), VECTOR_SCHEMA)
    assert_rows_equal(
        group_similar_vectors(vectors_df, recall=0.9999, cell_rows=40), expected
    )


def test_invalid_vectors_have_no_matches_and_duplicate_rows_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.1]),
        (None, [0.0, 1.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0] * 5_000),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), None, 22, 23)
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(
        group_similar_vectors(
            with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()
