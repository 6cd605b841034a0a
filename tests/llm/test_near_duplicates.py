"""Test MinHash against exact weighted Jaccard similarity, and clustering against brute force."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from payloom.llm import near_duplicates
from payloom.llm.bags import (
    bag_minhash,
    build_shingle_bags,
    similarity_matrix,
    weighted_jaccard,
)
from payloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.samples import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def bag_of(text):
    tokens = words((text or "").lower())
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def jaccard_similarity(left, right):
    smaller, larger = sorted((left, right), key=len)
    intersection = (smaller & larger).total()
    return intersection / (left.total() + right.total() - intersection)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ((1,), (3,)),
        ((5, 0, 7), (6, 2, 7)),
        ((100, 1), (77, 30)),
        ((1,) * 90, (0, 1, 2) * 30),
    ],
)
def test_minhash_match_rate_estimates_weighted_jaccard(first, second):
    def make_bags(counts):
        texts = [
            " ".join(f"w{trial}x{i} " * count for i, count in enumerate(counts))
            for trial in range(2_000)
        ]
        return build_shingle_bags(pa.array(texts), 1)

    expected = sum(map(min, first, second)) / sum(map(max, first, second))
    match_rate = (
        bag_minhash(make_bags(first), 128) == bag_minhash(make_bags(second), 128)
    ).mean(axis=1)
    assert match_rate.mean() == pytest.approx(expected, abs=0.004)
    assert match_rate.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.15)
    assert weighted_jaccard(make_bags(first), make_bags(second)) == pytest.approx(
        expected
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(length, length) * 3 for length in (0, 2, 40, 30_000)]
    batch_signatures = bag_minhash(build_shingle_bags(pa.array(texts), 5), 128)
    for text, signature in zip(texts, batch_signatures):
        assert (
            bag_minhash(build_shingle_bags(pa.array([text]), 5), 128) == signature
        ).all()


def make_corpus():
    base = generate_text("base", 200)
    chain_words = words(generate_text("story", 400))
    texts = [
        base,
        base.upper(),
        *(replace_random_words(base, i, i % 7) for i in range(70)),
    ]
    # Only adjacent texts in this chain are similar. The pair after it just meets the threshold.
    texts += [" ".join(chain_words[start : start + 184]) for start in range(0, 200, 20)]
    texts += [
        generate_text("cut", 104),
        generate_text("cut", 84),
        generate_text("more", 104),
        generate_text("more", 83),
    ]
    texts += [" ".join([generate_text("loop", 20)] * repeats) for repeats in (2, 9, 10)]
    return [
        (doc_id, text, "s") for doc_id, text in enumerate(texts)
    ] + edge_case_documents()


def cluster_brute_force(rows):
    docs = sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    )
    bags, labels = [bag_of(text) for _, text in docs], list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if labels[i] != labels[j] and jaccard_similarity(bags[i], bags[j]) >= 0.8:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (docs[i][0], docs[label][0], labels.count(label), i == label)
        for i, label in enumerate(labels)
    ]


def test_similarity_matrix_matches_exact_jaccard():
    texts = [text or "" for _, text, _ in make_corpus()[60:]]
    bags = list(map(bag_of, texts))
    expected = [[jaccard_similarity(left, right) for left in bags] for right in bags]
    assert (
        similarity_matrix(build_shingle_bags(pa.array(texts), 5)).tolist() == expected
    )


def test_groups_match_brute_force_clustering(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PART_TEXTS", 5)
    assert_rows_equal(
        group_near_duplicates(documents(spark, make_corpus())),
        cluster_brute_force(make_corpus()),
    )


def test_deduplication_keeps_one_intact_row_per_group(spark):
    docs_df = documents(spark, make_corpus())
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert set(deduplicated_rows) <= set(docs_df.collect())
    expected_ids = [
        (doc_id,)
        for doc_id, *_, is_kept in cluster_brute_force(make_corpus())
        if is_kept
    ]
    assert_rows_equal([row[:1] for row in deduplicated_rows], expected_ids)
