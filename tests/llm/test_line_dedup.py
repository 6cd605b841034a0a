"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from payloom.llm.line_dedup import remove_similar_lines
from payloom.llm.queries import deduplicated_lines
from payloom.sources.sizes import SMALL_INPUT_SETTING
from tests.llm.samples import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows_equal,
    collect_dicts,
    settings,
    steps_without,
)


def is_similar(left, right, threshold):
    left = set(words(left.lower()))
    right = set(words(right.lower()))
    return Fraction(len(left & right), len(left | right)) >= threshold


def deduplicate_brute_force(rows, threshold):
    """Remove near-duplicate lines across the rows. Only lines that share a word need comparing."""
    inverted_index = defaultdict(set)
    deduped_texts = {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        retained_lines = []
        for line in (text or "").split("\n"):
            candidates = set().union(
                *(inverted_index[word] for word in words(line.lower()))
            )
            if not any(
                is_similar(line, candidate, threshold) for candidate in candidates
            ):
                retained_lines.append(line)
            for word in words(line.lower()):
                inverted_index[word].add(line)
        deduped_texts[doc_id, text] = text and "\n".join(retained_lines)
    return [
        (doc_id, deduped_texts[doc_id, text], source) for doc_id, text, source in rows
    ]


def make_corpus():
    rng = random.Random(0)
    small_vocabulary = words(generate_text("few", 14))
    lines = [
        " ".join(rng.choices(small_vocabulary, k=rng.randint(1, 16)))
        for _ in range(300)
    ]
    for length in (9, 18, 63, 64, 135, 360):
        line = generate_text(length, length)
        # Replacing 1/9 of the words, or dropping 1/5, puts Jaccard similarity at the 0.8 threshold.
        lines += [
            line,
            line.upper(),
            *(replace_random_words(line, i, length // 9 + i % 2) for i in range(6)),
        ]
        lines += [" ".join(words(line)[length // 5 + offset :]) for offset in (0, 1)]
    lines += [
        replace_random_words(generate_text("crowd", 40), i, 1) for i in range(120)
    ] + ["", " "] * 10
    lines += ["ΟΔΟΣ İL", "οδος i̇l"]
    rng.shuffle(lines)
    return [
        (i, "\n".join(lines[i::60]), "s") for i in range(60)
    ] + edge_case_documents()


@pytest.mark.parametrize(
    ("threshold", "setup", "native"),
    [("0.8", {}, True), ("0.55", LARGE_INPUT_SETTINGS, True), ("0.8", {}, False)],
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, threshold, setup, native
):
    rows = make_corpus()
    forbidden_operators = "NestedLoop|Cartesian" + "|Python|Pandas|InArrow" * native
    with settings(spark, setup), steps_without(forbidden_operators):
        deduped_df = remove_similar_lines(
            documents(spark, rows), float(threshold), native=native
        )
        result = collect_dicts(deduped_df)
    actual = [(row["doc_id"], row["text"], row["source"]) for row in result]
    assert_rows_equal(actual, deduplicate_brute_force(rows, Fraction(threshold)))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text, _ in rows}
    for row in result:
        assert (row["n_removed"], row["doc"]) == (len(row["removed"]), "extra")
        for line_no, match_doc_id, match_line_no in (
            removal.values() for removal in row["removed"]
        ):
            assert (match_doc_id, match_line_no) < (row["doc_id"], line_no)
            pair = (
                lines_by_doc[row["doc_id"]][line_no],
                lines_by_doc[match_doc_id][match_line_no],
            )
            assert is_similar(*pair, Fraction(threshold))


@pytest.mark.parametrize("native", [True, False])
@pytest.mark.parametrize("rows", [[], [(1, " \n \n", "s")]])
def test_empty_or_whitespace_only_input_is_unchanged(spark, rows, native):
    deduped_df = remove_similar_lines(documents(spark, rows), native=native)
    assert_rows_equal(deduped_df.select("doc_id", "text", "source"), rows)


def test_query_uses_no_python_udfs(spark, tmp_path):
    rows = [(1, "a b c d e\nf", "s"), (2, "g\nA b c d", "s")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    with steps_without("Python|Pandas|InArrow"):
        deduped_df = deduplicated_lines(spark, str(tmp_path))
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_removed"),
        [(1, rows[0][1], 0), (2, "g", 1)],
    )


def test_unmatched_lines_are_tokenized_once(spark):
    lower_calls = spark.sparkContext.accumulator(0)

    def counting_lower(line):
        lower_calls.add(1)
        return line.lower()

    rows = [
        (i, f"{generate_text(i, 20)}\n{generate_text(-i, 20)}", "s")
        for i in range(1, 11)
    ]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with mock.patch.object(F, "lower", F.udf(counting_lower)):
        deduped_df = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(deduped_df.select("doc_id", "text", "source"), rows)
    assert lower_calls.value == 20
    assert set(get_cached_rdds()) <= cached_before


def test_bitmaps_are_built_without_higher_order_aggregate(spark):
    line = generate_text("copied", 40)
    rows = [
        (1, f"{line}\n{line}", "s"),
        (2, replace_random_words(line, "near", 2), "s"),
    ]
    with steps_without(r"\baggregate\("):
        deduped_df = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(deduped_df.select("doc_id", "text"), [(1, line), (2, "")])


@pytest.mark.parametrize("setup", [{}, {SMALL_INPUT_SETTING: "-1"}])
def test_lines_overlapping_on_last_prefix_token_match_in_either_order(spark, setup):
    # The two words unique to the longer line are its rarest, so they sort first in its 3-word prefix.
    first = generate_text("first", 8)
    second = generate_text("second", 8)
    texts = [first, f"{first} x y", f"{second} v w", second]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    with settings(spark, setup):
        deduped_df = remove_similar_lines(documents(spark, rows))
    expected = [(0, texts[0]), (1, ""), (2, texts[2]), (3, "")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), 0)
