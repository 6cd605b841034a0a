"""Test text metrics against a pure Python reference, and boilerplate removal at its thresholds."""

import random
import re
from collections import Counter

from payloom.llm.quality_rules import MEASURES, QualityThresholds, apply_quality_rules
from tests.llm.samples import documents, edge_case_documents, generate_text, words
from tests.support import assert_rows_equal, get_physical_plan


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    phrase = generate_text("phrase", 15)
    texts = [
        "".join(rng.choices("aab#  \n\t", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        generate_text(0, 49),
        generate_text(1, 50),
        generate_text(2, 40_000) + " " + generate_text(2, 40_000),
    ]
    texts += [
        f"{phrase} {generate_text(3, gap_words)} {phrase}" for gap_words in (29, 30)
    ]
    rows = [
        (i, text, f"host{i}") for i, text in enumerate(texts)
    ] + edge_case_documents()
    result_df = apply_quality_rules(documents(spark, rows))

    expected = [
        (
            *row,
            "extra",
            *compute_expected_metrics(row[1]),
            not compute_expected_metrics(row[1])[-1],
        )
        for row in rows
    ]
    columns = ("doc_id", "text", "source", "removed", *MEASURES, "base_failed", "kept")
    assert_rows_equal(result_df.select(*columns), expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_removes_frequent_lines_and_rejects_mostly_boilerplate_documents(
    spark, as_if_large
):
    boilerplate = generate_text("notice", 58)
    rows = []
    expected = []

    def add_docs(host, count, body_words, strips_boilerplate, is_kept=True, copies=1):
        for _ in range(count):
            body = generate_text(len(rows), body_words)
            text = f"{body}\n\n  PAGE\t{len(rows)} {boilerplate}"
            for _ in range(copies):
                result = (body + "\n", 1, 60) if strips_boilerplate else (text, 0, 0)
                expected.append((len(rows), *result, is_kept))
                rows.append((len(rows), text, host))

    def add_filler_docs(host, count):
        rows.extend((None, generate_text((host, i), 5), host) for i in range(count))

    add_docs("above the floor", 3, 40, True)
    add_docs("above the floor", 1, 39, True, is_kept=False)
    add_docs(None, 4, 50, True)
    add_docs("at the floor", 3, 50, False, copies=5)
    add_docs("at the share", 4, 50, False)
    add_filler_docs("at the share", 12)
    add_docs("above the ceiling", 7, 50, True)
    add_filler_docs("above the ceiling", 40)
    thresholds = QualityThresholds(line_share=0.25, line_floor=3, line_ceiling=6)
    result_df = apply_quality_rules(documents(spark, rows), limits=thresholds).where(
        "doc_id IS NOT NULL"
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines", "removed_words", "kept"),
        expected,
    )
