"""Quality rules: remove per-host boilerplate lines and flag documents that lose too much text.

Uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import evaluate_once
from payloom.llm.columns import (
    AliasedTable,
    count_matching_chars,
    has_word,
    let,
    split_into_lines,
    null_as_empty,
    remove_lines,
    split_into_words,
)
from payloom.llm.steps import checkpoint
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys

WINDOW_WORDS = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``line_share`` of its host's documents. That cutoff
    is clamped to between ``line_floor`` and ``line_ceiling`` documents, whatever the host's size.
    A document is rejected if it has fewer than ``min_words`` words, if more than ``repeat_percent``
    of its words are in repeated n-grams, or if more than ``removed_percent`` are in removed lines.
    """

    line_share: float = 0.01
    line_floor: int = 5
    line_ceiling: int = 10_000
    min_words: int = 50
    repeat_percent: int = 50
    removed_percent: int = 60


def _entries_with_duplicate_key(entries: Column, key) -> Column:
    """Return the array entries whose key is not unique, by sorting and comparing neighbours."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is encoded as a long, with its hash in the high bits and its position in the low
    bits. Sorting these leaves a few candidates, which are then compared as text. The count is
    therefore exact and takes O(n log n) time for any input.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    codes = F.transform(
        starts, lambda pos: F.shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos
    )
    candidates = _entries_with_duplicate_key(codes, lambda code: F.shiftright(code, 32))
    repeats = _entries_with_duplicate_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        repeats["start"], lambda pos: F.sequence(pos, pos + WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) >= WINDOW_WORDS, count).otherwise(0)


def text_measures(text: Column) -> Column:
    """Return a struct of the ``MEASURES`` for a non-null text.

    The fields count words, code points in words, the characters ``#*$%&|<>``, lines that contain a
    word and duplicate an earlier line, and words covered by repeated word trigrams.
    """

    def compute_measures(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            count_matching_chars("[#*$%&|<>]", text),
            let(F.filter(split_into_lines(text), has_word), _count_duplicates),
            _count_repeated_words(words),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(MEASURES, values))
        )

    return let(split_into_words(text), compute_measures)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_lines(docs: DataFrame, doc_key: Column, text: Column) -> DataFrame:
    """Return each line's number, word count and hash, ignoring case, spacing and numeric values."""
    normalised = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    return (
        docs.select(
            doc_key.alias("doc"),
            F.posexplode(split_into_lines(normalised)).alias("line_no", "line"),
        )
        .select("doc", "line_no", split_into_words(F.col("line")).alias("words"))
        .selectExpr(
            "doc",
            "doc.host",
            "line_no",
            "xxhash64(words) AS line",
            "size(words) AS words",
        )
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds the limits."""
    text_count = F.count_distinct("doc.content")
    host_counts = (
        lines.filter("line_no = 0").groupBy("host").agg(text_count.alias("host_texts"))
    )
    line_counts = (
        lines.filter("words > 0").groupBy("host", "line").agg(text_count.alias("texts"))
    )
    repeated = line_counts.filter(F.col("texts") > limits.line_floor)
    max_texts = F.least(
        F.col("host_texts") * limits.line_share, F.lit(limits.line_ceiling)
    )
    joined = salted_join(
        repeated, host_counts, ["host"], hot_left=find_hot_keys(lines, "host")
    )
    return joined.filter(F.col("texts") > max_texts).select("host", "line")


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from each document's ``text`` and add quality flags.

    Each row of ``docs`` (``doc_id``, ``text`` and the ``host_col`` column) is returned with the
    ``MEASURES`` of its original text, ``base_failed`` (too short or too repetitive),
    ``removed_lines``, ``removed_words``, ``depleted`` (too many words removed) and ``kept``
    (neither failed nor depleted).

    Documents with identical text count once, so a widely copied article is left for deduplication
    rather than mistaken for boilerplate; duplicate rows all get the same result. Null hosts are
    treated as one host. A null text is measured as empty and stays null. Ids may be null or
    duplicated. Lines with no words are never removed, and texts are never truncated. Other columns
    pass through unless an output column has the same name, and empty input returns no rows.
    """
    aliased = AliasedTable(docs)
    text = null_as_empty(aliased["text"])
    doc_key = F.struct(
        aliased["doc_id"].alias("id"),
        F.xxhash64(aliased[host_col]).alias("host"),
        F.xxhash64(text).alias("content"),
    )
    lines = checkpoint(_hash_lines(aliased.rows, doc_key, text))
    frequent_lines = checkpoint(_find_frequent_lines(lines, limits))
    join_keys = ["host", "line"]
    removals = checkpoint(
        salted_join(
            lines,
            frequent_lines,
            join_keys,
            "semi",
            hot_left=find_hot_keys(lines, *join_keys),
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct("line_no", "words")).alias("removed"))
    )
    measures_col = evaluate_once(text_measures(text).alias("measures"))
    with_measures = aliased.rows.select("*", doc_key.alias("doc"), measures_col)
    with_removals = with_measures.join(removals.hint("shuffle_hash"), "doc", "left")

    measures = {name: F.col("measures")[name] for name in MEASURES}
    n_words = measures["n_words"]
    too_repetitive = 100 * measures["n_repeat_words"] > limits.repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    zero = F.lit(0).cast("long")
    removed_words = F.coalesce(
        F.aggregate("removed.words", zero, lambda acc, x: acc + x), zero
    )
    depleted = 100 * removed_words > limits.removed_percent * n_words
    return aliased.restored(
        with_removals,
        text=remove_lines(aliased["text"], F.col("removed.line_no")),
        **measures,
        base_failed=base_failed,
        kept=~base_failed & ~depleted,
        removed_lines=F.coalesce(F.array_size("removed"), zero),
        removed_words=removed_words,
        depleted=depleted,
    )
