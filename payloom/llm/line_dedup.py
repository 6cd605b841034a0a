"""Line deduplication using an exact set-similarity join.

Each line is treated as a set of lowercased words. With words in a global order, rarest first, two
similar lines must share a word in their prefixes (Xiao, Wang, Lin and Yu, 2008). Only pairs that
share a prefix word and pass the length, positional and bitmap filters are compared in full. The
filters produce no false negatives, and the word order only affects performance.

One earlier match is enough to remove a line, so each line is first compared with the closest of
the earliest few lines for each of its prefix words. This resolves large groups of near-duplicates
without generating all their pairs. Only lines still unmatched are compared with all candidates.
"""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.columns import (
    AliasedTable,
    split_into_lines,
    null_as_empty,
    remove_lines,
    hash_line_words,
    tokenize_line,
)
from payloom.llm.line_arrays import compute_signatures_with_arrays
from payloom.llm.steps import checkpoint
from payloom.operators.joins import prefilter_by_batch_keys, salted_join
from payloom.operators.picks import first_per_key, top_per_key
from payloom.operators.skew import HotKeys, find_hot_keys, is_hot
from payloom.session import default_settings
from payloom.sources.scratch import release_materialized

# All words are counted in a fixed-size table that is sent to every task: 1 MB for a million hash
# buckets, each storing the logarithm of its count.
_CELL_BITS = 20
_SLICE_BITS = 14

# Number of low bits of a token taken from the word's hash. The high bits hold its frequency level.
_HASH_BITS = 25

# Tokens per block when building a line's bitmap. Must be a power of two.
_BLOCK_TOKENS = 16

# Require one extra shared prefix word per this many words, as long lines often overlap by chance.
_WORDS_PER_EXTRA_OVERLAP = 64

# Number of earliest lines per prefix word to consider in the first matching pass.
_EARLY_LINES = 8

_ENTRY_COLUMNS = ("line", "size", "low_bits", "high_bits", "position", "token")

# Few rows pass the filters. If split across all cores, scans finish before they are compiled.
_FULL_SCAN_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "256k",
}


def _checkpoint_hashes(df: DataFrame) -> DataFrame:
    """Checkpoint without Parquet dictionary encoding, which does not compress hashes."""
    with default_settings(df.sparkSession, {"parquet.enable.dictionary": "false"}):
        return checkpoint(df)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc", F.posexplode(split_into_lines(F.col("text"))).alias("line_no", "text")
    )
    return lines.selectExpr("struct(doc, line_no) AS place", "text")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's location as flat columns, its hash, and the ``hashes`` of its words."""
    text = F.col("text")
    return _explode_lines(texts).select(
        "place.doc.*",
        "place.line_no",
        F.xxhash64(text).alias("line"),
        hash_line_words(text).alias("hashes"),
    )


def _build_frequency_table(hashed_lines: DataFrame) -> DataFrame:
    """Build a single row holding each hash bucket's frequency level as a byte."""
    bucket_counts = (
        hashed_lines.select(F.explode("hashes").alias("h"))
        .groupBy(F.expr(f"int(h >>> {64 - _CELL_BITS})").alias("cell"))
        .count()
    )
    # Pack eight levels into each long until they are in order.
    level = f"bigint(least(2 * log2(count), {(1 << 31 - _HASH_BITS) - 1}))"
    packed_levels = bucket_counts.selectExpr(
        "cell >> 3 AS octet", f"{level} << ((cell & 7) * 8) AS levels"
    )
    zero_levels = hashed_lines.sparkSession.range(1 << _CELL_BITS - 3).selectExpr(
        "int(id)", "0L"
    )
    unpacked = ", ".join(
        f"tinyint(shiftright(levels, {8 * i}) & 127)" for i in range(8)
    )
    collect_sorted = (
        "flatten(sort_array(collect_list(struct({}, levels))).levels) AS levels".format
    )
    frequency_table = (
        packed_levels.union(zero_levels)
        .groupBy("octet")
        .agg(F.bit_or("levels").alias("levels"))
        .selectExpr("octet", f"array({unpacked}) AS levels")
        .groupBy(F.expr(f"octet >> {_SLICE_BITS - 3}").alias("slice"))
        .agg(F.expr(collect_sorted("octet")))
        .selectExpr(collect_sorted("slice"))
    )
    # Let each task count all buckets in the faster of its two hash maps, using a columnar layout.
    aggregation_conf = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_CELL_BITS),
        "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    }
    with default_settings(hashed_lines.sparkSession, aggregation_conf):
        return checkpoint(frequency_table)


def _compute_signatures(hashed_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the hash, word count, bitmap and ``prefix`` of each line that has words.

    Words that map to the same token remain separate entries, so a collision can add a candidate
    but cannot cause a false negative.
    """

    def xor_bitmap(bit_template: str) -> Column:
        block = (f"get(tokens, start | {i})" for i in range(_BLOCK_TOKENS))
        bits = (
            f"coalesce({bit_template.format(token=token)} << {token}, 0L)"
            for token in block
        )
        return F.bit_xor(F.expr(" ^ ".join(bits)))

    level = f"coalesce(levels[h >>> {64 - _CELL_BITS}] << {_HASH_BITS}, 0)"
    tokens = f"transform(hashes, h -> {level} | int(h & {(1 << _HASH_BITS) - 1}))"
    min_overlap = f"ceil(size * {threshold.numerator}L / {threshold.denominator})"
    prefix_length = (
        f"int(size - {min_overlap} + 1 + size div {_WORDS_PER_EXTRA_OVERLAP})"
    )
    return (
        # Spark interprets every expression that feeds a lambda. The explode keeps this step in codegen.
        hashed_lines.withColumn(
            "hashes", F.explode(F.array(F.array_distinct("hashes")))
        )
        .withColumn("levels", _build_frequency_table(hashed_lines).scalar())
        .selectExpr("line", f"{tokens} AS tokens")
        # Give each duplicate line its own ID, or their bits would cancel in the XOR.
        .selectExpr(
            "*", "size(tokens) AS size", "monotonically_increasing_id() AS copy"
        )
        .selectExpr("*", f"slice(sort_array(tokens), 1, {prefix_length}) AS prefix")
        .selectExpr("*", f"explode(sequence(0, size - 1, {_BLOCK_TOKENS})) AS start")
        .groupBy("copy", "line", "size", "prefix")
        .agg(
            xor_bitmap("1L").alias("bits"),
            xor_bitmap("bigint(({token} >> 6) & 1)").alias("high_bits"),
        )
        .selectExpr(
            "line", "size", "bits ^ high_bits AS low_bits", "high_bits", "prefix"
        )
    )


def _count_signatures(signatures: DataFrame) -> DataFrame:
    # Without the ``place`` struct, Spark can use a hash aggregate instead of a sort aggregate.
    return _checkpoint_hashes(signatures.groupBy(*signatures.columns).count())


def _build_line_signatures(
    texts: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the ``place`` of each ``line`` that has words, and the distinct signatures with counts.

    The texts are tokenized only once.
    """
    # The cache copies each array whole, whereas Parquet would encode every element.
    hashed_lines = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
    nonempty = hashed_lines.filter("size(hashes) > 0")
    location = "struct(struct(late, id, hash) AS doc, line_no) AS place"
    try:
        return _checkpoint_hashes(
            nonempty.selectExpr("line", location)
        ), _count_signatures(_compute_signatures(nonempty, threshold))
    finally:
        hashed_lines.unpersist(blocking=True)


def _extra_overlap(size: Column, other_size: Column) -> Column:
    return F.floor(F.least(size, other_size) / _WORDS_PER_EXTRA_OVERLAP)


def _distance_lower_bound() -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on the number of differing words.

    Each word flips one bit, so every differing bit implies a word that only one line has.
    """
    low, high = (
        F.expr(f"own.{half} ^ other.{half}") for half in ("low_bits", "high_bits")
    )
    return F.bit_count(low) + F.bit_count(high)


def _may_match(threshold: Fraction) -> Column:
    """Build the length, positional and bitmap filters for entries aliased ``own`` and ``other``."""
    num, denom = threshold.as_integer_ratio()
    size = F.col("own.size").cast("long")
    other_size = F.col("other.size").cast("long")
    length_filter = (size * denom >= other_size * num) & (
        other_size * denom >= size * num
    )
    remaining_words = F.least(
        size - F.col("own.position"), other_size - F.col("other.position")
    )
    max_overlap = remaining_words + _extra_overlap(size, other_size)
    positional_filter = max_overlap * (denom + num) >= (size + other_size) * num
    bitmap_filter = _distance_lower_bound() * (denom + num) <= (size + other_size) * (
        denom - num
    )
    return bitmap_filter & length_filter & positional_filter


def _is_indexed(threshold: Fraction) -> Column:
    """Check whether an entry can pass the positional filter against an equal or longer line."""
    num, denom = threshold.as_integer_ratio()
    size = F.col("size").cast("long")
    max_overlap = size - F.col("position") + _extra_overlap(size, size)
    return max_overlap * (denom + num) >= 2 * size * num


def _filter_matching_entries(
    entries: DataFrame, other_entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the entries that pass the filters against a different line in ``other_entries``."""
    # Half the bitmap rejects most pairs before any arithmetic that Spark checks for overflow.
    distance_limit = F.col("own.size") * float(1 / threshold - 1) + 1
    condition = F.expr("bit_count(own.low_bits ^ other.low_bits)") < distance_limit
    condition &= _may_match(threshold) & F.expr(
        "own.token = other.token AND own.line <> other.line"
    )
    return entries.alias("own").join(other_entries.alias("other"), condition, "semi")


def _find_candidate_entries(
    signatures: DataFrame, threshold: Fraction
) -> tuple[DataFrame, HotKeys]:
    """Find the prefix entries that pass the filters against another line or have a hot token.

    In any candidate pair, the shorter line's entry is indexed. All entries probe the index, and the
    few unindexed entries that match then look up their indexed counterparts, which may therefore
    appear twice. Unindexed entries hold the more frequent words and are never compared with each
    other.
    """
    entries = signatures.select("*", F.posexplode("prefix").alias("position", "token"))
    entries = entries.select(
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _ENTRY_COLUMNS)
    )
    hot_keys = find_hot_keys(entries, "token")
    cold_entries = entries.filter(~is_hot(hot_keys, "token"))
    is_indexed = _is_indexed(threshold)
    # Both join sides reuse one shuffle: they need no null checks, and Spark pushes nothing down
    # past a partition-dependent filter.
    partitioned = cold_entries.repartition("token").filter(F.spark_partition_id() >= 0)
    matched = _checkpoint_hashes(
        _filter_matching_entries(partitioned, partitioned.filter(is_indexed), threshold)
    )
    unindexed = matched.filter(~is_indexed)
    reverse_matches = _filter_matching_entries(
        prefilter_by_batch_keys(cold_entries.filter(is_indexed), unindexed, "token"),
        unindexed,
        threshold,
    )
    return (
        matched.union(
            _checkpoint_hashes(
                reverse_matches.union(entries.filter(is_hot(hot_keys, "token")))
            )
        ),
        hot_keys,
    )


def _find_candidate_occurrences(
    lines: DataFrame, duplicates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each ``place`` of lines that repeat or are ``near`` another. No others are removed."""
    flags = duplicates.selectExpr("line", "false AS near").union(
        entries.selectExpr("line", "true")
    )
    candidates = (
        flags.groupBy("line").agg(F.max("near").alias("near")).hint("shuffle_hash")
    )
    hot_keys = find_hot_keys(lines, "line")
    return _checkpoint_hashes(
        salted_join(
            lines.select("line", "place"), candidates, ["line"], hot_left=hot_keys
        )
    )


def _attach_line_text(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``first`` location and the ``text`` at that location."""
    candidate_docs = prefilter_by_batch_keys(
        texts.withColumn("id", F.col("doc.id")),
        first_occurrences.select("first.doc.id"),
        "id",
    )
    lines = _explode_lines(candidate_docs).withColumnRenamed("place", "first")
    candidate_lines = prefilter_by_batch_keys(
        lines, first_occurrences, "first"
    ).distinct()
    return _checkpoint_hashes(
        candidate_lines.join(first_occurrences, "first").select("line", "first", "text")
    )


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``line`` with its earliest ``match`` among the pairs that meet the threshold."""
    joined = pairs = _checkpoint_hashes(pairs)
    for side in (
        line_texts.toDF("other_line", "match", "other_text"),
        line_texts.drop("first"),
    ):
        join_key = side.columns[0]
        joined = salted_join(
            joined, side, [join_key], hot_left=find_hot_keys(pairs, join_key)
        )
    words = (tokenize_line(F.col(name)) for name in ("text", "other_text"))
    overlap = F.size(F.array_intersect(*words)).cast("long")
    num, denom = threshold.as_integer_ratio()
    similar = joined.filter(overlap * (denom + num) >= F.col("sizes") * num)
    return _checkpoint_hashes(
        similar.groupBy("line").agg(F.min("match").alias("match"))
    )


def _find_near_matches(
    entries: DataFrame, hot_keys: HotKeys, line_texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each distinct ``line`` that is similar to an earlier line, with one such ``match``."""
    entries = _checkpoint_hashes(
        entries.join(line_texts.select("line", "first"), "line").distinct()
    )

    def find_candidate_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
        condition = _may_match(threshold) & F.expr("other.first < own.first")
        sides = index.alias("other"), probes.alias("own")
        return salted_join(
            *sides, ["token"], hot_left=hot_keys, condition=condition
        ).select(
            "own.line",
            F.col("other.line").alias("other_line"),
            F.expr("bigint(own.size) + other.size").alias("sizes"),
            _distance_lower_bound().cast("long").alias("distance"),
            _extra_overlap(F.col("own.size"), F.col("other.size")).alias("extra"),
        )

    # Break ties on the other line's hash so that the match is deterministic across reruns.
    sort_key = F.expr("(distance << 48) | (other_line >>> 16)")
    closest = (F.min_by(name, sort_key).alias(name) for name in ("other_line", "sizes"))
    first_pass_pairs = find_candidate_pairs(
        entries, top_per_key(entries, ["token"], "first", count=_EARLY_LINES)
    )
    first_pass_matches = _verify_pairs(
        first_pass_pairs.groupBy("line").agg(*closest), line_texts, threshold
    )
    remaining_pairs = find_candidate_pairs(
        entries.join(first_pass_matches, "line", "anti"), entries
    )
    overlap_counts = remaining_pairs.groupBy(
        "line", "other_line", "sizes", "extra"
    ).count()
    candidates = overlap_counts.filter("count > extra").drop("count", "extra")
    return first_pass_matches.union(_verify_pairs(candidates, line_texts, threshold))


def _find_duplicate_lines(
    texts: DataFrame,
    occurrences: DataFrame,
    entries: DataFrame,
    hot_keys: HotKeys,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``place`` of each line to remove and the location of an earlier ``match``."""
    first_occurrences = _checkpoint_hashes(
        occurrences.groupBy("line", "near").agg(F.min("place").alias("first"))
    )
    line_texts = _attach_line_text(texts, first_occurrences.filter("near"))
    line_matches = first_occurrences.join(
        _find_near_matches(entries, hot_keys, line_texts, threshold), "line", "left"
    )
    return (
        salted_join(
            occurrences.drop("near"),
            line_matches,
            ["line"],
            hot_left=find_hot_keys(occurrences, "line"),
        )
        .selectExpr("place", "if(place = first, match, first) AS match")
        .filter("match IS NOT NULL")
    )


def _find_removals_by_doc(
    texts: DataFrame, threshold: Fraction, native: bool
) -> DataFrame:
    """Return each ``doc`` that has duplicates, with its ``removed`` lines and their matches."""
    num, denom = threshold.as_integer_ratio()

    def prefix_length(size):
        return size * (denom - num) // denom + 1 + size // _WORDS_PER_EXTRA_OVERLAP

    if native:
        lines, signatures = _build_line_signatures(texts, threshold)
    else:
        lines = _checkpoint_hashes(compute_signatures_with_arrays(texts, prefix_length))
        signatures = _count_signatures(lines.drop("place"))
    entries, hot_keys = _find_candidate_entries(signatures, threshold)
    removal = F.expr(
        "struct(place.line_no, match.doc.id AS match_doc_id, match.line_no AS match_line_no)"
    )
    # Pairs for hot tokens are distributed by input partition, so they need many partitions.
    with default_settings(texts.sparkSession, {} if hot_keys else _FULL_SCAN_CONF):
        occurrences = _find_candidate_occurrences(
            lines, signatures.filter("count > 1"), entries
        )
        release_materialized(lines, signatures)
        return _checkpoint_hashes(
            _find_duplicate_lines(texts, occurrences, entries, hot_keys, threshold)
            .groupBy(F.col("place.doc").alias("doc"))
            .agg(F.sort_array(F.collect_set(removal)).alias("removed"))
        )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, *, native: bool = True
) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are ordered by ``doc_id`` and then by position in ``text``. The earlier line may be in the
    same document and may itself be removed. Every row is returned with its deduplicated text,
    ``n_removed``, and ``removed``: the zero-based number of each removed line, with the
    ``match_doc_id`` and ``match_line_no`` of a line it duplicates. Lines and words are identified
    by 64-bit hashes until the final comparison.

    If ``native`` is true, only DataFrame functions are used. Otherwise, words are counted and
    ranked on Arrow arrays, which removes the same lines with less CPU time.

    Null IDs sort last, and different texts with the same ID are ordered by hash. Rows with the same
    ID and text are treated as one document and get the same result. Null texts and lines without
    words are left unchanged. Long lines are compared in full. Other columns pass through unless an
    output column has the same name, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    aliased = AliasedTable(docs)
    text = null_as_empty(aliased["text"])
    doc_id = aliased["doc_id"]
    doc_key = F.struct(
        doc_id.isNull().alias("late"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    texts = aliased.rows.select(doc_key.alias("doc"), text.alias("text"))
    removals = _find_removals_by_doc(
        texts, Fraction(threshold).limit_denominator(10_000), native
    )
    joined = aliased.rows.withColumn("doc", doc_key).join(
        removals.hint("shuffle_hash"), "doc", "left"
    )
    removed = F.coalesce("removed", F.array())
    return aliased.restored(
        joined,
        text=remove_lines(aliased["text"], F.col("removed.line_no")),
        n_removed=F.size(removed).cast("long"),
        removed=removed,
    )
