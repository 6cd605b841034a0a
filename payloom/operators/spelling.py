"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

Each text is split into 3k segments. Up to k edits affect at most k of them, so a close match leaves
the other two thirds of the text unchanged. Texts are therefore hashed into buckets, one for each
combination of edited segments, and only compared within a bucket. A bucket that is still oversized,
as with numbered company names, is split recursively on the text of its edited segments.
"""

import json
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import evaluate_once
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.sources.scratch import materialize, materialize_with_count


def _explode_options(options: Iterable[tuple[int, ...]]) -> Column:
    """Explode ``options`` into one row per option, each as an integer array."""
    return F.explode(F.from_json(F.lit(json.dumps(list(options))), "array<array<int>>"))


def _length_deltas(max_edits: int, max_growth: int) -> list[tuple[int, ...]]:
    """List the length changes of ``max_edits`` segments with absolute sum up to ``max_growth``."""
    all_deltas = product(range(-max_growth, max_growth + 1), repeat=max_edits)
    return [deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_growth]


def _split_buckets(texts: DataFrame, max_edits: int, max_growth: int) -> DataFrame:
    """Split each ``bucket`` on the unchanged part of ``rest``; the edited part is the new ``rest``.

    Segment boundaries are based on the unedited text, whose length is ``size``. On the edited side,
    every possible length change of the edited segments is tried.
    """
    num_segments = 3 * max_edits
    length = F.length("rest").cast("long")
    deltas = F.col("growth")
    variants = (
        texts.withColumn(
            "damaged", _explode_options(combinations(range(num_segments), max_edits))
        )
        .withColumn("growth", _explode_options(_length_deltas(max_edits, max_growth)))
        .withColumn("size", length - sum(deltas[i] for i in range(max_edits)))
        .filter("size >= 0")
    )

    unchanged, edited = [], []
    previous_end = offset = F.lit(0)
    for i in range(max_edits):
        segment = F.col("damaged")[i]
        start = F.floor(segment * F.col("size") / num_segments) + offset
        offset += deltas[i]
        end = F.floor((segment + 1) * F.col("size") / num_segments) + offset
        variants = variants.filter(start <= end)
        unchanged.append(F.substr("rest", previous_end + 1, start - previous_end))
        edited.append(F.substr("rest", start + 1, end - start))
        previous_end = end
    unchanged.append(F.substr("rest", previous_end + 1))

    bucket = F.xxhash64("bucket", "size", "damaged", *unchanged).alias("bucket")
    return variants.select(
        "text", evaluate_once(bucket), F.concat(*edited).alias("rest"), "size"
    )


def _find_oversized_buckets(
    texts: DataFrame, targets: DataFrame, max_edits: int, crowd: int
) -> DataFrame | None:
    """Return the buckets that are cheaper to split than to compare, or None if there are none.

    Splitting replicates targets more than texts, so it only pays off for buckets with many targets
    and even more texts. In all other buckets one side is bounded, so comparison cost is linear.
    """

    def find_buckets_larger_than(df: DataFrame, limit: int) -> DataFrame | None:
        oversized = (
            df.groupBy("bucket").count().filter(F.col("count") > limit).select("bucket")
        )
        buckets, count = materialize_with_count(oversized)
        return buckets if count else None

    large_target_buckets = find_buckets_larger_than(
        targets.filter(F.col("size") > max_edits), crowd
    )
    if large_target_buckets is None:
        return None
    fanout = len(_length_deltas(max_edits, max_growth=max_edits))
    return find_buckets_larger_than(
        texts.join(large_target_buckets, "bucket", "semi"), crowd * fanout
    )


def find_fuzzy_matches(
    texts: DataFrame, targets: DataFrame, max_distance: int, crowd: int = 64
) -> DataFrame:
    """Return each ``text`` and ``target`` pair within ``max_distance`` edits, and its ``distance``.

    Each input is a single column of distinct values, and ``targets`` should be the smaller. A bucket
    with at most ``crowd`` targets is never split.
    """
    max_edits = max(max_distance, 1)
    texts, targets = (
        side.toDF("text").selectExpr("text", "0L AS bucket", "text AS rest")
        for side in (texts, targets)
    )
    candidates = []
    while True:
        texts = _split_buckets(texts, max_edits, max_growth=0)
        targets = _split_buckets(targets, max_edits, max_growth=max_edits)
        oversized = _find_oversized_buckets(texts, targets, max_edits, crowd)
        leaf_targets = (
            targets if oversized is None else targets.join(oversized, "bucket", "anti")
        )
        leaf_targets = leaf_targets.selectExpr("bucket", "text AS target")
        pairs = salted_join(
            texts, leaf_targets, ["bucket"], hot_left=find_hot_keys(texts, "bucket")
        )
        candidates.append(pairs.select("text", "target"))
        if oversized is None:
            break
        texts, targets = (
            materialize(side.join(oversized, "bucket", "semi").drop("size").distinct())
            for side in (texts, targets)
        )

    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance", F.levenshtein("text", "target", max_distance))
        .filter("distance >= 0")
        .distinct()
    )
