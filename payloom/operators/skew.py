"""Skew detection: find the hot keys that have too many rows for one task.

Hot keys only affect how work is partitioned: joins salt them and windows slice them. Results are
the same regardless of which keys are marked as hot.
"""

import logging
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.sources.sizes import is_small, get_shuffle_partitions

# A key is hot if it has more rows than the average shuffle partition, and at least
# MIN_HOT_ROWS. The setting overrides this rule with a fixed row threshold.
HOT_ROWS_SETTING = "spark.payloom.hotKeyRows"
MIN_HOT_ROWS = 20_000

# In a many-to-many join, a key is also hot once its pairs reach this multiple of the row threshold.
PAIRS_PER_HOT_ROW = 50

# A key outside the top 10,000 holds under 0.01% of the rows and needs no skew handling.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the threshold.
_SAMPLED_ROWS = 25

# Salt buckets are smaller than a task's share of rows, because several may hash to the same task.
_PARTS_PER_SHARE = 4

# Maps each hot key to its salt count. Keys are stored as hashes,
# which keeps account numbers and ids out of query plans and logs.
HotKeys = dict[int, int]
NO_HOT_KEYS: HotKeys = {}

_log = logging.getLogger(__name__)


def _round_salt_count(num_salts: float, num_partitions: int) -> int:
    """Round up to a power of two to limit branches in the plan, capped at ``num_partitions``."""
    return min(1 << math.ceil(math.log2(max(num_salts, 1))), num_partitions)


def find_hot_keys(df: DataFrame, *keys: Column | str) -> HotKeys:
    """Estimate the most frequent non-null keys from a sample of the key columns.

    Pass the source feed rather than a DataFrame that is costly to compute. Small inputs are not read.
    """
    if is_small(df):
        return NO_HOT_KEYS
    fixed_threshold = df.sparkSession.conf.get(HOT_ROWS_SETTING, None)
    threshold = int(fixed_threshold or MIN_HOT_ROWS)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_threshold = min(threshold, _SAMPLED_ROWS)
    sample = df.select(*keys).sample(sample_threshold / threshold, seed=0).dropna()
    frequent_keys = (
        sample.rollup(F.xxhash64(*sample.columns))
        .count()
        .filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
    )
    counts = dict(frequent_keys.take(MAX_HOT_KEYS + 1))
    sample_size = counts.pop(None, 0)
    rows_per_partition = 0 if fixed_threshold else sample_size / num_partitions
    hot_keys = {
        key: _round_salt_count(
            _PARTS_PER_SHARE * count / max(rows_per_partition, sample_threshold),
            num_partitions,
        )
        for key, count in counts.items()
        if count > rows_per_partition
    }
    if hot_keys:
        _log.info("found %d hot values of %s", len(hot_keys), ", ".join(sample.columns))
    return hot_keys


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Find the hot keys on each side of a many-to-many join.

    A key can be hot by its row count on either side or by their product. Even small inputs can
    have a large product, so they are sampled too, in a single task.
    """
    spark = left.sparkSession
    threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    pair_threshold = PAIRS_PER_HOT_ROW * threshold
    sample_rate = min(1.0, _SAMPLED_ROWS / min(threshold, math.sqrt(pair_threshold)))
    all_keys = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false")
    )
    sample = (
        (all_keys.coalesce(1) if is_small(all_keys) else all_keys)
        .sample(sample_rate, seed=0)
        .dropna()
    )
    estimated_rows = (
        F.count_if(side) / sample_rate for side in (F.col("_left"), ~F.col("_left"))
    )
    load = F.expr(
        f"greatest(own / {threshold}, other / {threshold}, own * other / {pair_threshold})"
    )
    counts = (
        sample.groupBy(F.xxhash64(*on)).agg(*estimated_rows).toDF("key", "own", "other")
    )

    hot_keys: tuple[HotKeys, HotKeys] = ({}, {})
    for key, *row_counts in (
        counts.filter(load >= 1).orderBy(load.desc()).take(MAX_HOT_KEYS)
    ):
        num_cells = _PARTS_PER_SHARE * math.prod(row_counts) / pair_threshold
        for side, side_count, other_count in zip(
            hot_keys, row_counts, reversed(row_counts)
        ):
            num_salts = (
                _PARTS_PER_SHARE * side_count / threshold
                if side_count >= threshold
                else 1
            )
            if num_cells >= _PARTS_PER_SHARE:
                # Square grid cells minimise row replication, and a few per task are enough.
                grid_size = min(num_cells, _PARTS_PER_SHARE * num_partitions)
                num_salts = min(
                    max(math.sqrt(grid_size * side_count / other_count), 2),
                    grid_size / 2,
                )
            if num_salts > 1:
                side[key] = _round_salt_count(num_salts, num_partitions)
    return hot_keys


def is_hot(hot_keys: Collection[int], *keys: str) -> Column:
    """Return a predicate for whether the row's key is in ``hot_keys``."""
    if not hot_keys:
        return F.lit(False)
    hashes = ", ".join(f"{value}L" for value in sorted(hot_keys))
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")


def salt_count(hot_keys: HotKeys, *keys: str) -> Column:
    """Return the number of salts for the row's key, or 1 if the key is not hot."""
    cases = (
        F.when(
            is_hot([key for key in hot_keys if hot_keys[key] == num_salts], *keys),
            num_salts,
        )
        for num_salts in sorted(set(hot_keys.values()))
    )
    return F.coalesce(*cases, F.lit(1))
