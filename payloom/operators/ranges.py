"""Range-minimum lookup of later events within an amount range, without a pairwise join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.skew import find_hot_keys, salt_count
from payloom.sources.sizes import get_shuffle_partitions


def find_earliest_end(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each probe with the minimum ``end`` of its matching candidates; drop unmatched probes.

    A candidate matches if it has the same key, its ``amount`` is between the probe's ``least`` and
    ``most`` inclusive, and its ``at`` is greater than the probe's ``after``. These values are all
    integers. Runs in O(n log² n) regardless of the number of matches. Hot keys are salted on both
    sides, so their probes may return one row per candidate salt.
    """
    passthrough_cols = [
        name for name in probes.columns if name not in (*keys, "least", "most", "after")
    ]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_group(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        def dense_rank(*columns: pa.ChunkedArray) -> list[np.ndarray]:
            values = np.concatenate([column.to_numpy() for column in columns])
            offsets = np.cumsum([len(column) for column in columns[:-1]])
            return np.split(np.unique(values, return_inverse=True)[1], offsets)

        key, probe_key = dense_rank(candidate_table["_key"], probe_table["_key"])
        amount, min_amount, max_amount = dense_rank(
            candidate_table["amount"], probe_table["least"], probe_table["most"]
        )
        event_time, probe_time = dense_rank(candidate_table["at"], probe_table["after"])
        end_values, end_rank = np.unique(
            candidate_table["end"].to_numpy(), return_inverse=True
        )
        by_amount = (key << 32 | amount).argsort()
        amount_index = (key << 32 | amount)[by_amount]
        event_time = event_time[by_amount]
        end_rank = end_rank[by_amount]
        low = amount_index.searchsorted(probe_key << 32 | min_amount)
        high = amount_index.searchsorted(probe_key << 32 | max_amount, "right")

        # As in a segment tree, an amount range decomposes into blocks of 1, 2, 4, ... candidates,
        # at most two per size. Each block is sorted by time and stores suffix minima of ``end``.
        best_rank = np.full(len(probe_table), len(end_values))
        block = np.arange(len(candidate_table))
        while (is_active := low < high).any():
            by_time = (block << 32 | event_time).argsort()
            time_index = (block << 32 | event_time)[by_time]
            suffix_min = np.minimum.accumulate((block << 32 | end_rank)[by_time][::-1])[
                ::-1
            ]
            suffix_min = np.append(suffix_min, np.iinfo(np.int64).max)
            for bound, boundary_block in ((low, low), (high, high - 1)):
                rows = np.flatnonzero(is_active & (bound % 2 == 1))
                suffix_start = time_index.searchsorted(
                    boundary_block[rows] << 32 | probe_time[rows], "right"
                )
                best_rank[rows] = np.minimum(
                    best_rank[rows],
                    suffix_min[suffix_start] - (boundary_block[rows] << 32),
                )
            low = (low + 1) >> 1
            high = high >> 1
            block = block >> 1

        has_match = best_rank < len(end_values)
        matched = probe_table.select(passthrough_cols).filter(
            pa.array(has_match, pa.bool_())
        )
        return matched.append_column("end", pa.array(end_values[best_rank[has_match]]))

    num_salts = salt_count(
        find_hot_keys(probes, *keys) | find_hot_keys(candidates, *keys), *keys
    )
    num_groups = get_shuffle_partitions(probes.sparkSession)

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.select(
            "*",
            F.pmod(F.hash(*df.columns), num_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(replica_col),
        )
        keyed = salted.withColumn("_key", F.to_json(F.struct(*keys, "_row", "_column")))
        with_group = keyed.withColumn("_group", F.pmod(F.xxhash64("_key"), num_groups))
        return with_group.drop(*keys, "_row", "_column").groupBy("_group")

    output_schema = probes.select(
        *passthrough_cols, F.lit(None).cast("long").alias("end")
    ).schema
    cogrouped = salt_and_group(probes, "_row", "_column").cogroup(
        salt_and_group(candidates, "_column", "_row")
    )
    return cogrouped.applyInArrow(search_group, output_schema)
