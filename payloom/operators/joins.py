"""Equi-joins that salt null and hot keys to spread them across tasks.

Rows are salted by their input partition id. Unlike a row hash it separates identical rows, and
unlike a random number it stays the same when a failed task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import all_of
from payloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_join_keys,
    find_hot_keys,
    is_hot,
    salt_count,
)
from payloom.sources.sizes import is_small, get_shuffle_partitions

# Maximum number of 64-bit words in the Bloom filter of ``prefilter_by_batch_keys``, regardless of
# batch size. The false positive rate is about 1% for a batch of ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return all_of(F.isnotnull(key) for key in keys)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Join and return the left columns followed by the right side's non-key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    key_conditions = (
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        all_of([*key_conditions, *conditions]),
        how,
    )
    return joined.drop(*right_aliases.values())


def _join_with_salted_nulls(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Join, spreading null keys across partitions with placeholder values that never match.

    The right side keeps its own keys, so it is not shuffled if it is grouped or bucketed by them.
    """
    salted_names = {key: f"_route_{key}" for key in on}
    placeholder = F.spark_partition_id().cast("string")
    salted = left.withColumns(
        {
            salted_names[key]: F.coalesce(
                key, placeholder.try_cast(left.schema[key].dataType)
            )
            for key in on
        }
    )
    right = right.withColumnsRenamed(salted_names)
    salted_keys = list(salted_names.values())
    return _join(
        salted, right, salted_keys, how, _all_keys_not_null(on), *conditions
    ).drop(*salted_keys)


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: tuple[HotKeys, HotKeys],
    salt_exprs: tuple[Column, Column],
    *conditions: Column,
) -> DataFrame:
    """Salt each side's hot keys, and join every combination of left and right salts."""
    hot_left, hot_right = hot_keys
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_left_salts = salt_count(hot_left, *on)
    num_right_salts = salt_count(hot_right, *on)
    num_replicas = num_right_salts
    replicates_outer_rows = how == "left" and bool(hot_right)
    if replicates_outer_rows:
        # Only replicate rows that are guaranteed a match, so their unmatched replicas can safely
        # be dropped. The broadcast has one row per hot key.
        right = right.withColumn("_found", F.lit(True))
        present_keys = right.filter(is_hot(hot_right, *on)).selectExpr(
            *on, "true AS _repeated"
        )
        left = _join(left, F.broadcast(present_keys.distinct()), on, "left")
        num_replicas = F.when(F.col("_repeated"), num_right_salts).otherwise(1)

    def explode_salts(num_salts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_salts - 1))

    left_salt = F.pmod(
        salt_exprs[0],
        F.when(_all_keys_not_null(on), num_left_salts).otherwise(num_partitions),
    )
    left = left.withColumn("_left_part", left_salt)
    keys = [*on, "_left_part"]
    right = right.filter(_all_keys_not_null(on)).withColumn(
        "_left_part", explode_salts(num_left_salts)
    )
    if hot_right:
        left = left.withColumn("_right_part", explode_salts(num_replicas))
        keys = [*keys, "_right_part"]
        right = right.withColumn("_right_part", F.pmod(salt_exprs[1], num_right_salts))
    if hot_left.keys() & hot_right.keys():
        # Small partitions can still produce many pairs, so stop Spark from coalescing them.
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    joined = _join(left, right, keys, how, *conditions)
    if replicates_outer_rows:
        joined = joined.filter("_found OR _repeated IS NULL")
    return joined.drop("_left_part", "_right_part", "_found", "_repeated")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys = NO_HOT_KEYS,
    hot_right: HotKeys = NO_HOT_KEYS,
    condition: Column | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` equi-join with an optional condition.

    Each hot key gets a number of salts based on its size, and matching rows on the other side are
    replicated for every salt. ``hot_right`` is only supported for inner joins and for left joins
    without a condition.
    """
    if hot_right and not (how == "inner" or (how == "left" and condition is None)):
        raise ValueError("this kind of join cannot spread the keys of its right side")
    conditions = [] if condition is None else [condition]
    if not hot_left and not hot_right:
        join = _join_with_salted_nulls if how in ("left", "anti") else _join
        return join(left, right, on, how, *conditions)
    salt_exprs = F.spark_partition_id(), F.spark_partition_id()
    return _grid_join(
        left, right, on, how, (hot_left, hot_right), salt_exprs, *conditions
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_id: str,
    sieve: bool = False,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join in which a key may have many rows on both sides.

    A key's salt count depends on its number of pairs. Left rows are salted by a hash of the column
    ``left_id``, and null-key rows bypass the join, so filters on the result push down to the left
    scan. With ``sieve``, ``prefilter_by_batch_keys`` first filters the right side by the left
    side's values of the first key.
    """
    hot_keys = find_hot_join_keys(left, right, on)
    non_null_left = left.filter(_all_keys_not_null(on))
    if sieve:
        right = prefilter_by_batch_keys(right, non_null_left, on[0])
    if any(hot_keys):
        salt_exprs = F.hash(left_id), F.hash(F.spark_partition_id(), *right.columns)
        joined = _grid_join(non_null_left, right, on, how, hot_keys, salt_exprs)
    else:
        joined = _join(non_null_left, right, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        left.filter(~_all_keys_not_null(on)), allowMissingColumns=True
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, unless it comes from a small input.

    Spark estimates size from the compressed files and the fraction of columns read, so it would
    otherwise broadcast the keys of a wide feed even when they take hundreds of megabytes.
    """
    return df if is_small(df) else df.hint("merge")


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left-join a lookup table, with a broadcast if it is small and a salted join otherwise."""
    if not is_small(lookup):
        hot_keys = find_hot_keys(left, *on)
        return salted_join(
            left, lookup, on, "left", hot_left=hot_keys, condition=condition
        )
    conditions = [] if condition is None else [condition]
    return _join(left, F.broadcast(lookup), on, "left", *conditions)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return all rows of ``history`` whose key occurs in ``batch``, plus some false positives.

    A Bloom filter of the batch's keys is applied as the history is scanned, so an incremental
    run shuffles about as many rows as its batch has. Each key sets three bits of one word.
    """
    if is_small(history):
        return history
    key_hash = f"xxhash64({key})"
    word_index = F.expr(f"pmod({key_hash} >> 18, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return history.join(F.broadcast(bloom_filter), might_contain, "semi")
