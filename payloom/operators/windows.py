"""Skew-resistant window functions for data where one key has a large share of all rows.

A standard window sends all rows of a key to one task. Here hot keys are range-partitioned into
consecutive slices of about equal size. Each slice is processed independently and then adjusted
using a summary with one row per slice. All other keys go through a single standard window.

Keys and ordering columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.operators.skew import NO_HOT_KEYS, HotKeys, is_hot
from payloom.sources.scratch import materialize
from payloom.sources.sizes import get_shuffle_partitions


class Running(NamedTuple):
    """A running aggregate of a column, with a function to combine two partial results."""

    column: str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, column: str) -> "Running":
        """Create a running sum."""
        return cls(
            column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def max(cls, column: str) -> "Running":
        """Create a running maximum."""
        return cls(column, F.max, F.greatest)

    @classmethod
    def min(cls, column: str) -> "Running":
        """Create a running minimum."""
        return cls(column, F.min, F.least)


class _HotKeySlices:
    """The hot-key ``rows``, with a ``_slice`` id that increases with the sort order within each key.

    Rows that tie in the sort order are split further by source partition. The range bounds are
    sampled, so the slices are materialized once to keep them the same for all downstream reads.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        hot: HotKeys,
    ):
        partitioned = (
            rows.filter(is_hot(hot, *keys))
            .withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(rows.sparkSession), *keys, *order_cols, "_origin"
            )
        )
        self.rows = materialize(
            partitioned.drop("_origin").withColumn("_slice", F.spark_partition_id())
        )
        self.keys, self.id = keys, [*keys, "_slice"]
        self.in_order = Window.partitionBy(*keys).orderBy("_slice")

    def attach(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        """Broadcast-join a per-slice summary of at most ``len(hot) + get_shuffle_partitions(spark)`` rows."""
        return rows.join(F.broadcast(summary), self.id)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, Running],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add named running aggregates per key, up to each row's ``order_col`` value, including ties."""

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return {
            name: agg.aggregate(agg.column).over(window)
            for name, agg in aggregates.items()
        }

    non_hot_result = rows.filter(~is_hot(hot, *keys)).withColumns(
        build_window_columns(keys)
    )
    if not hot:
        return non_hot_result

    slices = _HotKeySlices(rows, keys, [order_col], hot)
    partials = slices.rows.withColumns(build_window_columns(slices.id))
    ties_with_next_slice = F.col(order_col) == F.col("_next_start")
    adjusted_cols = []
    for name, agg in aggregates.items():
        cumulative = agg.combine(F.col(f"_earlier_{name}"), F.col(name))
        with_ties = agg.combine(
            cumulative, F.when(ties_with_next_slice, F.col(f"_tied_{name}"))
        )
        adjusted_cols.append(with_ties.cast(partials.schema[name].dataType).alias(name))
    hot_result = slices.attach(
        partials, _compute_slice_carryover(slices, order_col, aggregates)
    ).select(*rows.columns, *adjusted_cols)
    return non_hot_result.unionByName(hot_result)


def _compute_slice_carryover(
    slices: _HotKeySlices, order_col: str, aggregates: Mapping[str, Running]
) -> DataFrame:
    """Compute the contribution of the other slices to each slice's running aggregates.

    ``_earlier_<name>`` covers all earlier slices. ``_tied_<name>`` covers the rows of later slices
    whose ``order_col`` equals ``_next_start``, the first ordering value of the next slice.
    """
    slice_starts = slices.rows.groupBy(*slices.id).agg(F.min(order_col).alias("_start"))
    is_slice_start = F.col(order_col) == F.col("_start")
    agg_exprs = []
    for name, (column, aggregate, _) in aggregates.items():
        agg_exprs.append(aggregate(column).alias(f"_whole_{name}"))
        agg_exprs.append(
            aggregate(F.when(is_slice_start, F.col(column))).alias(f"_head_{name}")
        )
    summary = (
        slices.attach(slices.rows, slice_starts)
        .groupBy(*slices.id, "_start")
        .agg(*agg_exprs)
    )

    preceding_window = slices.in_order.rowsBetween(Window.unboundedPreceding, -1)
    same_start_window = Window.partitionBy(*slices.keys, "_start").orderBy(
        F.desc("_slice")
    )
    carryover_cols = [F.lead("_start").over(slices.in_order).alias("_next_start")]
    for name, (_, aggregate, _) in aggregates.items():
        head_col = f"_head_{name}"
        summary = summary.withColumn(
            head_col, aggregate(head_col).over(same_start_window)
        )
        carryover_cols.append(
            aggregate(f"_whole_{name}").over(preceding_window).alias(f"_earlier_{name}")
        )
        carryover_cols.append(
            F.lead(head_col).over(slices.in_order).alias(f"_tied_{name}")
        )
    return summary.select(*slices.id, *carryover_cols)


def with_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    shown: Sequence[str],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add the row number, row count, and lag and lead values within each key.

    The new columns are ``position`` (1-based), ``length``, and the structs ``previous`` and
    ``following`` with the ``shown`` columns of the adjacent rows, null at either end.
    """
    payload = F.struct(*shown)

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "position": F.row_number().over(window).cast("long"),
            "length": F.count("*").over(unbounded_window),
            "previous": F.lag(payload).over(window),
            "following": F.lead(payload).over(window),
        }

    non_hot_result = rows.filter(~is_hot(hot, *keys)).withColumns(
        build_window_columns(keys)
    )
    if not hot:
        return non_hot_result

    slices = _HotKeySlices(rows, keys, order_cols, hot)
    summary = slices.rows.groupBy(*slices.id).agg(
        F.count("*").alias("_rows"),
        F.min_by(payload, F.struct(*order_cols)).alias("_first"),
        F.max_by(payload, F.struct(*order_cols)).alias("_last"),
    )
    carryover = summary.select(
        *slices.id,
        (F.sum("_rows").over(slices.in_order) - F.col("_rows")).alias("_earlier"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_length"),
        F.lag("_last").over(slices.in_order).alias("_previous"),
        F.lead("_first").over(slices.in_order).alias("_following"),
    )
    hot_result = slices.attach(
        slices.rows.withColumns(build_window_columns(slices.id)), carryover
    ).selectExpr(
        *rows.columns,
        "position + _earlier AS position",
        "_length AS length",
        "coalesce(previous, _previous) AS previous",
        "coalesce(following, _following) AS following",
    )
    return non_hot_result.unionByName(hot_result)


def with_nearest_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``value_col`` within the key.

    Within a key, rows with a non-null value must be unique on ``order_col``.
    """

    def build_lag_lead(
        lag_col: str, lead_col: str, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            "before": F.expr(f"lag({lag_col}) IGNORE NULLS").over(window),
            "after": F.expr(f"lead({lead_col}) IGNORE NULLS").over(window),
        }

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        return build_lag_lead(
            value_col, value_col, Window.partitionBy(*partition_cols).orderBy(order_col)
        )

    non_hot_result = rows.filter(~is_hot(hot, *keys)).withColumns(
        build_window_columns(keys)
    )
    if not hot:
        return non_hot_result

    slices = _HotKeySlices(rows, keys, [order_col], hot)
    order_if_not_null = F.when(F.isnotnull(value_col), F.col(order_col))
    carryover = (
        slices.rows.groupBy(*slices.id)
        .agg(
            F.min_by(value_col, order_if_not_null).alias("_first"),
            F.max_by(value_col, order_if_not_null).alias("_last"),
        )
        .withColumns(build_lag_lead("_last", "_first", slices.in_order))
        .selectExpr(*slices.id, "before AS _before", "after AS _after")
    )
    hot_result = slices.attach(
        slices.rows.withColumns(build_window_columns(slices.id)), carryover
    ).selectExpr(
        *rows.columns,
        "coalesce(before, _before) AS before",
        "coalesce(after, _after) AS after",
    )
    return non_hot_result.unionByName(hot_result)
