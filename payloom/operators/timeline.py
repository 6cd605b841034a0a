"""Time-based joins and sessionization that avoid a per-key cross join.

The rows to enrich (probes) and the rows to look up (events) are unioned into one timeline per key,
which is scanned once in time order. The cost does not depend on how many rows are close in time.

Keys and timestamps must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import (
    MICROSECOND,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from payloom.operators.joins import salted_join
from payloom.operators.picks import first_per_key
from payloom.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, is_hot
from payloom.operators.windows import (
    Running,
    with_running_aggregates,
    with_nearest_non_null,
)


def with_trailing_totals(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    age_range: tuple[timedelta, timedelta],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add to each probe the count and total ``amount`` of its key's events in a trailing window.

    An event is in the window while its age is within ``age_range``, inclusive: it is added to a
    running sum and later subtracted. The new columns are ``recent_events`` and ``recent_amount``.
    """
    min_age, max_age = age_range

    def build_delta(age: timedelta, count: int, amount: Column) -> Column:
        timestamp = shift_timestamp(time_col, age).alias(time_col)
        return F.struct(
            timestamp, F.lit(count).alias("_events"), amount.alias("_amount")
        )

    entry_delta = build_delta(min_age, 1, F.col("amount"))
    exit_delta = build_delta(max_age + MICROSECOND, -1, -F.col("amount"))
    deltas = events.select(key, F.inline(F.array(entry_delta, exit_delta)))
    probe_rows = probes.selectExpr("*", "0 AS _events", "0 AS _amount")
    timeline = probe_rows.unionByName(deltas, allowMissingColumns=True)
    aggregates = {
        "recent_events": Running.sum("_events"),
        "recent_amount": Running.sum("_amount"),
    }
    running_totals = with_running_aggregates(timeline, [key], time_col, aggregates, hot)
    return running_totals.filter("_events = 0").drop("_events", "_amount")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add to each probe the ``value_col`` of its key's latest event at or before its timestamp.

    Timestamp ties are broken by the greatest value. The value is null if no event matches.
    """
    event_rows = events.select(
        *keys, time_col, F.struct(time_col, value_col).alias("_event")
    )
    timeline = probes.unionByName(event_rows, allowMissingColumns=True)
    latest = with_running_aggregates(
        timeline, keys, time_col, {"_latest": Running.max("_event")}, hot
    )
    return latest.filter("_event IS NULL").select(
        *probes.columns, f"_latest.{value_col}"
    )


def nearest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add to each probe the struct ``nearest``: its key's closest event in time, or null if none.

    The struct holds the event's timestamp and payload columns. Ties are broken by the earlier
    timestamp, then by the payload columns in ascending order, nulls last.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    event_rows = first_per_key(
        events, [*keys, time_col], *map(F.asc_nulls_last, payload_cols)
    )
    event_rows = event_rows.select(
        *keys, time_col, F.struct(time_col, *payload_cols).alias("_event")
    )
    timeline = probes.unionByName(event_rows, allowMissingColumns=True)
    after_is_closer = micros_between(time_col, f"after.{time_col}") < micros_between(
        f"before.{time_col}", time_col
    )
    nearest_event = F.when(after_is_closer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    return (
        with_nearest_non_null(timeline, keys, time_col, "_event", hot)
        .filter("_event IS NULL")
        .select(*probes.columns, nearest_event.alias("nearest"))
    )


def _with_session_start(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add the session start, ``started_at``, to rows spanning ``start_col`` through ``end_col``."""
    window = Window.partitionBy(key).orderBy(start_col)
    continues_session = micros_between(
        F.lag(end_col).over(window), start_col
    ) <= to_micros(gap)
    with_starts = intervals.withColumn(
        "started_at", F.when(continues_session, None).otherwise(F.col(start_col))
    )
    return with_starts.withColumn("started_at", F.max("started_at").over(window))


def sessionize(
    df: DataFrame, key: str, time_col: str, gap: timedelta, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Add ``started_at``, the session start. Consecutive rows within ``gap`` share a session.

    ``gap`` must be a whole number of seconds. A time bucket of that length cannot contain a session
    break, so for a hot key only the buckets are sorted, and their number grows with the time range
    rather than the row count. With hot keys the input is scanned several times.
    """
    if not hot:
        return _with_session_start(df, key, time_col, time_col, gap)

    bucket_keys = [key, "_slot"]
    hot_rows = df.filter(is_hot(hot, key)).withColumn(
        "_slot", period_number(time_col, gap)
    )
    intervals = hot_rows.groupBy(*bucket_keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    session_starts = _with_session_start(intervals, key, "_first", "_last", gap).select(
        *bucket_keys, "started_at"
    )
    hot_rows = salted_join(
        hot_rows,
        session_starts,
        bucket_keys,
        hot_left=find_hot_keys(hot_rows, *bucket_keys),
    ).drop("_slot")
    return _with_session_start(
        df.filter(~is_hot(hot, key)), key, time_col, time_col, gap
    ).unionByName(hot_rows)
