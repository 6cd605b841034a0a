"""Tests for window and timeline operators against brute force, with and without hot-key splitting."""

import random
from datetime import timedelta

import pytest

from payloom.operators.timeline import (
    as_of_join,
    nearest,
    sessionize,
    with_trailing_totals,
)
from payloom.operators.windows import Running, with_running_aggregates, with_sequence
from tests.support import assert_rows_equal, at, make_df, hashes

SCHEMA = "id long, key string, at timestamp, amount long"


def make_skewed_rows(seed):
    """Generate skewed rows. About half share one timestamp, so ties span several hot-key slices."""
    rng = random.Random(seed)
    keys = ["hub"] * 8 + ["b", "c", f"only {seed}"]
    return [
        (
            row_id,
            rng.choice(keys),
            at(minutes=rng.choice((300, rng.randrange(0, 600, 5)))),
            rng.choice((None, *range(-5, 30))),
        )
        for row_id in range(150)
    ]


PROBES = make_skewed_rows(1)
EVENTS = make_skewed_rows(2)


def filter_by_key(rows, key):
    return [
        (ts, row_id, amount) for row_id, row_key, ts, amount in rows if row_key == key
    ]


@pytest.fixture(
    params=[(), ("hub",), ("hub", "b", "absent")], ids=["plain", "one hot", "several"]
)
def hot(request, spark):
    return hashes(spark, *request.param)


@pytest.fixture
def probes(spark):
    return make_df(spark, PROBES, SCHEMA)


@pytest.fixture
def events(spark):
    return make_df(spark, EVENTS, SCHEMA)


def test_running_aggregates_include_ties(probes, hot):
    def get_expected_row(row_id, key, ts, _):
        amounts = [
            amount
            for other_ts, _, amount in filter_by_key(PROBES, key)
            if other_ts <= ts
        ]
        non_null = [amount for amount in amounts if amount is not None]
        return (
            (row_id, sum(non_null), min(non_null), max(non_null))
            if non_null
            else (row_id, None, None, None)
        )

    aggregates = {
        name: getattr(Running, name)("amount") for name in ("sum", "min", "max")
    }
    result = with_running_aggregates(probes, ["key"], "at", aggregates, hot)
    assert_rows_equal(
        result.select("id", *aggregates), [get_expected_row(*row) for row in PROBES]
    )


def test_with_sequence_adds_position_length_and_adjacent_rows(probes, hot):
    def get_expected_row(row_id, key, *_):
        padded_ids = [
            None,
            *(other_id for _, other_id, _ in sorted(filter_by_key(PROBES, key))),
            None,
        ]
        position = padded_ids.index(row_id)
        return (
            row_id,
            position,
            len(padded_ids) - 2,
            padded_ids[position - 1],
            padded_ids[position + 1],
        )

    result = with_sequence(probes, ["key"], ["at", "id"], ["id"], hot)
    result = result.select("id", "position", "length", "previous.id", "following.id")
    assert_rows_equal(result, [get_expected_row(*row) for row in PROBES])


def test_trailing_totals_include_both_window_bounds(probes, events, hot):
    bounds = timedelta(minutes=5), timedelta(minutes=60)

    def get_expected_row(row_id, key, ts, _):
        amounts = [
            amount
            for event_ts, _, amount in filter_by_key(EVENTS, key)
            if bounds[0] <= ts - event_ts <= bounds[1]
        ]
        return row_id, len(amounts), sum(filter(None, amounts))

    result = with_trailing_totals(probes, events, "key", "at", bounds, hot)
    result = result.select("id", "recent_events", "recent_amount")
    assert_rows_equal(result, [get_expected_row(*row) for row in PROBES])


def test_as_of_join_picks_max_value_at_latest_timestamp(probes, events, hot):
    def get_expected_row(row_id, key, ts, _):
        candidates = [
            (event_ts, event_id)
            for event_ts, event_id, _ in filter_by_key(EVENTS, key)
            if event_ts <= ts
        ]
        return row_id, max(candidates, default=(None, None))[1]

    result = as_of_join(
        probes, events.withColumnRenamed("id", "found"), ["key"], "at", "found", hot
    )
    assert_rows_equal(
        result.select("id", "found"), [get_expected_row(*row) for row in PROBES]
    )


def test_nearest_breaks_ties_by_earliest_timestamp_then_lowest_id(probes, events, hot):
    def get_expected_row(row_id, key, ts, _):
        candidates = [
            (abs(event_ts - ts), event_ts, event_id)
            for event_ts, event_id, _ in filter_by_key(EVENTS, key)
        ]
        return row_id, min(candidates, default=[None])[-1]

    result = nearest(probes, events, ["key"], "at", hot)
    assert_rows_equal(
        result.select("id", "nearest.id"), [get_expected_row(*row) for row in PROBES]
    )


def test_session_continues_when_gap_equals_timeout(probes, hot, as_if_large):
    gap = timedelta(minutes=15)

    def get_expected_row(row_id, key, session_start, _):
        for ts, _, _ in sorted(filter_by_key(PROBES, key), reverse=True):
            if session_start - gap <= ts < session_start:
                session_start = ts
        return row_id, session_start

    result = sessionize(probes, "key", "at", gap, hot)
    assert_rows_equal(
        result.select("id", "started_at"), [get_expected_row(*row) for row in PROBES]
    )
