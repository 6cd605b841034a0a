"""Test that joins match native Spark results for any hot keys and keep partitions balanced."""

import re

import pytest
from pyspark.sql import functions as F

from payloom.operators.joins import (
    lookup_join,
    many_to_many_join,
    prefilter_by_batch_keys,
    salted_join,
)
from payloom.operators.skew import find_hot_join_keys, find_hot_keys
from payloom.plans.controls.conflicts import shared_field_conflicts
from payloom.plans.controls.matching import amount_breaks, fanout_audit, match_outcomes
from payloom.plans.enrichment.ledger import ledger_match
from payloom.sources.sizes import SMALL_INPUT_SETTING
from payloom.streaming.matching import stream_ledger_match
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    hashes,
    get_physical_plan,
    settings,
    count_rows_per_partition,
    write_feeds,
)

# Null keys are partitioned by numeric placeholders, which must not match the real digit keys.
KEYS = ["a"] * 7 + ["b"] * 3 + [None] * 4 + ["", "0", "1", "2"]

NO_COALESCE_SETTINGS = {
    SMALL_INPUT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def sides(spark):
    left = make_df(spark, enumerate([*KEYS, "left only"]), "x long, key string")
    right = make_df(spark, enumerate(["right only", *KEYS]), "y long, key string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [(), ("a", "left only", "right only")])
def test_salted_join_with_hot_left_keys_and_condition(
    spark, as_if_large, sides, how, hot
):
    left, right = sides
    condition = F.expr("x + 3 < y")
    hot = hashes(spark, *hot)
    joined_df = salted_join(
        left, right, ["key"], how, hot_left=hot, condition=condition
    )
    expected_df = left.join(right, (left.key == right.key) & condition, how).drop(
        right.key
    )
    assert_rows_equal(joined_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_left", [(), ("a",)])
def test_salted_join_with_hot_right_keys(spark, as_if_large, sides, how, hot_left):
    left, right = sides
    hot_right = hashes(spark, "a", "b", "left only", "right only")
    hot_keys = {"hot_left": hashes(spark, *hot_left), "hot_right": hot_right}
    joined_df = salted_join(left, right, ["key"], how, **hot_keys)
    assert_rows_equal(joined_df, left.join(right, "key", how).select("x", "key", "y"))


def test_salted_anti_join_rejects_hot_right_keys(spark, sides):
    with pytest.raises(ValueError, match="right side"):
        salted_join(*sides, ["key"], "anti", hot_right=hashes(spark, "a"))


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    return spark.range(150_000, numPartitions=16).select(key.alias("key"))


def test_sampling_detects_only_non_null_hot_keys(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert find_hot_keys(make_skewed_df(spark, "hub"), "key") == hashes(
            spark, "hub", parts=16
        )
        assert not find_hot_keys(make_skewed_df(spark, None), "key")


@pytest.mark.parametrize(
    ("left_third", "right_third"), [("1", None), (None, None), (None, "1"), ("1", "2")]
)
def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, left_third, right_third
):
    with settings(spark, NO_COALESCE_SETTINGS):
        left = make_skewed_df(spark, left_third)
        right = make_skewed_df(spark, right_third)
        hot_keys = {
            "hot_left": find_hot_keys(left, "key"),
            "hot_right": find_hot_keys(right, "key"),
        }
        joined_df = salted_join(left, right, ["key"], "left", **hot_keys)
        row_counts = count_rows_per_partition(joined_df)
    assert max(row_counts) < 0.15 * sum(row_counts)


def test_salt_bucket_count_scales_with_key_frequency(spark):
    key_expr = "CASE WHEN id < 200000 THEN 'large' WHEN id < 236000 THEN 'medium' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(f"{key_expr} AS key")
    large_hash, medium_hash = hashes(spark, "large", "medium")
    with settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "128"}
    ):
        hot_single_side, (hot_left, hot_right) = find_hot_keys(
            df, "key"
        ), find_hot_join_keys(df, df.limit(0), ["key"])
    for salt_buckets in (hot_single_side, hot_left):
        assert salt_buckets.keys() == {large_hash, medium_hash}
        assert 1 < salt_buckets[medium_hash] < salt_buckets[large_hash] < 128
    assert not hot_right


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_returns_each_pair_once(either_size, sides, how):
    left, right = (df.union(df).union(df) for df in sides)
    joined_df = many_to_many_join(left, right, ["key"], how, left_id="x")
    assert_rows_equal(joined_df, left.join(right, "key", how).select("x", "key", "y"))


def write_hot_key_feeds(folder, num_rows):
    booking = {
        "source_transaction_id": "k",
        "execution_local_date_time": at(),
        "debtor_id": "07",
    }
    return write_feeds(
        folder,
        payment_reports=[{"transaction_id": "k", "debtor_id": "7"}] * num_rows,
        ledger_txns=[booking | {"txn_id": f"t{i}"} for i in range(num_rows)],
    )


def test_ledger_match_balances_partitions_when_both_sides_are_skewed(spark, tmp_path):
    folder = write_hot_key_feeds(tmp_path, 3_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        streamed_df = stream_ledger_match(spark, folder).filter("l_txn_id IS NOT NULL")
        matches_df = spark.read.parquet(
            *(path for path in streamed_df.inputFiles() if "/matches/" in path)
        )
        rows_per_file = [
            count
            for _, count in matches_df.groupBy(F.input_file_name()).count().collect()
        ]
        for row_counts in (
            count_rows_per_partition(ledger_match(spark, folder)),
            rows_per_file,
        ):
            assert sum(row_counts) == 9_000_000
            assert max(row_counts) < 0.2 * sum(row_counts)


def test_conflicts_are_counted_without_join_explosion(spark, tmp_path):
    conflicts = shared_field_conflicts(spark, write_hot_key_feeds(tmp_path, 50_000))
    num_pairs = 50_000**2
    assert_rows_equal(
        conflicts.filter("field = 'debtor_id'"),
        [(None, "debtor_id", num_pairs, 0, 0, num_pairs, 0)],
    )


@pytest.mark.parametrize("job", [match_outcomes, fanout_audit, amount_breaks])
def test_large_ledger_booking_counts_are_not_broadcast(spark, tmp_path, job):
    with settings(spark, {SMALL_INPUT_SETTING: "-1"}):
        plan = get_physical_plan(job(spark, write_hot_key_feeds(tmp_path, 10)))
    join_strategies = re.findall(
        r"(\w+Join) \[\w*(?:match_key|servicer_reference)", plan
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_lookup_join_broadcasts_only_small_tables(spark, sides):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(lookup_join(*sides, ["key"]))
        with settings(spark, {SMALL_INPUT_SETTING: "10"}):
            assert "Broadcast" not in get_physical_plan(lookup_join(*sides, ["key"]))


def test_prefilter_keeps_all_batch_keys_with_few_false_positives(spark, as_if_large):
    history_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    filtered_df = prefilter_by_batch_keys(
        history_df, history_df.filter("id % 10 = 0"), "key"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 100
