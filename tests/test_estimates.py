"""Test that sketches stay within their error bounds and sampling is unbiased and deterministic."""

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from payloom import Feeds
from payloom.plans.estimates import sketches
from payloom.plans.estimates.sampling import audit_sample, draw_stratified_sample
from payloom.plans.payments import Payments
from tests.support import assert_rows_equal, query_with_shared_ctes, data_dir, feed


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def test_approx_distinct_payers_are_within_five_percent(spark, folder):
    exact_counts = query_with_shared_ctes(
        folder,
        """SELECT instructed_agent_fi, CAST(date_trunc('month', posted_on) AS DATE) AS month_start,
               count(DISTINCT debtor_id)
           FROM reports
           WHERE instructed_agent_fi IS NOT NULL AND debtor_id IS NOT NULL AND posted_on IS NOT NULL
           GROUP BY instructed_agent_fi, ROLLUP (month_start)""",
    )
    rows = sketches.approx_distinct_payers(spark, folder).collect()
    assert_rows_equal([row[:2] for row in rows], [row[:2] for row in exact_counts])
    estimates = {row[:2]: row.payers for row in rows}
    for agent, month, payer_count in exact_counts:
        assert estimates[agent, month] == pytest.approx(payer_count, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = query_with_shared_ctes(
        folder,
        """SELECT currency, transaction_type, list(amount ORDER BY amount)
           FROM latest_reports WHERE isfinite(amount) GROUP BY ALL""",
    )
    rows = {
        row[:2]: row
        for row in sketches.approx_amount_quantiles(spark, folder).collect()
    }
    assert len(rows) == len(groups)
    for currency, txn_type, amounts in groups:
        row, size = rows[currency, txn_type], len(amounts)
        assert row.payments == size
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * size), 1)
            assert (
                estimate in amounts[min_rank - 1 : math.ceil((quantile + 0.002) * size)]
            )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.004 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_feed_heavy_hitters_are_within_error_bounds(spark, folder):
    rows = sketches.approx_heavy_keys(spark, folder).collect()
    for field in sketches.KEY_FIELDS:
        counts_sql = f"SELECT {field}, count(*) FROM reports WHERE {field} IS NOT NULL GROUP BY 1"
        estimates = {
            row.value: row.estimated_rows for row in rows if row.field == field
        }
        assert_heavy_hitters(
            estimates, dict(query_with_shared_ctes(folder, counts_sql))
        )


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 1000 < 5 THEN '' WHEN id % 10000 BETWEEN 100 AND 138 THEN 'below'
                    ELSE string(id) END AS key"""
    keys_df = spark.range(400_000, numPartitions=8).selectExpr(key_expr)
    result_df = sketches.find_heavy_hitters(keys_df, ["key"]).drop("field")
    assert_heavy_hitters(
        dict(result_df.collect()), Counter(keys_df.toArrow()["key"].to_pylist())
    )


def test_sample_uses_equal_allocation_across_strata(spark, folder):
    payments = query_with_shared_ctes(
        folder,
        """SELECT src_txn_id, CAST(date_trunc('month', posted_on) AS DATE), fraud_check_action
           FROM latest_reports""",
    )
    stratum_sizes = Counter(payment[1:] for payment in payments)
    sample = audit_sample(spark, folder).collect()

    assert len({row[:3] for row in sample} & set(payments)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(n, 25) for key, n in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row[1:3]]
        assert (row.stratum_payments, row.weight) == (size, size / min(size, 25))


def test_sample_is_independent_of_row_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    reports_df = Feeds(spark, awkward_dir).reports
    shuffled_df = (
        reports_df.union(reports_df)
        .repartition(5)
        .sortWithinPartitions(F.desc("amount"))
    )
    assert_rows_equal(
        draw_stratified_sample(Payments.from_reports(shuffled_df)),
        audit_sample(spark, awkward_dir),
    )


def test_sample_is_not_biased_toward_early_or_late_payments(spark):
    payments = Payments.from_table(feed(spark, "payment_reports", [{}] * 2_000))
    sampled_ids = [
        int(row.src_txn_id[1:])
        for row in draw_stratified_sample(payments, per_stratum=400).collect()
    ]
    assert mean(sampled_ids) == pytest.approx(1_000, abs=80)
