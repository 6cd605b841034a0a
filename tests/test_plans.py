"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from payloom import Feeds
from payloom.catalog import get_jobs, get_job_options
from payloom.operators.skew import HOT_ROWS_SETTING
from payloom.plans.enrichment.ledger import join_ledger
from payloom.plans.payments import latest_reports
from payloom.sources.sizes import SMALL_INPUT_SETTING
from tests.support import data_dir, get_physical_plan, settings

BROADCAST_CODES_ONLY_SETTINGS = {SMALL_INPUT_SETTING: "50000", HOT_ROWS_SETTING: "4"}

JOBS = get_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search("enrichment|controls|monitoring", job.__module__)
    and all(option.name != "out_dir" for option in get_job_options(job))
]


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_job_plan(spark, job_name):
    return get_physical_plan(JOBS[job_name](spark, data_dir("sf0.001")))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, name):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|InPandas", get_job_plan(spark, name)
    )


def test_enrichment_shuffles_each_large_feed_once_and_broadcasts_only_codes(spark):
    plan = get_job_plan(spark, "enriched_transactions")
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastExchange") == 2
    assert [len(columns) for columns in get_scanned_columns(plan)[:2]] == [29, 14]


@pytest.mark.parametrize(
    ("name", "condition", "pushed"),
    [
        ("ledger_match", "report_id = 5", "EqualTo(report_id,5)"),
        ("enriched_transactions", "orig_curr_cd = 'USD'", "EqualTo(currency,USD)"),
    ],
)
@pytest.mark.parametrize(
    "setup", [{}, BROADCAST_CODES_ONLY_SETTINGS], ids=["small", "large"]
)
def test_filters_are_pushed_down_to_every_report_scan(
    spark, setup, name, condition, pushed
):
    with settings(spark, setup):
        plan = get_physical_plan(JOBS[name](spark, data_dir("sf0.01")).where(condition))
    assert ("_right_part" in plan) == bool(setup)
    scans = [line for line in plan.splitlines() if "payment_reports.parquet" in line]
    assert scans and all(pushed in scan.partition("PushedFilters")[2] for scan in scans)


def test_view_without_lookups_uses_single_pruned_scan(spark):
    plan = get_job_plan(spark, "account_segments")
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == [
        {"report_id", "debtor_account", "creditor_account"}
    ]


def test_latest_reports_prunes_columns_and_applies_group_limit_before_shuffle(spark):
    reports = Feeds(spark, data_dir("sf0.001")).reports
    plan = get_physical_plan(
        latest_reports(reports).where("amount > 0").select("amount")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* Partial", plan)
    assert get_scanned_columns(plan) == [{"report_id", "src_txn_id", "amount"}]


def test_join_does_not_shuffle_bucketed_ledger(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    feeds.ledger.write.bucketBy(4, "source_transaction_id").saveAsTable(
        "bucketed_ledger"
    )
    bucketed_df = Feeds(spark, tables={"ledger_txns": "default.bucketed_ledger"}).ledger
    assert (
        get_physical_plan(join_ledger(feeds.reports, bucketed_df, ["txn_id"])).count(
            "Exchange"
        )
        == 1
    )
