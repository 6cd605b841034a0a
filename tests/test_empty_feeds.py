"""Test that jobs handle empty feeds without errors, nested loop joins or Cartesian products."""

import re

import pytest

from payloom.catalog import get_jobs, get_job_options
from tests.support import get_physical_plan, steps_without

JOBS = get_jobs()
CROSS_JOIN_PATTERN = "NestedLoop|Cartesian"

# The remaining jobs are single queries, so Spark handles empty input like any other input.
MULTI_STEP_JOBS = [
    "payment_records",
    "blocked_name_screening",
    "alert_cases",
    *(
        name
        for name, job in JOBS.items()
        if re.search("loads|network|models|estimates|streaming", job.__module__)
    ),
]


@pytest.mark.parametrize("name", MULTI_STEP_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, tmp_path, name):
    accepts_out_dir = any(
        option.name == "out_dir" for option in get_job_options(JOBS[name])
    )
    options = {"out_dir": str(tmp_path)} if accepts_out_dir else {}
    with steps_without(CROSS_JOIN_PATTERN):
        result_df = JOBS[name](spark, empty_dir, **options)
    assert not re.search(CROSS_JOIN_PATTERN, get_physical_plan(result_df))
    assert result_df.collect() == []


def test_control_totals_are_zero(spark, empty_dir):
    totals_df = JOBS["daily_control_totals"](spark, empty_dir)
    assert totals_df.collect() == [("all", None, None, None, 0, 0, 0, 0)]


def test_profile_still_lists_every_string_column(spark, empty_dir):
    profile_df = JOBS["report_column_profile"](spark, empty_dir)
    assert profile_df.drop("column_name").collect() == [(0, 0, 0, None, None, 0)] * 32
