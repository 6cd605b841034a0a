"""Test that field conflict counts are exact under key skew and avoid memory-heavy broadcasts."""

import random

from payloom.plans.controls.conflicts import shared_field_conflicts
from payloom.plans.enrichment.ledger import SHARED_FIELDS
from payloom.sources.sizes import SMALL_INPUT_SETTING
from tests.support import (
    assert_matches_sql_spec,
    get_physical_plan,
    settings,
    write_feeds,
)


def test_large_feeds_are_not_broadcast(spark, awkward_dir):
    with settings(spark, {SMALL_INPUT_SETTING: "-1"}):
        assert "Broadcast" not in get_physical_plan(
            shared_field_conflicts(spark, awkward_dir)
        )


def test_conflict_counts_match_sql_spec_with_skewed_keys(spark, tmp_path, either_size):
    rng = random.Random(0)
    values = (None, "", "0", "7", "07", "7 ", "8")
    keys = [f"k{size}" for size in (1, 2, 16, 17, 60) for _ in range(size)] + [
        None
    ] * 20

    def make_random_fields():
        return {name: rng.choice(values) for name in SHARED_FIELDS}

    reports = [
        {"report_id": i, "transaction_id": key, **make_random_fields()}
        for i, key in enumerate(keys)
    ]
    ledger = [
        {
            "source_transaction_id": key,
            "source_system_cd": rng.choice(("a", None)),
            **make_random_fields(),
        }
        for key in keys
    ]
    feeds_dir = write_feeds(
        tmp_path, payment_reports=reports * 2, ledger_txns=ledger + ledger[:3]
    )
    result_df = shared_field_conflicts(spark, feeds_dir)
    assert assert_matches_sql_spec(result_df, "shared_field_conflicts", feeds_dir) == 10
