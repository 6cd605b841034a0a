"""Tests that scheduled publishing is all-or-nothing and retention never loses or duplicates rows."""

import uuid
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from payloom import Feeds
from payloom.errors import ControlTotalError, LayoutError
from payloom.plans.loads import scheduled
from payloom.plans.loads.retention import ledger_retention
from payloom.sources import tables
from payloom.sources.schemas import FEED_SCHEMAS, LEDGER_SCHEMA, REPORT_SCHEMA
from payloom.sources.tables import StoredTable
from payloom.sources.warehouse import create_database
from tests.support import (
    make_arrow_feed,
    assert_rows_equal,
    at,
    append_feed_file,
    stopping_at,
    write_feeds,
)

DAY = date(2024, 7, 1)
VALID_REPORT = {"cr_dr_ind": "D", "acceptance_date_time": at(), "src_txn_id": "p"}


@pytest.fixture
def catalog(spark, tmp_path):
    """Register the feeds as catalog tables and return the feed, target and quarantine table names."""
    reports = [
        VALID_REPORT,
        VALID_REPORT,
        VALID_REPORT | {"report_id": 2},
        VALID_REPORT | {"amount": 0.0},
    ]
    input_dir = write_feeds(tmp_path, payment_reports=reports)
    database = f"db_{uuid.uuid4().hex}"
    create_database(spark, database, f"{tmp_path}/warehouse")
    for name in FEED_SCHEMAS:
        spark.catalog.createTable(
            f"{database}.{name}", f"{input_dir}/{name}.parquet", "parquet"
        )
    feed_tables = {name: f"{database}.{name}" for name in FEED_SCHEMAS}
    return feed_tables, f"{database}.target", f"{database}.refused"


def test_rerun_overwrites_only_its_processing_date(spark, tmp_path, catalog):
    feed_tables, target, quarantine = catalog
    start_date = datetime.now(UTC).date()
    scheduled.publish_day(Feeds(spark, tables=feed_tables), target, quarantine)
    outcomes = scheduled.publish_day(
        Feeds(spark, tables=feed_tables), target, quarantine, DAY
    )
    expected = [(1, 1, "superseded"), (2, 2, "published"), (4, 1, "quarantined")]
    assert_rows_equal(outcomes.select("report_id", "copies", "outcome"), expected)

    append_feed_file(tmp_path, "payment_reports", [VALID_REPORT | {"report_id": 9}])
    scheduled.publish_day(Feeds(spark, tables=feed_tables), target, quarantine, DAY)
    published = dict(
        spark.table(target).select("report_id", "processing_date").collect()
    )
    assert (
        published.keys() == {2, 9}
        and published[9] == DAY
        and published[2] >= start_date
    )
    assert sorted(spark.table(target).columns) == sorted(
        ["report_id", *LEDGER_SCHEMA.names]
    )
    quarantined_df = spark.table(quarantine).filter(f"processing_date = '{DAY}'")
    assert quarantined_df.columns == [*REPORT_SCHEMA.names, "faults", "processing_date"]
    assert_rows_equal(quarantined_df.select("report_id", "faults"), [(4, "amount")])


def test_publishes_nothing_on_missing_feed_or_schema_mismatch(spark, tmp_path, catalog):
    feed_tables, target, quarantine = catalog
    with pytest.raises(AnalysisException, match="absent"):
        incomplete_feeds = Feeds(
            spark, tables=feed_tables | {"opened_accounts": "default.absent"}
        )
        scheduled.publish_day(incomplete_feeds, target, quarantine)
    append_feed_file(
        tmp_path,
        "party_products",
        make_arrow_feed("party_products", [{}]).drop_columns("party_key"),
    )
    with pytest.raises(LayoutError, match="party_key is missing"):
        scheduled.publish_day(Feeds(spark, tables=feed_tables), target, quarantine)
    assert not spark.catalog.tableExists(target)


def test_publishes_nothing_on_control_total_mismatch(spark, catalog, monkeypatch):
    feed_tables, target, quarantine = catalog
    monkeypatch.setattr(scheduled, "latest_reports", lambda reports: reports.limit(0))
    with pytest.raises(ControlTotalError):
        scheduled.publish_day(Feeds(spark, tables=feed_tables), target, quarantine)
    assert spark.table(target).isEmpty() and spark.table(quarantine).isEmpty()


OLD, CUT_OFF = date(2024, 4, 30), date(2024, 5, 1)
BOOKINGS = [
    ("flagged", OLD, "held"),
    ("sibling", OLD, "held"),
    ("cousin", OLD, "archived"),
    (None, OLD, "archived"),
    (None, OLD, "archived"),
    ("cousin", CUT_OFF, "live"),
    ("cousin", None, "live"),
]


@pytest.fixture
def retain(spark, tmp_path):
    account_owners = [
        ("flagged", "x"),
        ("sibling", "x"),
        ("sibling", "y"),
        ("cousin", "y"),
        (None, "x"),
    ]
    account_owners += [("flagged", None), ("cousin", None)]
    input_dir = write_feeds(
        tmp_path,
        payment_reports=[
            {"fraud_check_action": "BLOCK", "account_key": key}
            for key in ("flagged", None)
        ],
        party_products=[
            {"amount_key": key, "ecif_composite_key": owner}
            for key, owner in account_owners
        ],
        ledger_txns=[
            {"account_key": key, "processing_date": day, "txn_id": state}
            for key, day, state in BOOKINGS
        ],
    )
    output_columns = ("account_key", "processing_date", "state")
    return lambda **options: ledger_retention(
        spark, input_dir, f"{tmp_path}/out", **options
    ).select(*output_columns)


def test_archived_rows_are_purged_from_ledger_files(tmp_path, retain):
    assert_rows_equal(retain(), BOOKINGS)
    files = (tmp_path / "out/ledger").rglob("*.parquet")
    remaining_states = [
        state
        for path in files
        for state in pq.ParquetFile(path).read()["txn_id"].to_pylist()
    ]
    assert sorted(remaining_states) == ["held", "held", "live", "live"]
    assert_rows_equal(retain(), BOOKINGS)


@pytest.mark.parametrize(
    "stop", ["archive/versions", "ledger/versions/000000000002.json"]
)
def test_interrupted_archival_recovers_with_different_cutoff(
    spark, tmp_path, retain, stop
):
    with stopping_at(stop):
        retain(cut_off=date(2024, 6, 1))
    assert_rows_equal(retain(), BOOKINGS)
    (purge_path,) = StoredTable(spark, f"{tmp_path}/out/ledger").progress["to_purge"]
    assert purge_path.endswith(str(OLD))


def test_ledger_keeps_rows_if_archive_is_incomplete(
    spark, tmp_path, retain, monkeypatch
):
    original_write = tables.write_parquet

    def write_with_data_loss(df, path, partition_by):
        original_write(df.limit(1) if "/archive/" in path else df, path, partition_by)

    monkeypatch.setattr(tables, "write_parquet", write_with_data_loss)
    with pytest.raises(ControlTotalError, match="1 of 3"):
        retain()
    assert StoredTable(spark, f"{tmp_path}/out/ledger").read().count() == len(BOOKINGS)
