"""Test that loads write the expected rows and can be retried without data loss or duplicates."""

from datetime import date

import pytest

from payloom import Feeds
from payloom.errors import ControlTotalError, TableReservedError
from payloom.plans.enrichment import records
from payloom.plans.loads import extract
from payloom.plans.loads.backfill import upsert_reports, open_payments_table
from payloom.plans.loads.daily import DailyEnrichment, daily_enrichment
from payloom.plans.loads.merge import MergedPayments
from payloom.plans.loads.staging import ledger_feed_load, report_feed_load
from payloom.plans.loads.suspense import SuspenseTable
from payloom.plans.loads.upsert import ledger_upsert, merge_reports
from payloom.plans.monitoring.amounts import large_transfers
from payloom.plans.payments import Payments
from payloom.sources.delimited import read_delimited
from payloom.sources.schemas import LEDGER_SCHEMA, REPORT_SCHEMA
from payloom.sources.sizes import SMALL_INPUT_SETTING
from payloom.sources.tables import StoredTable
from tests.support import (
    make_arrow_feed,
    assert_matches_sql_spec,
    assert_rows_equal,
    at,
    feed,
    append_feed_file,
    settings,
    shuffles_by_step,
    stopping_at,
    write_feeds,
)

DAYS = [at(days=offset).date() for offset in range(4)]


def test_invalid_reports_are_quarantined_with_all_columns(spark, tmp_path):
    valid_report = {"cr_dr_ind": "C", "acceptance_date_time": at()}
    reports = [
        valid_report,
        valid_report
        | {"amount": 0.0, "debtor_account": "1-2", "creditor_memo": "kept"},
    ]
    report_feed_load(
        spark, write_feeds(tmp_path, payment_reports=reports), f"{tmp_path}/out"
    )

    staged_df = spark.read.parquet(f"{tmp_path}/out/staging")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows_equal(
        staged_df.union(quarantined_df.drop("faults")),
        make_arrow_feed("payment_reports", reports),
    )
    assert_rows_equal(
        quarantined_df.select("report_id", "faults"), [(2, "amount,debtor_account")]
    )


def test_typed_ledger_preserves_unparseable_text(spark, tmp_path):
    ledger = [{"orig_curr_amount": "12,50", "cad_equivalent_amt": "1,250"}]
    ledger_feed_load(
        spark, write_feeds(tmp_path, ledger_txns=ledger), f"{tmp_path}/out"
    )
    row = spark.read.parquet(f"{tmp_path}/out/typed_ledger").first()
    assert (row.orig_curr_amount, row.orig_curr_amount_text) == (None, "12,50")
    assert (row.cad_equivalent_amt, row.cad_equivalent_amt_text, row.unreadable) == (
        1250,
        None,
        1,
    )


def test_daily_enrichment_resumes_after_failure_and_can_reprocess_a_day(
    spark, tmp_path
):
    reports = [{"received_at": at(days=offset)} for offset in (0, 1, 1, 2, 3)]
    feeds = Feeds(spark, write_feeds(tmp_path, payment_reports=reports))
    path = f"{tmp_path}/out"
    with stopping_at("000000000002.json"):
        DailyEnrichment(feeds, path).run(days_per_step=1)

    job = DailyEnrichment(feeds, path)
    assert job.complete_days == {DAYS[0]: 1}
    assert job.run(last=DAYS[2]) == DAYS[1:3]
    assert job.run(last=DAYS[2]) == []

    partitions_before = set(job.target.folders)
    job.process([DAYS[1]])
    (replaced_partition,) = partitions_before - set(job.target.folders)
    assert replaced_partition.endswith(f"processing_date={DAYS[1]}")
    assert job.target.read().columns == ["report_id", *LEDGER_SCHEMA.names]
    assert_rows_equal(
        job.target.read().select("report_id", "processing_date"),
        [(1, DAYS[0]), (2, DAYS[1]), (3, DAYS[1]), (4, DAYS[2])],
    )


def test_daily_enrichment_reprocesses_day_with_late_arriving_data(spark, tmp_path):
    folder = write_feeds(tmp_path, payment_reports=[{}])
    daily_enrichment(spark, folder, f"{tmp_path}/out")
    append_feed_file(
        tmp_path, "payment_reports", [{"report_id": 2, "received_at": at(hours=1)}]
    )
    enriched_df = daily_enrichment(spark, folder, f"{tmp_path}/out")
    assert_rows_equal(
        enriched_df.select("report_id", "processing_date"), [(1, DAYS[0]), (2, DAYS[0])]
    )


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    ledger = [
        {"txn_id": txn_id, "card_number": "old"}
        for txn_id in ("p1", "p1", "other", None)
    ]
    reports = [{}, {}, {"src_txn_id": None}]
    folder = write_feeds(tmp_path, payment_reports=reports, ledger_txns=ledger)

    def read_table(name):
        return StoredTable(spark, f"{tmp_path}/out/{name}").read()

    with stopping_at("ledger/versions/000000000002.json"):
        ledger_upsert(spark, folder, f"{tmp_path}/out")
    assert_rows_equal(read_table("ledger"), make_arrow_feed("ledger_txns", ledger))

    actions = ledger_upsert(spark, folder, f"{tmp_path}/out").select("txn_id", "action")
    assert_rows_equal(
        actions,
        [("p1", "updated"), ("p2", "inserted"), ("other", "kept"), (None, "kept")],
    )
    first_run_df = read_table("ledger")
    ledger_upsert(spark, folder, f"{tmp_path}/out")
    assert first_run_df.dtypes == Feeds(spark, folder).ledger.dtypes
    assert_rows_equal(read_table("ledger"), first_run_df)
    assert_rows_equal(read_table("without_id").select("report_id"), [(3,)])


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, tmp_path):
    bookings = [("p1", DAYS[0]), ("a", DAYS[0]), ("b", DAYS[1]), ("c", DAYS[2])]
    ledger = feed(
        spark, "ledger_txns", [{"txn_id": i, "processing_date": d} for i, d in bookings]
    )
    target = StoredTable(spark, str(tmp_path), partition_by="processing_date")
    target.append(ledger)
    unchanged_partitions = target.folders[1:]

    reports = feed(spark, "payment_reports", [{}])
    codes = feed(spark, "ref_codes", [])
    merge_reports(target, reports, ledger, codes, DAYS[2])
    assert target.folders[:2] == unchanged_partitions
    assert_rows_equal(
        target.read().select("txn_id", "processing_date"),
        [("p1", DAYS[2]), *bookings[1:]],
    )


def test_upsert_shuffles_full_reports_once_and_never_shuffles_output_records(
    spark, tmp_path
):
    reports = [
        {"transaction_id": "k", "creditor_memo": "rent"},
        {"creditor_memo": "gift"},
    ]
    ledger = [
        {"txn_id": "p1", "source_transaction_id": "k", "card_number": "c"},
        {},
        {},
    ]
    folder = write_feeds(tmp_path, payment_reports=reports, ledger_txns=ledger)
    broadcast_codes_only = {
        SMALL_INPUT_SETTING: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_codes_only), shuffles_by_step() as steps:
        ledger_upsert(spark, folder, f"{tmp_path}/out")

    (step,) = (step for step in steps if "creditor_memo" in step)
    assert (step["creditor_memo"], step["transaction_memo_line_1"]) == (1, 0)
    merged_df = StoredTable(spark, f"{tmp_path}/out/ledger").read()
    assert_rows_equal(
        merged_df.select("txn_id", "card_number", "transaction_memo_line_1"),
        [("p1", "c", "rent"), ("p2", None, "gift"), *[(None, None, None)] * 2],
    )


def test_incremental_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    ledger = [
        {"txn_id": txn_id, "processing_date": day} for txn_id, day in zip("abc", DAYS)
    ]
    folder = write_feeds(
        tmp_path, payment_reports=[{"report_id": 5}], ledger_txns=ledger
    )
    ledger_upsert(spark, folder, f"{tmp_path}/out")

    def append_and_upsert(report_id, src_txn_id):
        partitions_before = StoredTable(spark, f"{tmp_path}/out/ledger").folders
        append_feed_file(
            tmp_path,
            "payment_reports",
            [{"report_id": report_id, "src_txn_id": src_txn_id}],
        )
        changed_df = ledger_upsert(spark, folder, f"{tmp_path}/out").filter(
            "action <> 'kept'"
        )
        replaced_partitions = set(partitions_before) - set(
            StoredTable(spark, f"{tmp_path}/out/ledger").folders
        )
        return {row.txn_id: row.action for row in changed_df.collect()}, [
            path[-10:] for path in replaced_partitions
        ]

    assert append_and_upsert(6, "new") == ({"new": "inserted"}, [])
    assert append_and_upsert(7, "b") == ({"b": "updated"}, [str(DAYS[1])])
    assert append_and_upsert(2, "straggler")[0]["straggler"] == "inserted"


def test_backfill_rewrites_only_changed_partitions(spark, tmp_path, either_size):
    def make_reports(*rows):
        fields = ("report_id", "src_txn_id", "acceptance_date_time")
        return feed(spark, "payment_reports", [dict(zip(fields, row)) for row in rows])

    table = open_payments_table(spark, str(tmp_path))
    initial_reports = make_reports(
        (5, "moves", at()), (6, "stays", at(days=1)), (7, "untimed", None)
    )
    upsert_reports(table, initial_reports)
    unchanged_files = table.read([DAYS[1]]).inputFiles()
    late_reports = make_reports(
        (8, "moves", None), (8, "moves", None), (1, "stays", at(days=2))
    )
    with stopping_at("versions"):
        upsert_reports(table, late_reports)

    for _ in range(2):
        table = open_payments_table(spark, str(tmp_path))
        upsert_reports(table, late_reports)
    assert table.version == 2
    assert table.read([DAYS[1]]).inputFiles() == unchanged_files
    assert table.read().columns == [*REPORT_SCHEMA.names, "posting_date"]
    posting_dates = table.read().select("report_id", "posting_date")
    assert_rows_equal(posting_dates, [(8, None), (6, DAYS[1]), (7, None)])


def test_monitoring_rules_run_on_payments_table(spark, awkward_dir, tmp_path):
    table = open_payments_table(spark, str(tmp_path))
    upsert_reports(table, Feeds(spark, awkward_dir).reports)
    alerts = large_transfers(Payments.from_table(table.read()))
    assert_matches_sql_spec(alerts, "large_transfers_24h", awkward_dir)


def test_suspense_result_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir)
    for end_date in (
        DAYS[0],
        DAYS[1],
        DAYS[1],
        DAYS[0],
        date(2024, 5, 6),
        date(2024, 7, 1),
    ):
        SuspenseTable(spark, str(tmp_path)).advance(
            feeds.reports, feeds.ledger, end_date
        )
    assert_matches_sql_spec(
        SuspenseTable(spark, str(tmp_path)).aged(), "suspense_rematch", awkward_dir
    )


@pytest.fixture
def ledger_copy(spark, tmp_path):
    rows = [
        {"txn_id": "t", "loaded_to_cerebro": flag}
        for flag in ("N", "N", "Y", "n", None)
    ]
    table = StoredTable(spark, f"{tmp_path}/ledger")
    table.append(feed(spark, "ledger_txns", rows))
    return table


@pytest.mark.parametrize("stop", ["control.json", "versions"])
def test_extract_exports_each_row_exactly_once(spark, tmp_path, ledger_copy, stop):
    with stopping_at(stop):
        extract.export_pending_rows(ledger_copy, f"{tmp_path}/outbox")
    first_batch = extract.export_pending_rows(ledger_copy, f"{tmp_path}/outbox")
    assert len(list(tmp_path.glob("outbox/*/control.json"))) == 1
    second_batch = extract.export_pending_rows(ledger_copy, f"{tmp_path}/outbox")

    assert (first_batch.records, second_batch.records) == (2, 0)
    pending_rows = make_arrow_feed(
        "ledger_txns", [{"txn_id": "t", "loaded_to_cerebro": "N"}] * 2
    )
    assert_rows_equal(
        read_delimited(spark, first_batch.folder, LEDGER_SCHEMA), pending_rows
    )
    assert_rows_equal(
        ledger_copy.read().select("loaded_to_cerebro"), zip(["Y", "Y", "Y", "n", None])
    )


def test_writes_are_rejected_until_exported_rows_are_marked_loaded(
    spark, tmp_path, ledger_copy
):
    with stopping_at("versions/000000000003.json"):
        extract.export_pending_rows(ledger_copy, f"{tmp_path}/outbox")
    assert len(list(tmp_path.glob("outbox/*/control.json"))) == 1
    new_rows_df = feed(
        spark, "ledger_txns", [{"txn_id": "u", "loaded_to_cerebro": "N"}]
    )
    ledger = StoredTable(spark, ledger_copy.path)
    with pytest.raises(TableReservedError):
        ledger.append(new_rows_df)

    first_batch = extract.export_pending_rows(ledger, f"{tmp_path}/outbox")
    ledger.append(new_rows_df)
    second_batch = extract.export_pending_rows(ledger, f"{tmp_path}/outbox")
    assert len(list(tmp_path.glob("outbox/*/control.json"))) == 2
    for batch, ids in ((first_batch, "tt"), (second_batch, "u")):
        assert_rows_equal(
            read_delimited(spark, batch.folder, LEDGER_SCHEMA).select("txn_id"),
            zip(ids),
        )


def test_extract_rerun_exports_no_rows(spark, tmp_path):
    folder = write_feeds(
        tmp_path, ledger_txns=[{"loaded_to_cerebro": flag} for flag in "NYN"]
    )
    row_counts = [
        extract.monitoring_extract(spark, folder, f"{tmp_path}/out").count()
        for _ in range(2)
    ]
    assert row_counts == [2, 0]


def test_extract_rewrites_only_partitions_with_pending_rows(spark, tmp_path):
    flags = {DAYS[0]: "Y", DAYS[1]: "N", None: "N"}
    rows = [
        {"processing_date": day, "loaded_to_cerebro": flag}
        for day, flag in flags.items()
    ]
    ledger = StoredTable(spark, f"{tmp_path}/ledger", partition_by="processing_date")
    ledger.append(feed(spark, "ledger_txns", rows))
    unchanged_files = ledger.read([DAYS[0]]).inputFiles()

    assert extract.export_pending_rows(ledger, f"{tmp_path}/outbox").records == 2
    assert ledger.read([DAYS[0]]).inputFiles() == unchanged_files
    assert_rows_equal(ledger.read().select(*rows[0]), [(day, "Y") for day in flags])


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.limit(1), lambda df: df.replace("t", "u")],
    ids=["short", "altered"],
)
def test_corrupt_extract_marks_no_rows_as_loaded(
    tmp_path, ledger_copy, monkeypatch, damage
):
    original_write = extract.write_delimited
    monkeypatch.setattr(
        extract, "write_delimited", lambda df, path: original_write(damage(df), path)
    )
    with pytest.raises(ControlTotalError):
        extract.export_pending_rows(ledger_copy, f"{tmp_path}/outbox")
    assert ledger_copy.version == 1
    assert not list(tmp_path.glob("outbox/*/control.json"))


def test_missing_payment_records_fail_control_total_check(spark, tmp_path, monkeypatch):
    original_latest = records.latest_reports
    monkeypatch.setattr(
        records, "latest_reports", lambda reports: original_latest(reports).limit(1)
    )
    with pytest.raises(
        ControlTotalError, match="1 records were written for 2 payments"
    ):
        records.payment_records(spark, write_feeds(tmp_path, payment_reports=[{}, {}]))


def test_merges_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    feeds = Feeds(spark, awkward_dir)
    merged = MergedPayments(spark, str(tmp_path))
    merged.merge_messages(feeds.messages)
    quarantined_df = merged.unusable.read()
    merged.merge_reports(feeds.reports.filter("report_id >= 600"))
    merged.merge_reports(feeds.reports)
    merged.merge_messages(feeds.messages)

    output_columns = (
        "src_txn_id",
        "origin",
        "arrived_at",
        "payment_status",
        "amount",
        "in_feed",
    )
    payments = merged.payments.read().select(*output_columns)
    assert_matches_sql_spec(payments, "message_report_merge", awkward_dir)
    assert_rows_equal(merged.unusable.read(), quarantined_df)
    assert quarantined_df.filter("payload = '[]'").count() > 0
