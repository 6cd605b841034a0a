"""Tests that streaming jobs match batch results regardless of row order, batching or restarts."""

import os
import random
import shutil
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from payloom import Feeds
from payloom.catalog import get_jobs
from payloom.errors import LostCheckpointError
from payloom.sources import tables
from payloom.sources.schemas import LEDGER_SCHEMA, REPORT_BODY_SCHEMA
from payloom.streaming import bookings
from payloom.streaming.aggregates import HourlyTotals
from payloom.streaming.ingest import ContinuousEnrichment, MessageIngest
from payloom.streaming.matching import LedgerMatch
from payloom.streaming.sessions import stream_user_sessions
from payloom.streaming.stuck import stream_stuck_payments
from tests import awkward
from tests.support import (
    assert_matches_sql_spec,
    assert_rows_equal,
    at,
    append_feed_file,
    stopping_at,
    write_feeds,
)

# The last table each job writes. A failure there leaves its other tables already committed.
FINAL_TABLE_BY_JOB = {
    "stream_current_payments": "current_payments",
    "stream_hourly_totals": "hourly_totals",
    "stream_velocity_alerts": "velocity_alerts",
    "stream_message_ingest": "staging",
    "stream_enrichment": "records",
    "stream_ledger_match": "released",
    "stream_user_sessions": "sessions",
    "stream_stuck_payments": "waiting",
}


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_handles_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "FOLD_WIDTH", 2)
    job = get_jobs()[name]
    input_dir = str(tmp_path)
    out_dir = f"{tmp_path}/out"
    for batch_index in range(3):
        for feed, rows in awkward.feeds().items():
            if feed == "ref_codes" or (name, feed) == (
                "stream_enrichment",
                "ledger_txns",
            ):
                append_feed_file(tmp_path, feed, [] if batch_index else rows)
            else:
                append_feed_file(tmp_path, feed, rows[batch_index::3])
        if batch_index == 1:
            with stopping_at(f"/{FINAL_TABLE_BY_JOB[name]}/versions"):
                job(spark, input_dir, out_dir)
        result = job(spark, input_dir, out_dir)
    assert_matches_sql_spec(result, name, input_dir)
    assert_matches_sql_spec(job(spark, input_dir, out_dir), name, input_dir)


def test_running_query_processes_new_files(spark, tmp_path):
    report = {"acceptance_date_time": at(minutes=59), "amount": 2.5}
    feeds = Feeds(spark, write_feeds(tmp_path, payment_reports=[report]))
    job = HourlyTotals(spark, f"{tmp_path}/out")
    per_file_stream = feeds.stream("payment_reports", batch_bytes=1)
    query = job.start(per_file_stream, every=timedelta(seconds=0.1))
    try:
        query.processAllAvailable()
        append_feed_file(tmp_path, "payment_reports", [report])
        append_feed_file(tmp_path, "payment_reports", [report | {"report_id": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.progress == {"batch_id": 2}
    assert_rows_equal(job.result(), [(at(), None, None, 2, 0, 5)])


def test_reports_are_partially_deduplicated_before_state_store(spark, tmp_path):
    duplicates = [{"report_id": 1, "acceptance_date_time": at()}] * 30_000
    feeds = Feeds(spark, write_feeds(tmp_path, payment_reports=duplicates))
    job = HourlyTotals(spark, f"{tmp_path}/out")
    query = job.start(feeds.stream("payment_reports"))
    query.awaitTermination()

    state_operators = {op.operatorName: op for op in query.lastProgress.stateOperators}
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert_rows_equal(job.result(), [(at(), None, None, 1, 0, 1)])


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    reports = Feeds(spark, write_feeds(tmp_path, payment_reports=[{}])).stream(
        "payment_reports"
    )
    HourlyTotals(spark, f"{tmp_path}/out").catch_up(reports)
    shutil.copytree(tmp_path / "out/hourly_totals", tmp_path / "restored/hourly_totals")
    with pytest.raises(LostCheckpointError):
        HourlyTotals(spark, f"{tmp_path}/restored").catch_up(reports)


def test_stuck_payment_alert_fires_on_timeout_then_is_closed_or_retracted(
    spark, tmp_path
):
    def append_and_run(*reports):
        fields = ("src_txn_id", "payment_status", "received_at")
        append_feed_file(
            tmp_path,
            "payment_reports",
            [dict(zip(fields, report)) for report in reports],
        )
        return stream_stuck_payments(spark, str(tmp_path), f"{tmp_path}/out")

    alerts_at_deadline = append_and_run(
        ("a", "PENDING", at()), ("b", "ACCEPTED", at()), (None, None, at(hours=1))
    )
    assert_rows_equal(alerts_at_deadline, [])
    assert_rows_equal(
        append_and_run(("c", "SETTLED", at(minutes=61))),
        [("a", at(), None), ("b", at(), None)],
    )
    closed_alerts = append_and_run(
        ("a", "SETTLED", at(hours=2)), ("b", "SETTLED", at(hours=1))
    )
    assert_rows_equal(closed_alerts, [("a", at(), at(hours=2))])


def test_unmatched_report_is_emitted_after_one_day_and_still_matches_late_booking(
    spark, tmp_path
):
    feeds = Feeds(spark, write_feeds(tmp_path))

    def append_and_run(feed_name, row):
        append_feed_file(tmp_path, feed_name, [row])
        streams = feeds.stream("payment_reports"), feeds.stream("ledger_txns")
        return LedgerMatch(spark, f"{tmp_path}/out").catch_up(*streams)

    assert_rows_equal(append_and_run("payment_reports", {"transaction_id": "k"}), [])
    next_day_report = {"report_id": 2, "received_at": at(hours=25)}
    assert_rows_equal(
        append_and_run("payment_reports", next_day_report), [(1, "k", None, None)]
    )
    booking = {
        "source_transaction_id": "k",
        "txn_id": "t",
        "execution_local_date_time": at(days=1),
    }
    assert_rows_equal(
        append_and_run("ledger_txns", booking), [(1, "k", "t", at(days=1))]
    )


def test_late_booking_merges_two_sessions(spark, tmp_path, either_size):
    def append_and_run(*minutes):
        user = {"user_id": "u", "ip_address": "192.0.2.1"}
        rows = [
            user | {"execution_local_date_time": at(minutes=minute)}
            for minute in minutes
        ]
        append_feed_file(tmp_path, "ledger_txns", rows)
        return stream_user_sessions(spark, str(tmp_path), f"{tmp_path}/out")

    assert append_and_run(-100, 0, 0, 10, 70, 70).count() == 3
    earlier_session = ("u", at(minutes=-100), at(minutes=-100), 1, 0, 1)
    assert_rows_equal(
        append_and_run(40), [earlier_session, ("u", at(), at(minutes=70), 6, 0, 1)]
    )


def test_stages_parsed_messages_and_quarantines_malformed_payloads(spark, tmp_path):
    # The second payload is intentionally truncated.
    payloads = ['{"amount": 5, "currency": "CAD"}', '{"amount": 5']
    messages = [
        {"msg_shard": 0, "msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    feeds = Feeds(spark, write_feeds(tmp_path, report_messages=messages * 2))
    job = MessageIngest(spark, f"{tmp_path}/out")
    job.catch_up(feeds.stream("report_messages"))

    staged_df = job.table.read()
    quarantined_df = job.quarantine.read()
    assert staged_df.select(*REPORT_BODY_SCHEMA.names).schema == REPORT_BODY_SCHEMA
    assert_rows_equal(
        staged_df.select("msg_offset", "amount", "currency"), [(0, 5.0, "CAD")]
    )
    assert_rows_equal(
        quarantined_df.select("msg_offset", "payload", "verdict"),
        [(1, payloads[1], "malformed")],
    )


def test_later_batches_read_one_index_file_and_skip_ledger_scan(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(bookings, "LEDGER_BYTES_PER_FILE", 4_000)
    ledger = [
        {"source_transaction_id": f"k{i:03d}", "card_number": str(i)}
        for i in range(500)
    ]
    feeds = Feeds(
        spark, write_feeds(tmp_path, payment_reports=[{}], ledger_txns=ledger)
    )
    job = ContinuousEnrichment(feeds, f"{tmp_path}/out")
    job.catch_up(feeds.stream("payment_reports"))

    # Corrupt the files the next batch must skip, preserving their footer, size and timestamps.
    pruned_ranges = (
        job.index.ranges.read().filter("NOT 'k250' BETWEEN low AND high").collect()
    )
    assert len(pruned_ranges) >= 4
    for file_uri in [*(row.file for row in pruned_ranges), *feeds.ledger.inputFiles()]:
        path = Path(urlparse(file_uri).path)
        content = path.read_bytes()
        file_stat = path.stat()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    append_feed_file(
        tmp_path, "payment_reports", [{"report_id": 2, "transaction_id": "k250"}]
    )
    records = ContinuousEnrichment(feeds, job.folder).catch_up(
        feeds.stream("payment_reports")
    )
    assert_rows_equal(
        records.select("report_id", "card_number"), [(1, None), (2, "250")]
    )


def test_index_for_small_ledger_is_written_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    ledger = [
        {"source_transaction_id": rng.randbytes(128).hex()} for _ in range(20_000)
    ]
    feeds = Feeds(
        spark, write_feeds(tmp_path, payment_reports=[{}], ledger_txns=ledger)
    )
    index = bookings.BookingIndex(feeds, f"{tmp_path}/index", ["card_number"])
    index.bookings_for(feeds.reports)

    rows_per_file_df = index.table.read().groupBy("_metadata.file_path").count()
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == len(ledger)
    assert max(row_counts) < 1.5 * len(ledger) / min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_continuous_enrichment_writes_all_columns_and_picks_up_new_bookings(
    spark, tmp_path
):
    feeds = Feeds(
        spark, write_feeds(tmp_path, payment_reports=[{"transaction_id": "k"}])
    )
    job = ContinuousEnrichment(feeds, f"{tmp_path}/out")
    job.catch_up(feeds.stream("payment_reports"))
    append_feed_file(
        tmp_path, "ledger_txns", [{"source_transaction_id": "k", "card_number": "c"}]
    )
    append_feed_file(
        tmp_path, "payment_reports", [{"report_id": 2, "transaction_id": "k"}]
    )

    records = job.catch_up(feeds.stream("payment_reports"))
    assert records.columns == ["report_id", *LEDGER_SCHEMA.names]
    assert_rows_equal(records.select("report_id", "card_number"), [(1, None), (2, "c")])
