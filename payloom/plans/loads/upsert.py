"""Upsert enriched reports into the ledger."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.functions.dates import utc_midnight
from payloom.functions.keys import record_id
from payloom.operators.joins import (
    prefilter_by_batch_keys,
    salted_join,
    hint_sort_merge,
)
from payloom.operators.picks import first_per_key
from payloom.operators.skew import find_hot_keys
from payloom.plans.enrichment.codes import join_best_ref_code
from payloom.plans.enrichment.ledger import find_hot_report_keys, join_earliest_booking
from payloom.plans.enrichment.rules import LEDGER_INPUT_FIELDS, build_record_columns
from payloom.sources.feeds import Feeds
from payloom.sources.schemas import LEDGER_SCHEMA
from payloom.sources.scratch import new_scratch_path
from payloom.sources.tables import StoredTable

_UPSERT_KEY = ("txn_id",)


def build_ledger_records(
    reports: DataFrame, ledger: DataFrame, codes: DataFrame, processing_date: date
) -> DataFrame:
    """Build one record per transaction id, conforming to the ledger schema.

    Each record combines the id's latest report, its earliest booking and one reference code row.
    """
    with_id = reports.withColumn("_id", record_id()).filter("_id IS NOT NULL")
    latest = first_per_key(with_id, ["_id"], F.desc("report_id"))
    # Join only the keys to the ledger, so full report rows are shuffled just once, by id.
    matched = join_earliest_booking(
        hint_sort_merge(latest),
        ledger,
        LEDGER_INPUT_FIELDS,
        find_hot_report_keys(reports),
    )
    bookings = matched.select("_id", *(f"l_{name}" for name in LEDGER_INPUT_FIELDS))
    with_bookings = latest.join(hint_sort_merge(bookings), "_id", "left")
    return (
        join_best_ref_code(with_bookings, codes, processing_date)
        .withColumn("processing_date", F.lit(processing_date))
        .select(*build_record_columns(*LEDGER_SCHEMA.names))
        .withColumn("posting_date", utc_midnight("posting_date"))
    )


def _get_unprocessed_reports(
    reports: DataFrame, table: StoredTable
) -> tuple[DataFrame, bool, dict]:
    """Return a table's unprocessed reports, whether this is a full load, and its updated progress.

    Report ids increase with arrival, so the highest processed id serves as a watermark. A late
    report below the watermark triggers a full load.
    """
    checkpoint = table.progress.get("taken")
    is_processed = (
        F.col("report_id") <= checkpoint["through"]
        if checkpoint and checkpoint["rows"]
        else F.lit(False)
    )
    stats = reports.agg(F.count("*"), F.max("report_id"), F.count_if(is_processed))
    row_count, max_report_id, processed_count = stats.first()
    is_full_load = not checkpoint or processed_count != checkpoint["rows"]
    progress = {"taken": {"rows": row_count, "through": max_report_id}}
    return (
        reports if is_full_load else reports.filter(~is_processed),
        is_full_load,
        progress,
    )


def merge_reports(
    target: StoredTable,
    reports: DataFrame,
    ledger: DataFrame,
    codes: DataFrame,
    day: date,
    **progress,
) -> DataFrame:
    """Upsert one record per transaction id, replacing all target rows with that id.

    Only folders containing matched rows are rewritten. Returns all rows of the updated table, each
    with its ``action``: ``updated``, ``inserted`` or ``kept``.
    """
    existing_ids = target.read().select(*_UPSERT_KEY)
    incoming_ids = hint_sort_merge(
        reports.select(record_id().alias("txn_id")).dropna().distinct()
    )
    join_incoming = partial(
        salted_join,
        right=incoming_ids,
        on=_UPSERT_KEY,
        hot_left=find_hot_keys(existing_ids, *_UPSERT_KEY),
    )
    affected_folders = target.folders_holding(partial(join_incoming, how="semi"))
    # Anti-join on ids alone first, to minimize shuffling full rows that would then be dropped.
    affected_rows = target.read_folders(affected_folders)
    retained_ids = join_incoming(affected_rows.select(*_UPSERT_KEY), how="anti")
    retained_rows = join_incoming(
        prefilter_by_batch_keys(affected_rows, retained_ids, *_UPSERT_KEY), how="anti"
    )
    records = build_ledger_records(reports, ledger, codes, day)
    _, upserted_folders = target.replace_folders(
        affected_folders, retained_rows, of_one_date=[records], **progress
    )

    unchanged_rows = target.read_folders(
        [name for name in target.folders if name not in upserted_folders]
    )
    update_actions = hint_sort_merge(
        existing_ids.distinct().withColumn("action", F.lit("updated"))
    )
    return (
        target.read_folders(upserted_folders)
        .join(update_actions, list(_UPSERT_KEY), "left")
        .fillna({"action": "inserted"})
        .unionByName(unchanged_rows.withColumn("action", F.lit("kept")))
    )


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Upsert new reports into a stored copy of the ledger; return each row with its merge action.

    The copy is partitioned by processing date, and later runs rewrite only the affected partitions.
    Reports without a transaction id cannot be merged and are written to ``without_id``.
    """
    feeds = Feeds(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "ledger-upsert")
    ledger = StoredTable(spark, f"{out_dir}/ledger", partition_by="processing_date")
    if not ledger.version:
        ledger.append(feeds.ledger)

    quarantine = StoredTable(spark, f"{out_dir}/without_id")
    reports, is_full_load, progress = _get_unprocessed_reports(
        feeds.reports, quarantine
    )
    write_quarantine = quarantine.replace if is_full_load else quarantine.append
    write_quarantine(reports.filter(record_id().isNull()), **progress)

    reports, _, progress = _get_unprocessed_reports(feeds.reports, ledger)
    return merge_reports(
        ledger, reports, feeds.ledger, feeds.codes, day, **progress
    ).select(
        "txn_id",
        "action",
        "txn_status_code",
        "orig_curr_cd",
        "cr_dr_code",
        "processing_date",
    )
