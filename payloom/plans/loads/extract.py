"""Exactly-once export of ledger rows to the monitoring system."""

import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payloom.errors import ControlTotalError
from payloom.sources import files
from payloom.sources.delimited import read_delimited, write_delimited
from payloom.sources.feeds import Feeds
from payloom.sources.schemas import LEDGER_SCHEMA
from payloom.sources.scratch import new_scratch_path
from payloom.sources.sizes import repartition_if_small
from payloom.sources.tables import StoredTable

LOADED_FLAG = "loaded_to_cerebro"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportManifest:
    """Control file contents: the location of the exported files and their record count."""

    folder: str
    records: int


def _is_pending_export() -> Column:
    return F.col(LOADED_FLAG).eqNullSafe("N")


def _compute_control_totals(rows: DataFrame) -> Row:
    """Return the row count (``records``) and a hash total over all columns."""
    hash_total = F.sum(F.xxhash64("*").cast("decimal(28,0)")).alias("hash_total")
    return rows.agg(F.count("*").alias("records"), hash_total).first()


def _write_export_batch(rows: DataFrame, batch_folder: str) -> ExportManifest:
    folder = f"{batch_folder}/files-{uuid.uuid4().hex[:12]}"
    expected = _compute_control_totals(rows)
    write_delimited(rows, folder)
    actual = _compute_control_totals(
        read_delimited(rows.sparkSession, folder, rows.schema)
    )
    if actual != expected:
        raise ControlTotalError(
            f"wrote {expected.asDict()} but read back {actual.asDict()}"
        )
    return ExportManifest(folder, expected.records)


def export_pending_rows(ledger: StoredTable, outbox: str) -> ExportManifest:
    """Export pending rows, then flag them as loaded, rewriting only the affected folders.

    A batch is committed only once its ``control.json`` exists. Before that is written, the ledger
    is reserved for the batch and rejects all other writes until the rows are flagged. A run that
    finds an existing reservation completes that batch and exports nothing else.
    """
    folders = ledger.folders_holding(lambda rows: rows.filter(_is_pending_export()))
    affected_rows = ledger.read_folders(folders)
    if not ledger.progress.get("reserved"):
        batch_folder = f"{outbox}/batch-{ledger.version:012d}"
        new_manifest = _write_export_batch(
            affected_rows.filter(_is_pending_export()), batch_folder
        )
        ledger.reserve(
            handover=asdict(new_manifest), control_file=f"{batch_folder}/control.json"
        )

    reservation = ledger.progress["reserved"]
    manifest = ExportManifest(**reservation["handover"])
    if not files.read_json(ledger.spark, reservation["control_file"]):
        files.publish_json(
            ledger.spark, reservation["control_file"], reservation["handover"]
        )
    flag = F.when(_is_pending_export(), "Y").otherwise(F.col(LOADED_FLAG))
    ledger.replace_folders(
        folders, affected_rows.withColumn(LOADED_FLAG, flag), reserved=None
    )
    _log.info("handed over %d records in %s", manifest.records, manifest.folder)
    return manifest


def monitoring_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export pending rows from a stored copy of the ledger and read back the exported files."""
    out_dir = out_dir or new_scratch_path(spark, "monitoring-extract")
    ledger = StoredTable(spark, f"{out_dir}/ledger")
    if not ledger.version:
        # Store pending rows separately so flagging them does not rewrite the rest of the ledger.
        rows = Feeds(spark, data_dir).ledger
        ledger.append(
            repartition_if_small(rows.filter(~_is_pending_export())),
            rows.filter(_is_pending_export()),
        )
    manifest = export_pending_rows(ledger, f"{out_dir}/outbox")
    return read_delimited(spark, manifest.folder, LEDGER_SCHEMA).select(
        "txn_id",
        "source_transaction_id",
        "processing_date",
        "execution_local_date_time",
        "cad_equivalent_amt",
        "emit_recipient_name",
        "transaction_memo_line_1",
    )
