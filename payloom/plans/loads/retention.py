"""Archive old bookings from the stored ledger, except those on investigation hold."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import BLOCKED
from payloom.errors import ControlTotalError
from payloom.functions.columns import null_as_false
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize, new_scratch_path
from payloom.sources.tables import StoredTable

DEFAULT_CUT_OFF = date(2024, 5, 1)

_log = logging.getLogger(__name__)


def find_accounts_on_hold(reports: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the keys of accounts with a blocked report and of those sharing their customers."""
    flagged = (
        reports.filter(F.col("fraud_check_action") == BLOCKED)
        .select("account_key")
        .distinct()
    )
    links = parties.selectExpr(
        "amount_key AS account_key", "ecif_composite_key AS customer"
    )

    def find_linked(keys: DataFrame, join_key: str, output_col: str) -> DataFrame:
        return salted_join(
            links, keys, [join_key], "semi", hot_left=find_hot_keys(links, join_key)
        ).select(output_col)

    customers = find_linked(flagged, "account_key", "customer").distinct()
    return (
        flagged.union(find_linked(customers, "customer", "account_key"))
        .dropna()
        .distinct()
    )


class LedgerArchiver:
    """Archives ledger rows that were processed before ``cut_off`` and are not on hold.

    Rows are first written to the archive, where their count is verified. The commit that deletes
    them from the ledger also confirms the new archive folder. Unconfirmed folders are ignored on
    read and replaced by the next run, so an interrupted run never loses or duplicates a row.
    """

    def __init__(
        self,
        ledger: StoredTable,
        archive: StoredTable,
        on_hold: DataFrame,
        cut_off: date,
    ):
        self.ledger = ledger
        self.archive = archive
        self.cut_off = cut_off
        self._on_hold = materialize(
            on_hold.selectExpr("account_key", "true AS _on_hold")
        )
        self._hot = find_hot_keys(ledger.read(), "account_key")

    def with_state(self, rows: DataFrame) -> DataFrame:
        """Add each booking's retention ``state``: ``live``, ``held`` or ``archived``."""
        is_expired = F.col("processing_date") < self.cut_off
        expired = salted_join(
            rows.filter(is_expired),
            self._on_hold,
            ["account_key"],
            "left",
            hot_left=self._hot,
        )
        classified = expired.selectExpr(
            "* EXCEPT (_on_hold)", "if(_on_hold, 'held', 'archived') AS state"
        )
        return classified.union(
            rows.filter(~null_as_false(is_expired)).selectExpr("*", "'live'")
        )

    def archived(self) -> DataFrame:
        """Return the rows in confirmed archive folders."""
        return self.archive.read_folders(self.archive.folders[: self._confirmed])

    def run(self) -> list[str]:
        """Archive eligible rows, rewriting only the affected date partitions.

        Replaced folders are deleted if this run wrote them. Those from earlier runs may still have
        readers, so they are retained, added to ``to_purge`` in the ledger's progress, and returned.
        """
        folders = self.ledger.folders_holding(self._leaving)
        affected_rows = self.ledger.read_folders(folders)
        to_archive = self._leaving(affected_rows)
        (new_folders,) = self.archive.replace_folders(
            self.archive.folders[self._confirmed :], to_archive
        )
        if (actual := self.archive.read_folders(new_folders).count()) != (
            expected := to_archive.count()
        ):
            raise ControlTotalError(f"the archive holds {actual} of {expected} rows")

        to_purge = [folder for folder in folders if not self.ledger.wrote(folder)]
        self.ledger.replace_folders(
            folders,
            self.with_state(affected_rows).filter("state <> 'archived'").drop("state"),
            archive_folders=len(self.archive.folders),
            to_purge=self.ledger.progress.get("to_purge", []) + to_purge,
        )
        self.ledger.remove_own_leftovers()
        if to_purge:
            _log.warning(
                "%d replaced folders of %s await purging",
                len(to_purge),
                self.ledger.path,
            )
        return to_purge

    @property
    def _confirmed(self) -> int:
        return self.ledger.progress.get("archive_folders", 0)

    def _leaving(self, rows: DataFrame) -> DataFrame:
        return self.with_state(rows).filter("state = 'archived'").drop("state")


def ledger_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Archive old bookings from a stored copy of the ledger; return all rows with their state."""
    feeds = Feeds(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "ledger-retention")
    ledger = StoredTable(spark, f"{out_dir}/ledger", partition_by="processing_date")
    if not ledger.version:
        ledger.append(feeds.ledger)
    on_hold = find_accounts_on_hold(feeds.reports, feeds.parties)
    archiver = LedgerArchiver(
        ledger, StoredTable(spark, f"{out_dir}/archive"), on_hold, cut_off
    )
    archiver.run()

    output_cols = ("txn_id", "account_key", "processing_date", "cad_equivalent_amt")
    archived = archiver.archived().selectExpr(*output_cols, "'archived' AS state")
    return archived.union(archiver.with_state(ledger.read().select(*output_cols)))
