"""Hold unmatched reports in suspense until their booking reaches the ledger."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.functions.dates import DAY, start_of_day, utc_date
from payloom.functions.keys import match_key
from payloom.operators.joins import prefilter_by_batch_keys, salted_join
from payloom.operators.skew import find_hot_keys
from payloom.plans.enrichment.ledger import LEDGER_JOIN_KEYS, prepare_bookings_for_join
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import new_scratch_path
from payloom.sources.tables import KeyedTable


def _with_clearing_date(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    bookings = prefilter_by_batch_keys(
        prepare_bookings_for_join(ledger, ["processing_date"]), reports, "match_key"
    )
    clearing_dates = bookings.groupBy(*LEDGER_JOIN_KEYS).agg(
        F.min("l_processing_date").alias("cleared_on")
    )
    hot_keys = find_hot_keys(reports, *LEDGER_JOIN_KEYS)
    return salted_join(
        reports, clearing_dates, LEDGER_JOIN_KEYS, "left", hot_left=hot_keys
    )


class SuspenseTable:
    """Stores reports that arrived before any booking with the same match key."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["report_id"])

    @property
    def last_day(self) -> date | None:
        """The last day processed, used as the watermark for incremental runs."""
        day = self.table.progress.get("last_day")
        return date.fromisoformat(day) if day else None

    def advance(self, reports: DataFrame, ledger: DataFrame, end_date: date) -> None:
        """Process the days after the watermark, up to and including ``end_date``.

        New reports are matched against the full ledger to date, open items only against new
        bookings. The result is the same regardless of how days are batched into runs.
        """
        watermark = self.last_day
        if watermark and end_date <= watermark:
            return
        bookings = ledger.filter(F.col("processing_date") <= end_date)
        new_reports = reports.filter(
            F.col("received_at") < start_of_day(end_date + DAY)
        )
        if watermark:
            new_reports = new_reports.filter(
                F.col("received_at") >= start_of_day(watermark + DAY)
            )

        report_keys = new_reports.select(
            "report_id", match_key(), utc_date("received_at").alias("opened_on")
        )
        changes = (
            _with_clearing_date(report_keys.filter("match_key IS NOT NULL"), bookings)
            .filter("cleared_on IS NULL OR cleared_on > opened_on")
            .distinct()
        )
        if watermark:
            open_items = (
                self.table.read().filter("cleared_on IS NULL").drop("cleared_on")
            )
            new_bookings = bookings.filter(F.col("processing_date") > watermark)
            cleared = _with_clearing_date(open_items, new_bookings).filter(
                "cleared_on IS NOT NULL"
            )
            changes = changes.unionByName(cleared)
        self.table.upsert(changes, last_day=end_date.isoformat())

    def aged(self) -> DataFrame:
        """Return all suspense items, aged in days to their clearing date or else the watermark."""
        days_open = F.datediff(
            F.coalesce("cleared_on", F.lit(self.last_day)), "opened_on"
        )
        return self.table.read().select(
            "report_id",
            "match_key",
            "opened_on",
            "cleared_on",
            days_open.alias("days_open"),
        )


def suspense_rematch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Backfill the suspense table, then process the last 30 days; return the aging report."""
    feeds = Feeds(spark, data_dir)
    suspense = SuspenseTable(
        spark, f"{out_dir or new_scratch_path(spark, 'suspense')}/suspense"
    )
    for end_date in (day - timedelta(days=30), day):
        suspense.advance(feeds.reports, feeds.ledger, end_date)
    return suspense.aged()
