"""Restartable enrichment job, partitioned by report arrival date."""

import logging
from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import DAY, MICROSECOND, start_of_day, utc_date
from payloom.plans.enrichment.records import enrich
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import new_scratch_path
from payloom.sources.tables import StoredTable

_log = logging.getLogger(__name__)


class DailyEnrichment:
    """Enriches each report as of its UTC arrival date, into a target partitioned by that date.

    Days are marked complete in the same commit that publishes their records, so an interrupted
    run never loses or duplicates a day. Late-arriving reports make their day pending again.
    """

    def __init__(self, feeds: Feeds, target_path: str):
        self.feeds = feeds
        self.target = StoredTable(
            feeds.spark, target_path, partition_by="processing_date"
        )
        self._reports_on: dict[date, int] = {}

    @property
    def complete_days(self) -> dict[date, int]:
        """The days already written to the target, mapped to their source report counts."""
        checkpoint = self.target.progress.get("complete_days", {})
        return {date.fromisoformat(day): count for day, count in checkpoint.items()}

    def pending_days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the days from ``first`` through ``last`` that have unprocessed reports."""
        counts = self._count_reports(first, last)
        completed = self.complete_days
        return sorted(
            day for day, count in counts.items() if count > completed.get(day, 0)
        )

    def run(
        self, first: date = date.min, last: date = date.max, days_per_step: int = 92
    ) -> list[date]:
        """Process and return the pending days in a range. A failure loses at most one batch."""
        pending = self.pending_days(first, last)
        for days in batched(pending, days_per_step):
            _log.info(
                "enriching %d pending days from %s to %s", len(days), days[0], days[-1]
            )
            self.process(days)
        if not self.target.version:
            self.process([])
        return pending

    def process(self, days: Collection[date]) -> None:
        """Enrich the given days, even if already complete, overwriting only their partitions."""
        first = min(days, default=date.max)
        last = max(days, default=date.min)
        if any(day not in self._reports_on for day in days):
            self._count_reports(first, last)
        arrival_date = utc_date("received_at")
        records = enrich(
            self._arrived(first, last).filter(arrival_date.isin(*days)),
            self.feeds.ledger,
            self.feeds.codes,
            processing_date=arrival_date,
            keep=["report_id"],
            incremental=True,
        )
        completed = self.complete_days | {
            day: self._reports_on.get(day, 0) for day in days
        }
        checkpoint = {day.isoformat(): completed[day] for day in sorted(completed)}
        self.target.replace(records, days, complete_days=checkpoint)

    def _count_reports(self, first: date, last: date) -> dict[date, int]:
        """Count reports per day. Caching is safe because a run reuses its initial file listing."""
        counts = dict(
            self._arrived(first, last)
            .groupBy(utc_date("received_at"))
            .count()
            .collect()
        )
        self._reports_on |= counts
        return counts

    def _arrived(self, first: date, last: date) -> DataFrame:
        """Return reports received in the range, filtering on the raw column for file skipping."""
        in_range = F.col("received_at").between(
            start_of_day(first), start_of_day(last) + (DAY - MICROSECOND)
        )
        return self.feeds.reports.filter(in_range)


def daily_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Load the pending days in a range into the daily target and return all of its records."""
    job = DailyEnrichment(Feeds(spark, data_dir), f"{out_dir}/records")
    job.run(first, last)
    return job.target.read()


def daily_enrichment_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the daily target in two separate runs and return its key columns.

    The first run processes half of the pending days. The second is given the full range and
    resumes from the target's checkpoint.
    """
    out_dir = out_dir or new_scratch_path(spark, "daily-enrichment")
    first_run = DailyEnrichment(Feeds(spark, data_dir), f"{out_dir}/records")
    days = first_run.pending_days()
    first_run.process(days[: len(days) // 2])

    records = daily_enrichment(spark, data_dir, out_dir)
    return records.select(
        "report_id", "processing_date", "card_number", "cust1_bank_name"
    )
