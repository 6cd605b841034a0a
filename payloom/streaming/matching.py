"""Stream-stream join of reports and bookings, regardless of which side arrives first.

The ``at`` column holds timestamps as microseconds since the Unix epoch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import DAY, to_micros
from payloom.functions.keys import match_key
from payloom.operators.joins import (
    many_to_many_join,
    prefilter_by_batch_keys,
    salted_join,
)
from payloom.operators.skew import find_hot_keys
from payloom.sources.feeds import Feeds
from payloom.sources.tables import StoredTable
from payloom.streaming.job import StreamJob, append_idempotent

_IS_REPORT = "report_id IS NOT NULL"
_MIN_TIMESTAMP = -(2**63)


class LedgerMatch(StreamJob):
    """Appends to ``matches`` as soon as a report and a booking within ``tolerance`` have arrived.

    An unmatched report is emitted to ``released`` once it falls behind the watermark: the latest
    report arrival time minus ``tolerance``. If its booking arrives later, the match supersedes the
    unmatched row in the result. Spark's built-in stream-stream outer join would drop such a late
    booking, so both sides are buffered in the ``arrivals`` table instead. Each batch reads only the
    time range within ``tolerance`` of its new rows, and shuffles only the keys in those rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, tolerance: timedelta = DAY
    ):
        super().__init__(spark, folder)
        self.reach = to_micros(tolerance)
        self.arrivals = StoredTable(spark, f"{self.folder}/arrivals")
        self.matches = StoredTable(spark, f"{self.folder}/matches")

    def open_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/released")

    def transform(self, reports_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        bookings_df = ledger_df.selectExpr(
            "source_transaction_id AS match_key",
            "unix_micros(execution_local_date_time) AS at",
            "txn_id AS l_txn_id",
        ).dropna(subset=["match_key", "at"])
        keyed_reports_df = reports_df.select(
            "report_id", match_key(), F.unix_micros("received_at").alias("at")
        )
        return keyed_reports_df.unionByName(bookings_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(self.arrivals, batch_df, batch_id)
        history_df, new_df = self.arrivals.split_at_last_append()
        min_ts, max_ts, max_report_ts = new_df.selectExpr(
            "coalesce(min(at), 0)",
            "coalesce(max(at), 0)",
            f"max(at) FILTER (WHERE {_IS_REPORT})",
        ).first()
        candidates_df = history_df.filter(
            F.col("at").between(min_ts - self.reach, max_ts + self.reach)
        )
        append_idempotent(
            self.matches,
            self._pairs(
                prefilter_by_batch_keys(candidates_df, new_df, "match_key"), new_df
            ),
            batch_id,
        )

        prev_watermark = self._released_before
        watermark = (
            prev_watermark
            if max_report_ts is None
            else max(prev_watermark, max_report_ts - self.reach)
        )
        pending_df = history_df.filter(F.col("at") >= prev_watermark).union(new_df)
        self._release(pending_df, min(prev_watermark, min_ts), watermark, batch_id)

    def release_rest(self) -> None:
        """Flush the remaining unmatched reports once both streams have ended."""
        watermark = self._released_before
        pending_df = (
            self.arrivals.read().filter(F.col("at") >= watermark).filter(_IS_REPORT)
        )
        if (max_ts := pending_df.agg(F.max("at")).first()[0]) is not None:
            self._release(
                pending_df, watermark, max_ts + 1, self.table.progress["batch_id"]
            )

    def result(self) -> DataFrame:
        """Return all report-booking matches, plus emitted unmatched reports padded with nulls."""
        matches_df = self.matches.read()
        unmatched_df = _exclude_matched_reports(self.table.read(), matches_df)
        return matches_df.unionByName(unmatched_df, allowMissingColumns=True).drop("at")

    @property
    def _released_before(self) -> int:
        return self.table.progress.get("released_before", _MIN_TIMESTAMP)

    def _pairs(self, history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return matches with at least one new side. Time bins limit the join to nearby rows."""
        events_df = history_df.selectExpr("*", "false AS is_new").union(
            new_df.selectExpr("*", "true")
        )
        bin_size = 2 * self.reach
        report_cols = ("report_id", "match_key", "at")
        reports_df = events_df.filter(_IS_REPORT).selectExpr(
            *report_cols, "is_new", f"at DIV {bin_size} AS period"
        )
        bins_expr = f"sequence((at - {self.reach}) DIV {bin_size}, (at + {self.reach}) DIV {bin_size})"
        bookings_df = events_df.filter(f"NOT {_IS_REPORT}").selectExpr(
            "match_key",
            "l_txn_id",
            "at AS l_at",
            "is_new AS l_is_new",
            f"explode({bins_expr}) AS period",
        )
        return (
            many_to_many_join(
                reports_df, bookings_df, ("match_key", "period"), left_id="report_id"
            )
            .filter(f"(is_new OR l_is_new) AND abs(l_at - at) <= {self.reach}")
            .selectExpr(*report_cols, "l_txn_id", "timestamp_micros(l_at) AS booked_at")
        )

    def _release(
        self, pending_df: DataFrame, min_ts: int, watermark: int, batch_id: int
    ) -> None:
        """Emit unmatched reports before ``watermark``. No pending row may predate ``min_ts``."""
        is_expired = (F.col("at") >= min_ts) & (F.col("at") < watermark)
        expired_df = (
            pending_df.filter(_IS_REPORT)
            .filter(is_expired)
            .select("report_id", "match_key", "at")
        )
        unmatched_df = _exclude_matched_reports(
            expired_df, self.matches.read().filter(is_expired)
        )
        self.table.fold()
        self.table.append(unmatched_df, batch_id=batch_id, released_before=watermark)


def _exclude_matched_reports(reports_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    matched_ids_df = matches_df.select("report_id").distinct()
    hot_keys = find_hot_keys(reports_df, "report_id")
    return salted_join(
        reports_df, matched_ids_df, ["report_id"], "anti", hot_left=hot_keys
    )


def stream_ledger_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain both streams and left-join each report to bookings within 24 hours of its arrival."""
    feeds = Feeds(spark, data_dir)
    job = LedgerMatch(spark, out_dir)
    job.catch_up(feeds.stream("payment_reports"), feeds.stream("ledger_txns"))
    job.release_rest()
    return job.result()
