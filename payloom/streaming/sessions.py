"""Sessionization of online user activity from the stream of ledger bookings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import SHORT_DEBIT
from payloom.functions.dates import shift_timestamp
from payloom.operators.joins import prefilter_by_batch_keys, salted_join
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import sessionize
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize
from payloom.sources.tables import KeyedTable, StoredTable
from payloom.streaming.job import StreamJob, append_idempotent

_SESSION_KEY = ["user_id", "started_at"]


class UserSessions(StreamJob):
    """Maintains one row per session: a user's consecutive bookings within ``gap`` of each other.

    Spark's built-in session windows require a watermark, but an arbitrarily late booking may extend
    a session or merge two. All bookings are therefore retained, and each batch recomputes its
    users' sessions, starting from the earliest one it could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.activity = StoredTable(spark, f"{self.folder}/activity")

    def open_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/sessions", _SESSION_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "user_id",
            "execution_local_date_time AS at",
            "ip_address",
            f"cr_dr_code <=> '{SHORT_DEBIT}' AS is_debit",
        ).dropna(subset=["user_id", "at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(self.activity, batch_df, batch_id)
        _, new_df = self.activity.split_at_last_append()
        if not self.table.version:
            self.table.upsert(self._sessions(new_df), batch_id=batch_id)
            return

        min_times_df = new_df.groupBy("user_id").agg(F.min("at").alias("since"))
        affected_sessions_df = materialize(
            self.table.read()
            .filter(
                F.col("ended_at")
                >= shift_timestamp(_min_time_literal(new_df, "at"), -self.gap)
            )
            .join(min_times_df, "user_id")
            .filter(F.col("ended_at") >= shift_timestamp("since", -self.gap))
            .select(*_SESSION_KEY)
        )
        lower_bounds_df = (
            min_times_df.union(affected_sessions_df)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        recent_df = self.activity.read().filter(
            F.col("at") >= _min_time_literal(lower_bounds_df, "since")
        )
        hot_keys = find_hot_keys(recent_df, "user_id")
        joined_df = salted_join(
            prefilter_by_batch_keys(recent_df, new_df, "user_id"),
            lower_bounds_df,
            ["user_id"],
            hot_left=hot_keys,
        )
        affected_activity_df = materialize(joined_df.filter("at >= since"))
        recomputed_df = materialize(self._sessions(affected_activity_df))
        self.table.upsert(
            recomputed_df,
            affected_sessions_df.join(recomputed_df, _SESSION_KEY, "anti"),
            batch_id=batch_id,
        )

    def _sessions(self, activity_df: DataFrame) -> DataFrame:
        return (
            sessionize(
                activity_df,
                "user_id",
                "at",
                self.gap,
                find_hot_keys(activity_df, "user_id"),
            )
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("at").alias("ended_at"),
                F.count("*").alias("bookings"),
                F.count_if("is_debit").alias("debits"),
                F.count_distinct("ip_address").alias("addresses"),
            )
        )


def _min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the minimum timestamp as a literal so predicate pushdown can skip older files."""
    min_micros = df.agg(F.unix_micros(F.min(time_col))).first()[0]
    return F.timestamp_micros(F.lit(min_micros).cast("long"))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the ledger stream and return user sessions with booking and IP address counts."""
    return UserSessions(spark, out_dir).catch_up(
        Feeds(spark, data_dir).stream("ledger_txns")
    )
