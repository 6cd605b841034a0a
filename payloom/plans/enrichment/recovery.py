"""Fallback matching for reports and bookings that do not match on the join key."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import to_micros, micros_between
from payloom.functions.keys import match_key
from payloom.functions.money import parse_number, round_to_cents
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import nearest
from payloom.plans.enrichment.ledger import LEDGER_JOIN_KEYS
from payloom.sources.feeds import Feeds

_FALLBACK_JOIN_KEYS = ("account_key", "amount")


def _get_unmatched_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Anti join to ``other_df`` on the match key, dropping rows missing account, amount or time."""
    complete_rows = df.dropna(subset=[*_FALLBACK_JOIN_KEYS, "at"])
    other_keys = other_df.select(*LEDGER_JOIN_KEYS).distinct()
    hot_keys = find_hot_keys(df, *LEDGER_JOIN_KEYS)
    return salted_join(
        complete_rows, other_keys, LEDGER_JOIN_KEYS, "anti", hot_left=hot_keys
    ).drop(*LEDGER_JOIN_KEYS)


def find_fallback_matches(
    reports: DataFrame, ledger: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Match each unmatched report by account and amount to the unmatched booking nearest in time.

    Reports with no match within ``tolerance`` are dropped. A booking may match multiple reports.
    """
    keyed_reports = reports.select(
        "report_id",
        match_key(),
        "account_key",
        round_to_cents("amount").alias("amount"),
        F.col("acceptance_date_time").alias("at"),
    )
    bookings = ledger.select(
        "txn_id",
        F.col("source_transaction_id").alias("match_key"),
        "account_key",
        parse_number("orig_curr_amount").alias("amount"),
        F.col("execution_local_date_time").alias("at"),
    )
    hot_keys = find_hot_keys(keyed_reports, *_FALLBACK_JOIN_KEYS) | find_hot_keys(
        bookings, *_FALLBACK_JOIN_KEYS
    )
    unmatched_reports = _get_unmatched_rows(keyed_reports, bookings).distinct()
    unmatched_bookings = _get_unmatched_rows(bookings, keyed_reports)
    return (
        nearest(
            unmatched_reports, unmatched_bookings, _FALLBACK_JOIN_KEYS, "at", hot_keys
        )
        .filter(F.abs(micros_between("at", "nearest.at")) <= to_micros(tolerance))
        .selectExpr(
            "report_id", "nearest.txn_id AS l_txn_id", "nearest.at AS booked_at"
        )
    )


def unmatched_report_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bookings for unmatched reports: same account and amount, within ten minutes."""
    feeds = Feeds(spark, data_dir)
    return find_fallback_matches(feeds.reports, feeds.ledger)
