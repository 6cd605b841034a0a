"""Joins between payment reports and their ledger bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.keys import match_key
from payloom.operators.joins import many_to_many_join, salted_join
from payloom.operators.picks import first_per_key
from payloom.operators.skew import HotKeys, find_hot_keys
from payloom.sources.feeds import Feeds
from payloom.sources.schemas import LEDGER_SCHEMA, REPORT_SCHEMA

# Fields present in both the report and ledger schemas.
SHARED_FIELDS = tuple(
    name for name in REPORT_SCHEMA.names if name in LEDGER_SCHEMA.names
)

LEDGER_JOIN_KEYS = ("match_key",)


def find_hot_report_keys(reports: DataFrame) -> HotKeys:
    """Find skewed join keys in the reports, such as the empty id."""
    return find_hot_keys(reports, match_key())


def find_hot_ledger_keys(ledger: DataFrame) -> HotKeys:
    """Find skewed join keys in the ledger, such as placeholder ids."""
    return find_hot_keys(ledger, "source_transaction_id")


def prepare_bookings_for_join(
    ledger: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Drop ledger rows with null keys; select ``match_key`` and the ``l_``-prefixed ``fields``."""
    return ledger.filter("source_transaction_id IS NOT NULL").selectExpr(
        "source_transaction_id AS match_key",
        *(f"{name} AS l_{name}" for name in fields),
    )


def join_ledger(
    reports: DataFrame,
    ledger: DataFrame,
    fields: Sequence[str],
    incremental: bool = False,
) -> DataFrame:
    """Left join reports to all matching bookings; unmatched reports get null ``l_`` fields.

    Set ``incremental`` when the reports match only a small part of the ledger, so that it is worth
    prefiltering the ledger before the shuffle.
    """
    keyed_reports = reports.select("*", match_key())
    bookings = prepare_bookings_for_join(ledger, fields)
    return many_to_many_join(
        keyed_reports,
        bookings,
        LEDGER_JOIN_KEYS,
        "left",
        left_id="report_id",
        sieve=incremental,
    )


def join_earliest_booking(
    reports: DataFrame, ledger: DataFrame, fields: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Like ``join_ledger``, but join only each report's earliest booking to avoid fan-out.

    ``fields`` must include the booking time. A row hash breaks ties so reruns are deterministic.
    """
    keyed_reports = reports.select("*", match_key())
    bookings = prepare_bookings_for_join(ledger, fields)
    order_cols = F.asc_nulls_last("l_execution_local_date_time"), F.xxhash64(
        *bookings.columns
    )
    earliest_bookings = first_per_key(bookings, LEDGER_JOIN_KEYS, *order_cols)
    return salted_join(
        keyed_reports, earliest_bookings, LEDGER_JOIN_KEYS, "left", hot_left=hot_keys
    )


def ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports to their bookings and return the shared fields from both sides."""
    feeds = Feeds(spark, data_dir)
    fields = ("txn_id", "source_transaction_id", *SHARED_FIELDS)
    return join_ledger(feeds.reports, feeds.ledger, fields).selectExpr(
        "report_id", "match_key", *SHARED_FIELDS, *(f"l_{name}" for name in fields)
    )


def conformed_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches in the ledger schema with no rules applied; unmatched reports are all null."""
    feeds = Feeds(spark, data_dir)
    joined = join_ledger(feeds.reports, feeds.ledger, LEDGER_SCHEMA.names)
    return joined.selectExpr(*(f"l_{name} AS {name}" for name in LEDGER_SCHEMA.names))
