"""Reconciliation of reports against the ledger.

The ledger is aggregated to one row per match key before it is joined to the reports, so none of
these checks incurs the fan-out that it measures.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.functions.dates import posting_date
from payloom.functions.keys import match_key
from payloom.functions.money import TOTAL_TYPE, parse_number, round_to_cents
from payloom.operators.joins import lookup_join, salted_join, hint_sort_merge
from payloom.operators.skew import find_hot_keys
from payloom.plans.enrichment.codes import flatten_codes, in_force, is_bank_row
from payloom.plans.enrichment.ledger import (
    LEDGER_JOIN_KEYS,
    find_hot_ledger_keys,
    find_hot_report_keys,
    prepare_bookings_for_join,
)
from payloom.plans.payments import latest_reports
from payloom.sources.feeds import Feeds

_REFERENCE_COLUMN = "account_servicer_reference"


def _count_bookings(ledger: DataFrame) -> DataFrame:
    counts = (
        prepare_bookings_for_join(ledger)
        .groupBy(*LEDGER_JOIN_KEYS)
        .agg(F.count("*").alias("ledger_rows"))
    )
    return hint_sort_merge(counts)


def count_outcomes_by_route(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count reports with zero, one and multiple bookings, per posting date and match key source.

    ``missed_by_rule`` counts unmatched reports that would have matched on their servicer reference.
    """
    booking_counts = _count_bookings(ledger)
    deduplicated = reports.select(
        "report_id",
        posting_date().alias("posting_date"),
        F.isnotnull("transaction_id").alias("has_id"),
        match_key(),
        _REFERENCE_COLUMN,
    ).distinct()
    joined = salted_join(
        deduplicated,
        booking_counts,
        LEDGER_JOIN_KEYS,
        "left",
        hot_left=find_hot_report_keys(reports),
    )
    reference_counts = booking_counts.toDF(_REFERENCE_COLUMN, "reference_rows")
    hot_keys = find_hot_keys(reports, _REFERENCE_COLUMN)
    route = """CASE WHEN has_id THEN 'transaction_id'
                    WHEN match_key IS NOT NULL THEN 'reference' ELSE 'none' END AS route"""
    return (
        salted_join(
            joined, reference_counts, [_REFERENCE_COLUMN], "left", hot_left=hot_keys
        )
        .groupBy("posting_date", F.expr(route))
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("count_if(ledger_rows IS NULL) AS unmatched"),
            F.expr("count_if(ledger_rows = 1) AS matched_once"),
            F.expr("count_if(ledger_rows > 1) AS matched_many"),
            F.expr(
                "count_if(ledger_rows IS NULL AND reference_rows > 0) AS missed_by_rule"
            ),
            F.expr("count(ledger_rows) / count(*) AS match_rate"),
        )
    )


def compute_fanout(
    reports: DataFrame, ledger: DataFrame, codes: DataFrame, day: date
) -> DataFrame:
    """Count reports and their output records, grouped by number of copies, bookings and code rows."""
    flat_codes = flatten_codes(codes)
    effective_banks = flat_codes.filter(is_bank_row() & in_force(F.lit(day)))
    payee_counts = (
        flat_codes.groupBy("fl_num").count().toDF("instructed_agent_fi", "payee_rows")
    )
    payer_counts = (
        effective_banks.groupBy("fl_num")
        .count()
        .toDF("instructing_agent_fi", "payer_rows")
    )
    with_code_counts = lookup_join(reports, payee_counts, ["instructed_agent_fi"])
    with_code_counts = lookup_join(
        with_code_counts, payer_counts, ["instructing_agent_fi"]
    )
    code_rows = F.expr(
        """coalesce(payee_rows, 0)
           + if(instructing_agent_fi = instructed_agent_fi, 0, coalesce(payer_rows, 0))"""
    )
    deduplicated = with_code_counts.groupBy(
        "report_id", match_key(), code_rows.alias("code_rows")
    ).agg(F.count("*").alias("copies"))
    hot_keys = find_hot_report_keys(reports)
    record_count = (
        "reports * copies * greatest(ledger_rows, 1) * greatest(code_rows, 1)"
    )
    return (
        salted_join(
            deduplicated,
            _count_bookings(ledger),
            LEDGER_JOIN_KEYS,
            "left",
            hot_left=hot_keys,
        )
        .groupBy(
            "copies", F.expr("coalesce(ledger_rows, 0) AS ledger_rows"), "code_rows"
        )
        .agg(F.count("*").alias("reports"))
        .withColumn("records", F.expr(record_count))
    )


def find_unreported_bookings(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with no matching report, each with a ``reason``.

    The reason is ``no_key``, ``no_report``, or ``rule_excluded`` if a report has the row's id as a
    servicer reference that the match rule does not use.
    """
    join_keys = ["source_transaction_id"]
    reported_ids = (
        reports.select(match_key(), _REFERENCE_COLUMN)
        .selectExpr(
            f"stack(2, match_key, true, {_REFERENCE_COLUMN}, false) AS ({join_keys[0]}, matches)"
        )
        .dropna()
        .groupBy(*join_keys)
        .agg(F.max("matches").alias("matched"))
    )
    reason = """CASE WHEN source_transaction_id IS NULL THEN 'no_key'
                     WHEN matched IS NULL THEN 'no_report' ELSE 'rule_excluded' END AS reason"""
    return (
        salted_join(
            ledger,
            reported_ids,
            join_keys,
            "left",
            hot_left=find_hot_ledger_keys(ledger),
        )
        .filter("matched IS NOT TRUE")
        .selectExpr(*ledger.columns, reason)
    )


def find_reconciliation_breaks(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return matched payments that differ from their bookings in total amount or currency.

    Any unparseable booking amount makes the total null, which counts as a break.
    """
    booking_totals = (
        prepare_bookings_for_join(ledger, ["orig_curr_amount", "orig_curr_cd"])
        .withColumn("value", parse_number("l_orig_curr_amount"))
        .groupBy(*LEDGER_JOIN_KEYS)
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr("if(count(value) = count(*), sum(value), NULL) AS booked"),
            F.expr("min(l_orig_curr_cd) AS first_currency"),
            F.expr("max(l_orig_curr_cd) AS last_currency"),
        )
    )
    payments = latest_reports(reports.select("*", match_key()))
    reported_amount = round_to_cents("amount")
    currency_differs = (
        "coalesce(currency <> first_currency OR currency <> last_currency, false)"
    )
    return (
        salted_join(
            payments,
            hint_sort_merge(booking_totals),
            LEDGER_JOIN_KEYS,
            hot_left=find_hot_report_keys(reports),
        )
        .select(
            "src_txn_id",
            "bookings",
            reported_amount.alias("reported"),
            "booked",
            (F.col("booked") - reported_amount).cast(TOTAL_TYPE).alias("difference"),
            F.expr(currency_differs).alias("currency_differs"),
        )
        .filter("difference IS DISTINCT FROM 0 OR currency_differs")
    )


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ledger match rate by the source field of the match key."""
    feeds = Feeds(spark, data_dir)
    return count_outcomes_by_route(feeds.reports, feeds.ledger)


def fanout_audit(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Break down the fan-out that makes enrichment produce more records than there are reports."""
    feeds = Feeds(spark, data_dir)
    return compute_fanout(feeds.reports, feeds.ledger, feeds.codes, day)


def ledger_without_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreported bookings, which would never reach monitoring through enrichment."""
    feeds = Feeds(spark, data_dir)
    bookings = feeds.ledger.select(
        "txn_id",
        "source_transaction_id",
        "source_system_cd",
        "execution_local_date_time",
        "cad_equivalent_amt",
    )
    return find_unreported_bookings(feeds.reports, bookings)


def amount_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose reported and booked amounts differ."""
    feeds = Feeds(spark, data_dir)
    return find_reconciliation_breaks(feeds.reports, feeds.ledger)
