"""Projections of the transaction record by ``report_id``. Each runs only the joins it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.functions.dates import utc_time_of_day, utc_date
from payloom.plans.enrichment import rules
from payloom.plans.enrichment.codes import join_ref_codes
from payloom.plans.enrichment.ledger import join_ledger
from payloom.plans.enrichment.rules import build_record_columns
from payloom.sources.feeds import Feeds

_BANK_FIELDS = ("cust1_bank_name", "cust2_bank_name", "instrg_agent_clearing_system")


def _select_record_fields(df: DataFrame, *fields: str) -> DataFrame:
    return df.select("report_id", *build_record_columns(*fields))


def _with_processing_date(feeds: Feeds, day: date) -> DataFrame:
    return feeds.reports.withColumn("processing_date", F.lit(day))


def _join_reports_to_ledger(feeds: Feeds) -> DataFrame:
    return join_ledger(feeds.reports, feeds.ledger, rules.LEDGER_INPUT_FIELDS)


def _join_reports_to_codes(feeds: Feeds, day: date) -> DataFrame:
    return join_ref_codes(_with_processing_date(feeds, day), feeds.codes)


def txn_id_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction id, source transaction id and credit/debit code for each report."""
    return _select_record_fields(
        Feeds(spark, data_dir).reports, "txn_id", "source_transaction_id", "cr_dr_code"
    )


def source_txn_id_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived source transaction id for each report."""
    return _select_record_fields(
        Feeds(spark, data_dir).reports, "source_transaction_id"
    )


def cr_dr_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report as a credit, a debit or neither."""
    return _select_record_fields(Feeds(spark, data_dir).reports, "cr_dr_code")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer's and payee's branch and account numbers, with padding removed."""
    fields = (
        "holding_branch_key",
        "account_number",
        "opp_branch_key",
        "opp_account_number",
    )
    return _select_record_fields(Feeds(spark, data_dir).reports, *fields)


def posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting date (business day) for each report."""
    return _select_record_fields(Feeds(spark, data_dir).reports, "posting_date")


def processing_date(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return the processing date (run date) for each report."""
    return _select_record_fields(
        _with_processing_date(Feeds(spark, data_dir), day), "processing_date"
    )


def posting_dates(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return each report's posting date, processing date, and UTC acceptance date and time."""
    return _with_processing_date(Feeds(spark, data_dir), day).select(
        "report_id",
        *build_record_columns("posting_date", "processing_date"),
        utc_date("acceptance_date_time").cast("string").alias("utc_txn_date"),
        utc_time_of_day("acceptance_date_time").alias("utc_txn_time"),
    )


def renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly mapped report fields under their target names."""
    return _select_record_fields(
        Feeds(spark, data_dir).reports, *rules.REPORT_FIELD_MAP
    )


def constant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed codes for each report."""
    return _select_record_fields(Feeds(spark, data_dir).reports, *rules.FIXED_CODES)


def mapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly mapped report fields and the fixed codes."""
    return _select_record_fields(
        Feeds(spark, data_dir).reports, *rules.REPORT_FIELD_MAP, *rules.FIXED_CODES
    )


def amount_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and rate fields per report and matching booking."""
    amount_cols = ("orig_curr_amount", "cad_equivalent_amt", "rules_cad_equivalent_amt")
    return _select_record_fields(
        _join_reports_to_ledger(Feeds(spark, data_dir)),
        *amount_cols,
        *rules.FIXED_AMOUNTS,
    )


def ledger_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card, customer and session fields copied from each matching booking."""
    return _select_record_fields(
        _join_reports_to_ledger(Feeds(spark, data_dir)), *rules.PASSTHROUGH_FIELDS
    )


def ref_lookup_or(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return the code rows matching either agent of each report, with their derived fields."""
    return _join_reports_to_codes(Feeds(spark, data_dir), day).select(
        "report_id",
        "fl_num",
        "typ",
        *build_record_columns(*_BANK_FIELDS, "source_system_cd"),
    )


def bank_names(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return the three bank name fields per report and matching code row."""
    return _select_record_fields(
        _join_reports_to_codes(Feeds(spark, data_dir), day), *_BANK_FIELDS
    )


def source_system_code(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return the source system code per report and matching code row."""
    return _select_record_fields(
        _join_reports_to_codes(Feeds(spark, data_dir), day), "source_system_cd"
    )
