"""Feed ingestion: schema checks, validation and type casting."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.functions.accounts import is_well_formed
from payloom.functions.columns import null_as_false
from payloom.functions.dates import parse_date, parse_utc_time
from payloom.functions.keys import is_credit, is_debit
from payloom.functions.money import RATE_TYPE, is_finite, parse_number
from payloom.functions.text import matches
from payloom.plans.enrichment.codes import flatten_codes, in_force
from payloom.sources.feeds import Feeds
from payloom.sources.parquet import write_and_read_back
from payloom.sources.scratch import new_scratch_path
from payloom.sources.sizes import repartition_if_small

AGENT_CODE_PATTERN = "CA[0-9]{6}"

# Ledger string columns to cast, mapped to their parsers.
LEDGER_PARSERS = {
    "acct_curr_amount": parse_number,
    "orig_curr_amount": parse_number,
    "cad_equivalent_amt": parse_number,
    "txn_to_cad_rate": partial(parse_number, decimal_type=RATE_TYPE),
    "orig_process_date": parse_date,
    "user_session_date_time": parse_utc_time,
}


def with_validation_errors(reports: DataFrame) -> DataFrame:
    """Add ``faults``: the comma-separated names of failed checks, empty for a valid report.

    Accounts and agents may be null; they fail only when they are present and malformed.
    """
    failure_conditions = {
        "id": F.coalesce("src_txn_id", F.lit("")) == "",
        "indicator": ~F.coalesce(is_credit() | is_debit(), F.lit(False)),
        "time": F.isnull("acceptance_date_time"),
        "amount": ~(is_finite("amount") & (F.col("amount") > 0)),
        "debtor_account": ~is_well_formed("debtor_account"),
        "creditor_account": ~is_well_formed("creditor_account"),
        "agent": ~matches("instructing_agent_fi", AGENT_CODE_PATTERN)
        | ~matches("instructed_agent_fi", AGENT_CODE_PATTERN),
    }
    failed_checks = (
        F.when(condition, name) for name, condition in failure_conditions.items()
    )
    return reports.withColumn("faults", F.concat_ws(",", *failed_checks))


def cast_ledger_types(ledger: DataFrame) -> DataFrame:
    """Cast the ledger's amount, rate and date columns from strings.

    An unparseable value becomes null and its raw string is kept in ``<field>_text``.
    ``unreadable`` counts the parse failures in each row.
    """
    raw_cols = {name: f"{name}_text" for name in LEDGER_PARSERS}
    typed = ledger.withColumnsRenamed(raw_cols).withColumns(
        {name: parse(raw_cols[name]) for name, parse in LEDGER_PARSERS.items()}
    )
    unparsed_exprs = (
        f"if({name} IS NULL, {raw_col}, NULL) AS {raw_col}"
        for name, raw_col in raw_cols.items()
    )
    error_count_expr = " + ".join(
        f"int({raw_col} IS NOT NULL)" for raw_col in raw_cols.values()
    )
    return typed.selectExpr(*ledger.columns, *unparsed_exprs).selectExpr(
        "*", f"{error_count_expr} AS unreadable"
    )


def stg_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report feed with its declared schema."""
    return Feeds(spark, data_dir).reports


def ledger_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its declared schema."""
    return Feeds(spark, data_dir).ledger


def ref_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reference code table and flatten its two struct columns."""
    codes = Feeds(spark, data_dir).codes
    return codes.select("*", "source_json.*", "target_json.*").drop(
        "source_json", "target_json"
    )


def report_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid reports to ``staging``, the rest to ``quarantine``; return validation results."""
    validated = with_validation_errors(Feeds(spark, data_dir).reports)
    out_dir = out_dir or new_scratch_path(spark, "report-load")
    staged = write_and_read_back(
        validated.filter("faults = ''").drop("faults"), f"{out_dir}/staging"
    )
    quarantined = write_and_read_back(
        validated.filter("faults <> ''"), f"{out_dir}/quarantine"
    )
    return staged.selectExpr("report_id", "true AS accepted", "'' AS faults").union(
        quarantined.selectExpr("report_id", "false AS accepted", "faults")
    )


def ledger_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed ledger and return its ids, parsed values and parse failure counts."""
    typed = cast_ledger_types(repartition_if_small(Feeds(spark, data_dir).ledger))
    loaded = write_and_read_back(
        typed, f"{out_dir or new_scratch_path(spark, 'ledger-load')}/typed_ledger"
    )
    return loaded.select(
        "txn_id", "source_transaction_id", *LEDGER_PARSERS, "unreadable"
    )


def ref_feed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Write and return the flattened code table, flagging rows effective on the processing date."""
    flat_codes = flatten_codes(Feeds(spark, data_dir).codes)
    flagged = flat_codes.withColumn("in_force", null_as_false(in_force(F.lit(day))))
    return write_and_read_back(
        flagged, f"{out_dir or new_scratch_path(spark, 'code-load')}/flat_codes"
    )
