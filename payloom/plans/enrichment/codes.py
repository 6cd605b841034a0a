"""Lookups against the effective-dated reference code table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom import config
from payloom.functions.columns import null_as_false
from payloom.functions.dates import parse_date
from payloom.operators.joins import lookup_join
from payloom.sources.feeds import Feeds

# Maps each bank name field to the agent column used as its lookup key.
BANK_NAME_AGENTS = {
    "cust1_bank_name": "instructing_agent_fi",
    "cust2_bank_name": "instructed_agent_fi",
}


def flatten_codes(codes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten the code table and parse its effective dates; unparseable dates become null."""
    return codes.select(
        "typ",
        "source_id",
        "source_cd",
        "target_cd",
        "source_json.fl_num",
        "target_json.full_name",
        parse_date("effective_from").alias("valid_from"),
        parse_date("effective_to").alias("valid_to"),
        *extra_cols,
    )


def in_force(as_of_date: Column) -> Column:
    """Return whether a flattened code row is effective on ``as_of_date``, or null if unknown."""
    return as_of_date.between(F.col("valid_from"), F.col("valid_to"))


def is_bank_row() -> Column:
    """Return whether a code row is a bank name mapping."""
    return (F.col("typ") == config.BANK_TYP) & (
        F.col("source_id") == config.BANK_SOURCE_ID
    )


def is_system_row() -> Column:
    """Return whether a code row maps the feed's source system."""
    return (
        (F.col("typ") == config.SYSTEM_TYP)
        & (F.col("source_id") == config.SYSTEM_SOURCE_ID)
        & (F.col("source_cd") == config.SYSTEM_SOURCE_CD)
    )


def join_ref_codes(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join reports to the code table on either agent, returning one row per match.

    The payee's agent matches every row with its code, regardless of type or effective dates. The
    payer's agent matches only bank rows effective on the report's ``processing_date``.

    Spark would plan this OR condition as a nested loop join. Instead, each report is exploded into
    one lookup per agent. Unmatched lookups are dropped, but one is kept if neither agent matches.
    """
    flat_codes = flatten_codes(codes).filter("fl_num IS NOT NULL")
    known_agents = flat_codes.selectExpr(
        "fl_num AS instructed_agent_fi", "true AS _payee_listed"
    ).distinct()
    lookups = (
        lookup_join(reports, known_agents, ["instructed_agent_fi"])
        .selectExpr("*", "explode(array(true, false)) AS _by_payee")
        .selectExpr(
            "*", "if(_by_payee, instructed_agent_fi, instructing_agent_fi) AS _agent"
        )
    )
    payer_condition = (
        is_bank_row()
        & in_force(F.col("processing_date"))
        & F.expr("instructing_agent_fi IS DISTINCT FROM instructed_agent_fi")
    )
    codes_by_agent = flat_codes.selectExpr("*", "fl_num AS _agent")
    joined = lookup_join(
        lookups, codes_by_agent, ["_agent"], F.col("_by_payee") | payer_condition
    )
    filtered = joined.filter(
        "fl_num IS NOT NULL OR (NOT _by_payee AND _payee_listed IS NULL)"
    )
    return filtered.drop("_agent", "_by_payee", "_payee_listed")


def join_best_ref_code(
    reports: DataFrame, codes: DataFrame, as_of_date: date
) -> DataFrame:
    """Like ``join_ref_codes`` for a fixed date, but keep only the best match per report.

    The payee's agent takes precedence. Prefer effective bank rows, then the latest ``valid_from``.
    """
    flat_codes = flatten_codes(codes)
    is_current = null_as_false(is_bank_row() & in_force(F.lit(as_of_date)))
    candidate = F.struct(
        is_current.alias("is_current"), "valid_from", F.struct("*").alias("code")
    )
    best_codes = flat_codes.groupBy("fl_num").agg(F.max(candidate))
    joined = reports
    for agent_col, side in (
        ("instructed_agent_fi", "_payee"),
        ("instructing_agent_fi", "_payer"),
    ):
        joined = lookup_join(joined, best_codes.toDF(agent_col, side), [agent_col])
    best_code_expr = (
        "coalesce(_payee.code, if(_payer.is_current, _payer.code, NULL)) AS _code"
    )
    return joined.selectExpr("*", best_code_expr).selectExpr(
        *reports.columns, "_code.*"
    )


def _get_bank_name_periods(codes: DataFrame) -> DataFrame:
    is_valid = F.expr(
        "fl_num IS NOT NULL AND full_name IS NOT NULL AND valid_from <= valid_to"
    )
    banks = flatten_codes(codes).filter(is_bank_row() & is_valid)
    return banks.select("fl_num", "full_name", "valid_from", "valid_to")


def _latest_bank_name() -> Column:
    """Aggregate to the name with the latest ``valid_from``, breaking ties by ascending name."""
    return F.expr(
        "min_by(full_name, struct(-unix_date(valid_from), full_name)) AS _bank_name"
    )


def _with_bank_names(
    reports: DataFrame, bank_names: DataFrame, condition: Column | None
) -> DataFrame:
    for field, agent_col in BANK_NAME_AGENTS.items():
        joined = lookup_join(
            reports,
            bank_names.withColumnRenamed("fl_num", agent_col),
            [agent_col],
            condition,
        )
        reports = joined.selectExpr(
            *reports.columns, f"coalesce(_bank_name, '{config.UNKNOWN}') AS {field}"
        )
    return reports


def add_bank_names_as_of(
    reports: DataFrame, codes: DataFrame, as_of_date: date
) -> DataFrame:
    """Add the payer and payee bank names as of a fixed date, without join fan-out."""
    banks = _get_bank_name_periods(codes).filter(in_force(F.lit(as_of_date)))
    return _with_bank_names(
        reports, banks.groupBy("fl_num").agg(_latest_bank_name()), None
    )


def add_bank_names_point_in_time(
    reports: DataFrame, codes: DataFrame, as_of_date: Column
) -> DataFrame:
    """Like ``add_bank_names_as_of``, but evaluate ``as_of_date`` per report.

    Each agent's validity periods are first split at every start and end boundary. The resulting
    intervals do not overlap, so a report matches at most one.
    """
    banks = _get_bank_name_periods(codes)
    boundaries = banks.selectExpr(
        "fl_num", "explode(array(valid_from, date_add(valid_to, 1))) AS _since"
    )
    intervals = (
        lookup_join(boundaries, banks, ["fl_num"], in_force(F.col("_since")))
        .groupBy("fl_num", "_since")
        .agg(_latest_bank_name())
        .withColumn(
            "_until",
            F.lead("_since").over(Window.partitionBy("fl_num").orderBy("_since")),
        )
    )
    return _with_bank_names(
        reports,
        intervals,
        (as_of_date >= F.col("_since")) & (as_of_date < F.col("_until")),
    )


def add_source_system_code(
    reports: DataFrame, codes: DataFrame, as_of_date: date
) -> DataFrame:
    """Add ``source_system_cd`` from the payee agent's latest system row valid on ``as_of_date``."""
    systems = (
        flatten_codes(codes)
        .filter(is_system_row() & in_force(F.lit(as_of_date)))
        .groupBy(F.col("fl_num").alias("instructed_agent_fi"))
        .agg(F.max(F.struct("valid_from", "target_cd")).alias("_system"))
    )
    system_code = F.when(F.col("_system").isNull(), config.UNKNOWN).otherwise(
        F.col("_system.target_cd")
    )
    joined = lookup_join(reports, systems, ["instructed_agent_fi"])
    return joined.withColumn("source_system_cd", system_code).drop("_system")


def bank_names_by_party(
    spark: SparkSession, data_dir: str, day: date = config.DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Return each report's payer and payee bank names, looked up independently."""
    feeds = Feeds(spark, data_dir)
    agents = feeds.reports.select("report_id", *BANK_NAME_AGENTS.values())
    return add_bank_names_as_of(agents, feeds.codes, day).select(
        "report_id", *BANK_NAME_AGENTS
    )
