"""Data quality checks on the reference code table and the impact of its defects on the records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE, UNKNOWN
from payloom.functions.columns import null_as_false
from payloom.operators.joins import lookup_join
from payloom.plans.enrichment.codes import (
    flatten_codes,
    in_force,
    is_bank_row,
    join_ref_codes,
)
from payloom.sources.feeds import Feeds

DEFAULT_EARLIER_DATE = date(2024, 4, 1)

_MAPPING_KEYS = ("typ", "source_id", "source_cd", "fl_num")


def find_restated_names(
    reports: DataFrame, codes: DataFrame, before_date: date, after_date: date
) -> DataFrame:
    """Return the record counts per report and bank name that differ between two processing dates.

    Only the payer lookup depends on the date, so only reports from banks with a row that became
    effective or expired between the dates are looked up twice.
    """
    valid_before, valid_after = (
        null_as_false(in_force(F.lit(day))) for day in (before_date, after_date)
    )
    changed_banks = (
        flatten_codes(codes)
        .filter(is_bank_row() & (valid_before != valid_after))
        .selectExpr("fl_num AS instructing_agent_fi", "true AS changed")
        .distinct()
    )
    agents = reports.select("report_id", "instructing_agent_fi", "instructed_agent_fi")
    affected_reports = (
        lookup_join(agents, changed_banks, ["instructing_agent_fi"])
        .filter("changed")
        .distinct()
    )
    dated_reports = affected_reports.withColumn(
        "processing_date", F.explode(F.array(F.lit(before_date), F.lit(after_date)))
    )
    return (
        join_ref_codes(dated_reports, codes)
        .groupBy(
            "report_id", F.coalesce("full_name", F.lit(UNKNOWN)).alias("bank_name")
        )
        .agg(
            F.count_if(F.col("processing_date") == before_date).alias("records_before"),
            F.count_if(F.col("processing_date") == after_date).alias("records_after"),
        )
        .filter("records_before <> records_after")
    )


def find_unmapped_agents(reports: DataFrame, codes: DataFrame, day: date) -> DataFrame:
    """Return reported agents with no bank name effective on ``day``, by role, with reason and usage."""
    agent_usage = (
        reports.select(
            "report_id", "received_at", "instructing_agent_fi", "instructed_agent_fi"
        )
        .distinct()
        .selectExpr(
            "received_at",
            """stack(2, 'instructing', instructing_agent_fi, 'instructed', instructed_agent_fi)
               AS (role, agent)""",
        )
        .groupBy("role", "agent")
        .agg(
            F.count("*").alias("reports"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    is_valid = in_force(F.lit(day))
    banks = (
        flatten_codes(codes)
        .filter(is_bank_row())
        .groupBy(F.col("fl_num").alias("agent"))
        .agg(
            F.count_if(is_valid).alias("valid_rows"),
            F.count_if(is_valid & F.isnotnull("full_name")).alias("named_rows"),
        )
    )
    reason = """CASE WHEN agent IS NULL THEN 'no_code'
                     WHEN valid_rows IS NULL THEN 'unlisted'
                     WHEN valid_rows = 0 THEN 'not_in_force'
                     ELSE 'no_name' END AS reason"""
    return (
        lookup_join(agent_usage, banks, ["agent"])
        .filter("coalesce(named_rows, 0) = 0")
        .selectExpr(
            "role", "agent", reason, "reports", "first_received", "last_received"
        )
    )


def audit_validity_periods(codes: DataFrame) -> DataFrame:
    """Count unparseable and reversed validity periods, overlap days and gap days per mapping.

    Each period increments the coverage on its first day and decrements it after its last. Days are
    counted between these steps, so open-ended periods cost no more than short ones.
    """
    end_dates_differ = F.expr(
        "effectibve_to IS DISTINCT FROM effective_to AS twin_differs"
    )
    # A step of 0 represents the row itself, so rows without a valid period are counted too.
    coverage_deltas = (
        flatten_codes(codes, end_dates_differ)
        .selectExpr(
            "*",
            "explode(if(valid_from <= valid_to, array(0, 1, -1), array(0))) AS step",
        )
        .withColumn(
            "day",
            F.expr(
                "CASE step WHEN 1 THEN valid_from WHEN -1 THEN date_add(valid_to, 1) END"
            ),
        )
    )
    window = Window.partitionBy(*_MAPPING_KEYS).orderBy("day")
    intervals = coverage_deltas.withColumns(
        {
            "coverage": F.sum("step").over(window),
            "days": F.coalesce(F.datediff(F.lead("day").over(window), "day"), F.lit(0)),
        }
    )
    return intervals.groupBy(*_MAPPING_KEYS).agg(
        F.expr("count_if(step = 0) AS code_rows"),
        F.expr("count_if(valid_from IS NULL OR valid_to IS NULL) AS unreadable"),
        F.expr("count_if(valid_from > valid_to) AS reversed"),
        F.expr("sum(if(coverage > 1, days, 0)) AS overlap_days"),
        F.expr("sum(if(coverage = 0, days, 0)) AS gap_days"),
        F.expr("count_if(step = 0 AND twin_differs) AS twin_differs"),
    )


def reference_restatement(
    spark: SparkSession,
    data_dir: str,
    earlier_day: date = DEFAULT_EARLIER_DATE,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Find reports whose records would change if an earlier run were reprocessed on ``day``."""
    feeds = Feeds(spark, data_dir)
    return find_restated_names(feeds.reports, feeds.codes, earlier_day, day)


def unknown_agent_codes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESSING_DATE
) -> DataFrame:
    """Find agent codes that the code table's maintainers need to add or fix."""
    feeds = Feeds(spark, data_dir)
    return find_unmapped_agents(feeds.reports, feeds.codes, day)


def ref_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the codes' validity periods: overlaps cause fan-out and gaps cause missing bank names."""
    return audit_validity_periods(Feeds(spark, data_dir).codes)
