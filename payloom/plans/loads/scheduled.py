"""Scheduled job that reads five catalog tables and publishes one record per payment."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.errors import ControlTotalError
from payloom.plans.enrichment.codes import (
    BANK_NAME_AGENTS,
    join_best_ref_code,
    add_bank_names_as_of,
)
from payloom.plans.enrichment.customers import resolve_customer_keys
from payloom.plans.enrichment.ledger import find_hot_report_keys, join_earliest_booking
from payloom.plans.enrichment.rules import LEDGER_INPUT_FIELDS, build_record_columns
from payloom.plans.loads.staging import with_validation_errors
from payloom.plans.payments import latest_reports
from payloom.sources.feeds import Feeds
from payloom.sources.files import qualify_path
from payloom.sources.schemas import FEED_SCHEMAS, LEDGER_SCHEMA
from payloom.sources.scratch import materialize, new_scratch_path
from payloom.sources.warehouse import DayPartition, create_database

_LOOKUP_FIELDS = (*BANK_NAME_AGENTS, "ecif_compisite_key", "orph_ind")


def _build_payment_records(good: DataFrame, feeds: Feeds, day: date) -> DataFrame:
    """Build a record from each payment's latest valid report, with bank names and customer key."""
    latest = materialize(latest_reports(good))
    customers = resolve_customer_keys(latest, feeds.parties, feeds.openings).selectExpr(
        "report_id", "ecif_composite_key AS ecif_compisite_key", "orph_ind"
    )
    enriched = join_earliest_booking(
        latest, feeds.ledger, LEDGER_INPUT_FIELDS, find_hot_report_keys(latest)
    )
    enriched = add_bank_names_as_of(
        enriched.join(customers, "report_id"), feeds.codes, day
    )
    derived_cols = build_record_columns(
        *(name for name in LEDGER_SCHEMA.names if name not in _LOOKUP_FIELDS)
    )
    return (
        join_best_ref_code(enriched, feeds.codes, day)
        .withColumn("processing_date", F.lit(day))
        .select("report_id", *_LOOKUP_FIELDS, *derived_cols)
        .select("report_id", *LEDGER_SCHEMA.names)
    )


def _reconcile_reports(
    good: DataFrame, rejected: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each report's ``copies``, ``outcome`` and payment id, based on the written output."""
    accepted = good.groupBy("report_id", "src_txn_id").agg(F.count("*").alias("copies"))
    published = records.selectExpr("report_id", "'published' AS outcome")
    quarantined = rejected.groupBy("report_id").agg(F.count("*").alias("copies"))
    return (
        accepted.join(published, "report_id", "left")
        .fillna({"outcome": "superseded"})
        .unionByName(
            quarantined.selectExpr("*", "'quarantined' AS outcome"),
            allowMissingColumns=True,
        )
    )


def publish_day(
    feeds: Feeds, target: str, quarantine: str, day: date | None = None
) -> DataFrame:
    """Validate, enrich and publish all reports to a date partition (default: today in UTC).

    Nothing is published unless every feed matches its schema, every report row has an outcome and
    every payment with a valid report has exactly one record. Returns each report with its
    ``copies``, its ``outcome`` and, if ``published``, all columns of its target table record.
    """
    day = day or datetime.now(UTC).date()
    validated = with_validation_errors(feeds.reports)
    good = validated.filter("faults = ''").drop("faults")
    rejected = validated.filter("faults <> ''")
    records = _build_payment_records(good, feeds, day)

    quarantine_partition = DayPartition(feeds.spark, quarantine, day, rejected.schema)
    target_partition = DayPartition(feeds.spark, target, day, records.schema)
    outcomes = materialize(
        _reconcile_reports(
            good, quarantine_partition.stage(rejected), target_partition.stage(records)
        )
    )
    reconciled_count, payment_count, record_count = outcomes.selectExpr(
        "coalesce(sum(copies), 0)",
        "count(DISTINCT src_txn_id)",
        "count_if(outcome = 'published')",
    ).first()
    if (reconciled_count, record_count) != (
        input_count := feeds.reports.count(),
        payment_count,
    ):
        raise ControlTotalError(
            f"{reconciled_count} of {input_count} rows have an outcome, and {payment_count} payments {record_count} records"
        )
    quarantine_partition.publish()
    return outcomes.drop("src_txn_id").join(
        target_partition.publish(), "report_id", "left"
    )


def scheduled_catalog_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    day: date = DEFAULT_PROCESSING_DATE,
) -> DataFrame:
    """Publish one record per payment to a catalog table and return each report's outcome.

    Feeds without a catalog table are registered from ``data_dir`` in a new database, which also
    holds the target if none is given. The quarantine table defaults to ``<target>_quarantine``.
    """
    source_feeds = Feeds(spark, data_dir)
    database = f"payloom_{uuid.uuid4().hex}"
    tables = {name: source_feeds.table(name) for name in FEED_SCHEMAS}
    if not (target and all(tables.values())):
        create_database(spark, database, new_scratch_path(spark, "scheduled-run"))
    for name in (name for name in FEED_SCHEMAS if not tables[name]):
        tables[name] = f"{database}.{name}"
        spark.catalog.createTable(
            tables[name], qualify_path(spark, source_feeds.path(name)), "parquet"
        )

    target = target or f"{database}.records"
    feeds = Feeds(spark, tables=tables)
    outcomes = publish_day(feeds, target, quarantine or f"{target}_quarantine", day)
    date_cols = ("processing_date", "execution_local_date_time")
    return outcomes.select(
        "report_id", "copies", "outcome", *date_cols, *_LOOKUP_FIELDS
    )
