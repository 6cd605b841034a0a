"""Conflicts between reports and their bookings in shared fields."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.keys import match_key
from payloom.functions.text import strip_zeros
from payloom.operators.joins import salted_join, hint_sort_merge
from payloom.plans.enrichment.ledger import (
    LEDGER_JOIN_KEYS,
    SHARED_FIELDS,
    find_hot_ledger_keys,
    find_hot_report_keys,
)
from payloom.sources.feeds import Feeds

# Agreement levels from loosest to strictest, each with the normalizer applied before comparing.
_NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "paired": lambda value: F.lit(""),
    "present": lambda value: F.when(value.isNotNull(), ""),
    "unpadded": strip_zeros,
    "exact": lambda value: value,
}

# Up to this many bookings per key, pairwise comparison is cheaper than counting normalized values.
_FEW_BOOKINGS = 16

_GROUP_KEYS = ("source_system_cd", "field_number")
_AGREEMENT_KEYS = ["match_key", "field_number", "level", "form"]


def _count_normalized_values(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per match key, field, agreement level, normalized value and ``group_cols``."""
    normalized_values = F.array(
        *(normalize(F.col("value")) for normalize in _NORMALIZERS.values())
    )
    return (
        df.select("*", F.posexplode("values").alias("field_number", "value"))
        .select("*", F.posexplode(normalized_values).alias("level", "form"))
        .filter("form IS NOT NULL")
        .groupBy(*_AGREEMENT_KEYS, *group_cols)
        .count()
    )


def _agreements_from_counts(
    report_values: DataFrame, booking_values: DataFrame
) -> DataFrame:
    """Count agreeing pairs without generating them, by multiplying the two sides' value counts."""
    report_counts = _count_normalized_values(report_values).withColumnRenamed(
        "count", "reports"
    )
    # Spark's size estimate ignores the 20x explode, so without the hint it would broadcast this side.
    booking_counts = _count_normalized_values(booking_values, "source_system_cd").hint(
        "merge"
    )
    return report_counts.join(booking_counts, _AGREEMENT_KEYS).selectExpr(
        *_GROUP_KEYS, "level", "reports * count AS agreeing"
    )


def _agreements_from_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair, field and level at which ``values`` and ``booked_values`` agree."""
    report_value = F.col("value")
    booking_value = F.col("booked_values")[F.col("field_number")]
    match_flags = F.array(
        *(
            normalize(report_value) == normalize(booking_value)
            for normalize in _NORMALIZERS.values()
        )
    )
    return (
        pairs.select("*", F.posexplode("values").alias("field_number", "value"))
        .select(*_GROUP_KEYS, F.posexplode(match_flags).alias("level", "agrees"))
        .filter("agrees")
        .selectExpr(*_GROUP_KEYS, "level", "1L AS agreeing")
    )


def count_field_conflicts(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count report-booking pairs by comparison result, per booking system and shared field.

    A pair is classified as ``missing``, ``same``, ``zeros_only`` (differs only in zero padding) or
    ``conflicting``. For keys with many bookings, the pairs are counted without being generated.
    """
    values = F.array(*SHARED_FIELDS).alias("values")
    report_values = reports.select(match_key(), "report_id", values).filter(
        "match_key IS NOT NULL"
    )
    report_values = report_values.distinct().drop("report_id")
    hot_report_keys = find_hot_report_keys(reports)
    booking_values = ledger.select(
        F.col("source_transaction_id").alias("match_key"), "source_system_cd", values
    ).filter("match_key IS NOT NULL")

    booking_counts = booking_values.groupBy(*LEDGER_JOIN_KEYS).count()
    hot_ledger_keys = find_hot_ledger_keys(ledger)
    high_fanout_keys = hint_sort_merge(
        booking_counts.filter(F.col("count") > _FEW_BOOKINGS).drop("count")
    )
    low_fanout_bookings, high_fanout_bookings = (
        salted_join(
            booking_values,
            high_fanout_keys,
            LEDGER_JOIN_KEYS,
            how,
            hot_left=hot_ledger_keys,
        )
        for how in ("anti", "semi")
    )
    low_fanout_bookings = hint_sort_merge(
        low_fanout_bookings.withColumnRenamed("values", "booked_values")
    )
    pairs = salted_join(
        report_values, low_fanout_bookings, LEDGER_JOIN_KEYS, hot_left=hot_report_keys
    )
    high_fanout_reports = salted_join(
        report_values,
        high_fanout_keys,
        LEDGER_JOIN_KEYS,
        "semi",
        hot_left=hot_report_keys,
    )
    agreements = _agreements_from_pairs(pairs).union(
        _agreements_from_counts(high_fanout_reports, high_fanout_bookings)
    )
    level_totals = (
        F.sum(F.when(F.col("level") == level, F.col("agreeing")).otherwise(0)).alias(
            name
        )
        for level, name in enumerate(_NORMALIZERS)
    )
    return (
        agreements.groupBy(*_GROUP_KEYS)
        .agg(*level_totals)
        .withColumn("field", F.lit(list(SHARED_FIELDS))[F.col("field_number")])
        .selectExpr(
            "source_system_cd",
            "field",
            "paired AS pairs",
            "paired - present AS missing",
            "exact AS same",
            "unpadded - exact AS zeros_only",
            "present - unpadded AS conflicting",
        )
    )


def shared_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which booking systems conflict with the reports, and in which fields."""
    feeds = Feeds(spark, data_dir)
    return count_field_conflicts(feeds.reports, feeds.ledger)
