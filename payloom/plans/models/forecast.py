"""Daily volume forecasts per sending bank, as a baseline for checking feed deliveries."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import DAY, posting_date
from payloom.plans.payments import Payments
from payloom.sources.scratch import materialize

DEFAULT_FIRST_DAY = date(2024, 3, 1)
DEFAULT_LAST_DAY = date(2024, 6, 16)

_AGENT_COLUMN = "instructing_agent_fi"


def forecast_volumes(
    payments: Payments,
    first: date,
    last: date,
    horizon: int = 14,
    half_life_days: float = 21,
) -> DataFrame:
    """Return forecast and actual payment counts per agent for the ``horizon`` days after ``last``.

    Training uses only posting dates ``first`` through ``last``, exponentially weighted by recency.
    The forecast is the agent's share of total volume times the average volume for the weekday.
    Weekly seasonality is pooled because most agents have too little data to estimate their own.
    """
    day = F.col("posting_date")
    daily_counts = materialize(
        payments.rows.withColumn("posting_date", posting_date())
        .filter(F.isnotnull(_AGENT_COLUMN) & day.between(first, last + horizon * DAY))
        .groupBy(_AGENT_COLUMN, "posting_date")
        .agg(F.count("*").alias("actual"))
    )
    decay = 0.5 ** (1 / half_life_days)
    history = daily_counts.filter(day <= last)
    weighted_volume = F.sum(
        F.col("actual") * F.pow(decay, F.datediff(F.lit(last), day))
    ).alias("weighted")

    # Collects at most seven rows: total volume per weekday, normalized below by its total weight.
    volumes = dict(history.groupBy(F.weekday(day)).agg(weighted_volume).collect())
    weights = Counter()
    for age in range((last - first).days + 1):
        weights[(last - age * DAY).weekday()] += decay**age
    weekday_factors = [
        (
            volumes[weekday] / weights[weekday] / sum(volumes.values())
            if weekday in volumes
            else 0.0
        )
        for weekday in range(7)
    ]

    forecast_dates = F.explode(
        F.sequence(F.lit(last + DAY), F.lit(last + horizon * DAY))
    )
    return (
        history.groupBy(_AGENT_COLUMN)
        .agg(weighted_volume)
        .withColumn("posting_date", forecast_dates)
        .join(daily_counts.filter(day > last), [_AGENT_COLUMN, "posting_date"], "left")
        .select(
            _AGENT_COLUMN,
            "posting_date",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            (F.col("weighted") * F.lit(weekday_factors)[F.weekday(day)]).alias(
                "forecast"
            ),
        )
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = DEFAULT_FIRST_DAY,
    last: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return two weeks of forecast and actual daily payment counts for each sending bank."""
    return forecast_volumes(Payments.from_folder(spark, data_dir), first, last)
