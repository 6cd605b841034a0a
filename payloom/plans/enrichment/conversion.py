"""Currency conversion to CAD. Amounts in the transaction records remain unconverted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import HOME_CURRENCY
from payloom.functions.money import RATE_TYPE, parse_number, round_to_cents
from payloom.operators.skew import find_hot_keys
from payloom.operators.timeline import as_of_join
from payloom.sources.feeds import Feeds


def convert_to_cad(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per report, converted at the latest ledger rate as of its acceptance time.

    Rate and amount are null if no rate had been booked yet. Only foreign-currency reports and
    bookings go through the as-of join.
    """
    is_foreign = F.expr(
        f"coalesce(currency <> '{HOME_CURRENCY}' AND at IS NOT NULL, false)"
    )
    report_amounts = reports.selectExpr(
        "report_id", "currency", "amount", "acceptance_date_time AS at"
    )
    rates = ledger.select(
        F.col("orig_curr_cd").alias("currency"),
        F.col("execution_local_date_time").alias("at"),
        parse_number("txn_to_cad_rate", RATE_TYPE).alias("rate"),
    ).filter(is_foreign)

    foreign_reports = report_amounts.filter(is_foreign)
    hot_keys = find_hot_keys(foreign_reports, "currency") | find_hot_keys(
        rates, "currency"
    )
    joined = as_of_join(
        foreign_reports.distinct(),
        rates.filter("rate > 0"),
        ["currency"],
        "at",
        "rate",
        hot_keys,
    )
    home_rate = F.when(F.col("currency") == HOME_CURRENCY, 1).cast(RATE_TYPE)
    with_rates = joined.unionByName(
        report_amounts.filter(~is_foreign).distinct().withColumn("rate", home_rate)
    )
    cad_amount = round_to_cents(round_to_cents("amount") * F.col("rate"))
    return with_rates.select(
        "report_id", "currency", "rate", cad_amount.alias("cad_amount")
    )


def cad_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's amount in CAD, using the exchange rate as of its acceptance time."""
    feeds = Feeds(spark, data_dir)
    return convert_to_cad(feeds.reports, feeds.ledger)
