"""Status history and field corrections derived from each payment's successive reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.config import OPEN_STATUSES
from payloom.functions.columns import null_as_false
from payloom.operators.skew import HotKeys, find_hot_keys
from payloom.operators.windows import with_sequence
from payloom.sources.feeds import Feeds

CORRECTABLE_FIELDS = ("amount", "creditor_account", "acceptance_date_time")

_PAYMENT_KEY = ("src_txn_id",)


def _sequence_by_arrival(
    reports: DataFrame, fields: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate reports, number them per payment by arrival, and add lag and lead values."""
    order_cols = ("received_at", "report_id")
    deduplicated = (
        reports.filter("src_txn_id IS NOT NULL")
        .select(*_PAYMENT_KEY, *order_cols, *fields)
        .distinct()
    )
    return with_sequence(
        deduplicated,
        _PAYMENT_KEY,
        order_cols,
        shown=("report_id", *fields),
        hot=hot_keys,
    )


def build_status_history(reports: DataFrame) -> DataFrame:
    """Collapse a payment's consecutive same-status reports into versioned rows, in arrival order.

    Each version is valid until the next one starts; the latest has a null ``valid_to``.
    """
    hot_keys = find_hot_keys(reports, *_PAYMENT_KEY)
    status_changes = (
        _sequence_by_arrival(reports, ["payment_status"], hot_keys)
        .filter(
            "position = 1 OR payment_status IS DISTINCT FROM previous.payment_status"
        )
        .selectExpr(
            *_PAYMENT_KEY,
            "payment_status",
            "received_at",
            "position AS nth",
            "length AS last",
        )
    )
    return with_sequence(
        status_changes, _PAYMENT_KEY, ["nth"], ["received_at", "nth"], hot_keys
    ).selectExpr(
        "src_txn_id",
        "int(position) AS version",
        "payment_status",
        "received_at AS valid_from",
        "following.received_at AS valid_to",
        "coalesce(following.nth, last + 1) - nth AS reports",
    )


def find_corrections(reports: DataFrame) -> DataFrame:
    """Return reports that change a correctable field, with the field names listed in ``changed``.

    ``after_final`` indicates whether the payment's previous report already had a final status.
    """
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col(f"previous.{name}")), name)
        for name in CORRECTABLE_FIELDS
    )
    fields = ("payment_status", *CORRECTABLE_FIELDS)
    return (
        _sequence_by_arrival(reports, fields, find_hot_keys(reports, *_PAYMENT_KEY))
        .filter("position > 1")
        .select(
            "src_txn_id",
            "report_id",
            F.col("previous.report_id").alias("previous_report_id"),
            F.concat_ws(",", *changed_fields).alias("changed"),
            null_as_false(~F.col("previous.payment_status").isin(*OPEN_STATUSES)).alias(
                "after_final"
            ),
            *(
                F.col(f"previous.{name}").alias(f"previous_{name}")
                for name in CORRECTABLE_FIELDS
            ),
            *CORRECTABLE_FIELDS,
        )
        .filter("changed <> ''")
    )


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's status history with validity intervals."""
    return build_status_history(Feeds(spark, data_dir).reports)


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of amount, payee account and time changes to help detect diversions."""
    return find_corrections(Feeds(spark, data_dir).reports)
