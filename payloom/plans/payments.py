"""Deduplicate reports into payments, the input to the monitoring, network and model jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.accounts import is_proper
from payloom.functions.money import is_positive_in_cents, round_to_cents
from payloom.operators.picks import first_per_key
from payloom.operators.skew import HotKeys, find_hot_keys
from payloom.sources.feeds import Feeds

ACCEPTED_AT_COLUMN = "acceptance_date_time"


def latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by ``src_txn_id``, keeping the one with the highest ``report_id``.

    Apply filters after deduplication, so that a correction can remove a payment from a result.
    """
    reports_with_id = reports.filter("src_txn_id IS NOT NULL")
    return first_per_key(reports_with_id, ["src_txn_id"], F.desc("report_id"))


@dataclass(frozen=True)
class Payments:
    """The latest report per payment (``rows``) and a proxy that is cheap to sample (``source``)."""

    rows: DataFrame
    source: DataFrame

    @classmethod
    def from_reports(cls, reports: DataFrame) -> "Payments":
        """Deduplicate the report feed, which costs each job one shuffle of the columns it uses."""
        return cls(latest_reports(reports), reports)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Payments":
        """Wrap a stored table of latest reports, avoiding the deduplication shuffle."""
        return cls(df, df)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Payments":
        """Read the report feed from ``data_dir`` and deduplicate it."""
        return cls.from_reports(Feeds(spark, data_dir).reports)

    def hot(self, *keys: Column | str) -> HotKeys:
        """Find the hot (skewed) values of the given key."""
        return find_hot_keys(self.source, *keys)

    def valued(self, *required: str, optional: Sequence[str] = ()) -> DataFrame:
        """Select the id, the ``amount`` rounded to cents and the given columns of valid payments.

        A payment is valid if it has a positive amount and no nulls in the ``required`` columns.
        """
        valid_df = self.rows.filter(is_positive_in_cents("amount")).dropna(
            subset=list(required)
        )
        return valid_df.select(
            "src_txn_id", round_to_cents("amount").alias("amount"), *required, *optional
        )

    def between_members(
        self, *required: str, optional: Sequence[str] = ()
    ) -> DataFrame:
        """Return valid payments between two distinct, non-null member ids."""
        valid_df = self.valued("debtor_id", "creditor_id", *required, optional=optional)
        return valid_df.filter("debtor_id <> creditor_id")

    def between_accounts(self, optional: Sequence[str] = ()) -> DataFrame:
        """Return valid, timestamped payments between two distinct, valid accounts."""
        valid_df = self.valued(
            "debtor_account", "creditor_account", ACCEPTED_AT_COLUMN, optional=optional
        )
        has_valid_accounts = is_proper("debtor_account") & is_proper("creditor_account")
        return valid_df.filter("debtor_account <> creditor_account").filter(
            has_valid_accounts
        )
