"""Identifiers and codes derived from the fields of a payment report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.config import (
    HOME_AGENT,
    LONG_CREDIT,
    LONG_DEBIT,
    SHORT_CREDIT,
    SHORT_DEBIT,
)


def _is_credit_from_other_bank(credit_code: str) -> Column:
    return (F.col("cr_dr_ind") == credit_code) & (
        F.col("instructing_agent_fi") != HOME_AGENT
    )


def match_key() -> Column:
    """Return the join key that matches a report to the ledger, or null if there is none.

    The key is the transaction ID. If that is null, only credits from other banks fall back to the
    account servicer reference. Deriving the key first makes the match an equi-join.
    """
    reference = F.when(
        _is_credit_from_other_bank(SHORT_CREDIT), F.col("account_servicer_reference")
    )
    return F.coalesce("transaction_id", reference).alias("match_key")


def record_id() -> Column:
    """Return a report's record ID, using the servicer reference for credits from other banks."""
    is_external = _is_credit_from_other_bank(LONG_CREDIT)
    return F.when(is_external, F.col("account_servicer_reference")).otherwise(
        F.col("src_txn_id")
    )


def direction_code() -> Column:
    """Map the long credit/debit codes to ``C`` or ``D``, and all other values to null."""
    indicator = F.col("cr_dr_ind")
    return F.when(indicator == LONG_CREDIT, SHORT_CREDIT).when(
        indicator == LONG_DEBIT, SHORT_DEBIT
    )


def is_credit() -> Column:
    """Check whether the report is a credit (incoming), accepting the short or long code."""
    return F.col("cr_dr_ind").isin(LONG_CREDIT, SHORT_CREDIT)


def is_debit() -> Column:
    """Check whether the report is a debit (outgoing), accepting the short or long code."""
    return F.col("cr_dr_ind").isin(LONG_DEBIT, SHORT_DEBIT)
