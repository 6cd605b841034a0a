"""Expressions for zero-padded account numbers in ``institution-branch-account`` format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.text import matches, strip_zeros


def _account_part(account: Column | str, index: int) -> Column:
    return strip_zeros(F.get(F.split(account, "-"), index))


def extract_branch(account: Column | str) -> Column:
    """Extract the branch without leading zeros, or null if there is no second segment."""
    return _account_part(account, 1)


def extract_account_number(account: Column | str) -> Column:
    """Extract the account number without leading zeros, or null if there is no third segment."""
    return _account_part(account, 2)


def is_well_formed(account: Column | str) -> Column:
    """Check whether the account is exactly three hyphen-separated groups of digits."""
    return matches(account, "[0-9]+-[0-9]+-[0-9]+")


def is_proper(account: Column | str) -> Column:
    """Check whether the account is well formed and its number is not an all-zero placeholder."""
    return matches(account, "[0-9]+-[0-9]+-0*[1-9][0-9]*")


def normalize_account(
    branch_col: str = "holding_branch_key", account_col: str = "account_number"
) -> tuple[Column, Column]:
    """Return ``branch`` and ``account`` columns without zero padding, to match across feeds."""
    return strip_zeros(branch_col).alias("branch"), strip_zeros(account_col).alias(
        "account"
    )
