"""Convert feed doubles and ledger strings to exact decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.columns import as_column
from payloom.functions.text import matches

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(18,6)"

# The smallest amount that overflows MONEY_TYPE.
AMOUNT_UPPER_BOUND = 1e16

_LEDGER_NUMBER_PATTERN = r"-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]+)?"


def is_finite(amount: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def round_to_cents(amount: Column | str) -> Column:
    """Round half up to cents; null if the amount is non-finite or overflows."""
    return as_column(amount).try_cast(MONEY_TYPE)


def is_positive_in_cents(amount: Column | str) -> Column:
    """Check whether ``round_to_cents`` would give at least one cent, without the costly cast."""
    return (as_column(amount) >= 0.005) & (as_column(amount) < AMOUNT_UPPER_BOUND)


def parse_number(text: Column | str, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a ledger number such as ``40``, ``-12.5`` or ``1,250.00``; null if invalid.

    Commas are valid only as thousands separators, so ``12,50`` is rejected, not parsed as 1250.
    """
    trimmed = F.trim(text)
    without_commas = F.replace(trimmed, F.lit(","))
    return F.when(
        matches(trimmed, _LEDGER_NUMBER_PATTERN), without_commas.try_cast(decimal_type)
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts over rows that satisfy ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)
