"""Small helpers for building projections and conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(*columns: Column) -> Column:
    """Select named columns so that each is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that references it. A
    single-row generator prevents this, which avoids repeating expensive parsing and regex matching.
    """
    return F.inline(F.array(F.struct(*columns)))
