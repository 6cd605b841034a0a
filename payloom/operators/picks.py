"""Top-N row selection per key.

Spark applies a rank limit of up to 1,000 inside each task before the shuffle (``WindowGroupLimit``
in the plan). Each task shuffles only a few rows per key, so no task receives all of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, count: int
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, numbered from 1 in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order, with all its columns."""
    return top_per_key(df, keys, *order_by, count=1).drop("place")
