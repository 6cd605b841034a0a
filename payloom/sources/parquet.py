"""Write Parquet datasets. Writing to an existing path fails instead of overwriting it."""

from pyspark.sql import DataFrame

from payloom.session import WRITE_SETTINGS, default_settings
from payloom.sources.sizes import is_small


def rebalance_by_date(rows: DataFrame, column: str | None) -> DataFrame:
    """Repartition by date to avoid small files, while splitting skewed dates across tasks."""
    if column is None:
        return rows
    if is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column
        )
    return rows.hint("rebalance", column)


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet dataset, optionally partitioned by a date column."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by)


def write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet dataset and return a DataFrame that reads from it."""
    write_parquet(rebalance_by_date(rows, partition_by), path, partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.selectExpr(*rows.columns) if partition_by else written_df
