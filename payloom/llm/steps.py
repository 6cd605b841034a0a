"""Checkpoint intermediate results to truncate lineage and bound a job's disk usage."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from payloom.operators.components import connected_components
from payloom.session import default_settings
from payloom.sources.scratch import materialize

_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its result is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be several megabytes, so the writer must not wait 100 rows to check the page size.
    "parquet.page.size.row.check.min": "1",
}

_LINKS_PER_TASK = 1_000_000


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and continue from there."""
    with default_settings(df.sparkSession, _SPARK_CONF):
        return materialize(df)


def checkpoint_with_totals(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df`` and also return its row count (``rows``) and ``totals``, all 0 if empty."""
    observation = Observation()
    metrics = (total.alias(name) for name, total in totals.items())
    checkpointed = checkpoint(
        df.observe(observation, F.count("*").alias("rows"), *metrics)
    )
    return checkpointed, {name: value or 0 for name, value in observation.get.items()}


def find_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, coalescing edges so fewer passes are needed."""
    edges, totals = checkpoint_with_totals(edges)
    return connected_components(edges.coalesce(totals["rows"] // _LINKS_PER_TASK + 1))
