"""Scratch directories on shared storage, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payloom.session import is_local
from payloom.sources import files
from payloom.sources.parquet import write_and_read_back

_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)


@cache
def _get_app_temp_folder(parent: str) -> str:
    """Return this application's temp folder under ``parent``, creating it on first use."""
    return files.create_temp_folder(SparkSession.active(), parent)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_app_temp_folder(Path(tempfile.gettempdir()).as_uri())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, for a job that is given no output folder."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and continue from a copy below ``spark.checkpoint.dir``.

    Unlike an RDD checkpoint, the copy has a known size and its columns can be pruned. It is
    removed when the application ends.
    """
    parent = _get_app_temp_folder(_get_scratch_root(rows.sparkSession))
    folder = files.ManagedFolder(rows.sparkSession, parent, "copy")
    materialized_df = write_and_read_back(rows, folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove_all_but(())


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
