"""Parquet tables with atomic commits, which stay consistent if the writing job is interrupted.

Each commit writes new files and then publishes a versioned manifest listing the table's folders
and the job's progress. Readers use the latest manifest, so they see either the old or the new
snapshot, never a mix. Files are never overwritten, and files from earlier runs are never
deleted. A table supports one writer at a time; a concurrent writer fails when it publishes.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.errors import TableReservedError
from payloom.functions.columns import all_of
from payloom.operators.picks import first_per_key
from payloom.sources import files
from payloom.sources.parquet import rebalance_by_date, write_parquet

PartitionDates = Collection[date | None] | None

# Compaction fan-in: this many folders of one level are merged into one folder of the next level.
FOLD_WIDTH = 32

# Up to this many dates, writing one file per task and date is cheaper than shuffling full rows.
FEW_DATES = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the date column ``partition_by``.

    In methods that take ``dates``, None selects the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._state = {"version": 0, "folders": {}, "progress": {}}
        self._own: dict[str, files.ManagedFolder] = {}
        if versions := files.list_names(spark, f"{path}/versions"):
            self._state = files.read_json(spark, f"{path}/versions/{versions[-1]}")
            self.partition_by = self._state["partition_by"]

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._state["version"]

    @property
    def progress(self) -> dict:
        """The progress metadata that the writer recorded with its commits."""
        return self._state["progress"]

    @property
    def folders(self) -> list[str]:
        """The folders under ``<path>/data`` in the current snapshot, oldest first."""
        return list(self._state["folders"])

    def read(self, dates: PartitionDates = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_folders(self._folders_of(dates))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given subset of the table's ``folders``."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not folders:
            return empty_dataframe(self.spark, self._schema)
        return self._scan(folders).selectExpr(*self._schema.names)

    def split_at_last_append(self) -> tuple[DataFrame, DataFrame]:
        """Split an unpartitioned table into earlier rows and rows from the latest ``append``."""
        return self.read_folders(self.folders[:-1]), self.read_folders(
            self.folders[-1:]
        )

    def folders_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the folders to rewrite in order to update the rows selected by ``filter_fn``."""
        if not self.folders:
            return []
        folder_col = F.regexp_extract("_metadata.file_path", "^.*/(change=.*)/", 1)
        matched_df = filter_fn(
            self._scan(self.folders).withColumn("_folder", folder_col)
        )
        return [name for (name,) in matched_df.select("_folder").distinct().collect()]

    def append(self, *parts: DataFrame, **progress) -> None:
        """Append rows, writing each DataFrame in ``parts`` to separate folders."""
        self.replace_folders((), *parts, **progress)

    def replace(
        self, rows: DataFrame, dates: PartitionDates = None, **progress
    ) -> None:
        """Replace the given date partitions. A partition with no new rows ends up empty."""
        if dates is None or len(dates) > FEW_DATES:
            rows = rebalance_by_date(rows, self.partition_by)
        self._commit([rows], self._folders_of(dates), progress)

    def replace_folders(
        self,
        folders: Collection[str],
        *parts: DataFrame,
        of_one_date: Sequence[DataFrame] = (),
        **progress,
    ) -> list[list[str]]:
        """Replace ``folders`` with the given DataFrames and return the new folders for each one.

        DataFrames in ``of_one_date`` come last. Each holds a single date, so it needs no shuffle.
        """
        parts = [
            *(rebalance_by_date(df, self.partition_by) for df in parts),
            *of_one_date,
        ]
        return self._commit(parts, folders, progress)

    def reserve(self, **task) -> None:
        """Lock the table for a task. Commits fail unless they clear ``progress["reserved"]``."""
        self._refuse_if_reserved({})
        self._publish({"progress": self.progress | {"reserved": task}})

    def wrote(self, folder: str) -> bool:
        """Return whether this instance wrote the given table folder."""
        return folder.partition("/")[0] in self._own

    def remove_own_leftovers(self) -> None:
        """Delete data files written by this instance that have since been replaced."""
        active_folders = [folder.partition("/") for folder in self.folders]
        for name, commit_folder in self._own.items():
            if name not in self._state["folders"]:
                commit_folder.remove_all_but(
                    [
                        partition
                        for parent, _, partition in active_folders
                        if parent == name
                    ]
                )

    def fold(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact an unpartitioned table's newest folders once ``FOLD_WIDTH`` share a level.

        Calling this before every append keeps both the folder count and write amplification
        logarithmic in the number of appends.
        """
        while not self.partition_by:
            candidates = self.folders[-FOLD_WIDTH:]
            levels = {self._state["folders"][name] for name in candidates}
            if len(candidates) < FOLD_WIDTH or len(levels) > 1:
                break
            self._commit(
                [reduce_fn(self.read_folders(candidates))],
                candidates,
                {},
                folds=levels.pop() + 1,
            )

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(self._schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders))

    def _folders_of(self, dates: PartitionDates) -> list[str]:
        if dates is None:
            return self.folders
        partitions = {f"{self.partition_by}={day or _NULL_PARTITION}" for day in dates}
        return [
            folder for folder in self.folders if folder.rpartition("/")[2] in partitions
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        commit_folder = files.ManagedFolder(
            self.spark, f"{self.path}/data", f"change=v{self.version + 1}"
        )
        write_parquet(rows, commit_folder.path, self.partition_by)
        self._own[commit_folder.name] = commit_folder
        if not self.partition_by:
            return [commit_folder.name]
        return [
            f"{commit_folder.name}/{name}"
            for name in files.list_names(self.spark, commit_folder.path)
        ]

    def _commit(
        self,
        parts: Sequence[DataFrame],
        replaced_folders: Collection[str],
        progress: dict,
        folds: int = 0,
    ) -> list[list[str]]:
        """Write and publish the next version. ``folds`` is the new folders' compaction level."""
        self._refuse_if_reserved(progress)
        new_folders = [self._write(df) for df in parts]
        folders = self._state["folders"] | dict.fromkeys(chain(*new_folders), folds)
        for name in replaced_folders:
            del folders[name]
        self._publish(
            {
                "partition_by": self.partition_by,
                "schema": parts[0].schema.jsonValue(),
                "folders": folders,
                "progress": self.progress | progress,
            }
        )
        return new_folders

    def _refuse_if_reserved(self, progress: dict) -> None:
        if task := (self.progress | progress).get("reserved"):
            raise TableReservedError(
                f"{self.path} waits for this to be finished: {task}"
            )

    def _publish(self, updates: dict) -> None:
        manifest = self._state | updates | {"version": self.version + 1}
        files.publish_json(
            self.spark,
            f"{self.path}/versions/{manifest['version']:012d}.json",
            manifest,
        )
        self._state = manifest
        _log.info("published version %d of %s", self.version, self.path)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended to a log, and reads keep the latest row per key. Null is a valid key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._log = StoredTable(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._log.version

    @property
    def progress(self) -> dict:
        """The progress metadata that the writer recorded with its commits."""
        return self._log.progress

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        folders = self._log.folders
        # The oldest folder is the largest and already has unique keys, so only deltas are sorted.
        df = self._log.read_folders(folders[:1])
        if folders[1:]:
            deltas_df = self._log.read_folders(folders[1:])
            join_condition = all_of(
                F.expr(f"old.{key} <=> new.{key}") for key in self.keys
            )
            unchanged_df = df.alias("old").join(
                deltas_df.alias("new"), join_condition, "anti"
            )
            df = unchanged_df.unionByName(
                self._newest(deltas_df) if folders[2:] else deltas_df
            )
        return df.filter("NOT _removed").drop("_version", "_removed")

    def upsert(
        self, rows: DataFrame, remove: DataFrame | None = None, **progress
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``remove``. Keys must be unique across both."""
        self._log.fold(self._newest)
        changes_df = rows.withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._log.append(
            changes_df.withColumn("_version", F.lit(self.version + 1)), **progress
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self.keys, F.desc("_version"))
