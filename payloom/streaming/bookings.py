"""A projection of the ledger, range-partitioned by match key, for small-batch lookups."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.keys import match_key
from payloom.operators.joins import prefilter_by_batch_keys
from payloom.sources.feeds import Feeds
from payloom.sources.scratch import materialize
from payloom.sources.sizes import estimate_input_bytes
from payloom.sources.tables import StoredTable, empty_dataframe

INDEX_KEY = "source_transaction_id"

# Maximum bytes of the stored ledger per index file.
LEDGER_BYTES_PER_FILE = 256 << 20

# Target ledger bytes per task (and output file) when cores would otherwise be idle.
_LEDGER_BYTES_PER_TASK = 1 << 20

_LISTED_PER_TASK = 10_000


class BookingIndex:
    """Stores the ledger's ``fields`` in range-partitioned files with min/max key statistics.

    The index tracks the ledger's file listing: new files are added incrementally, and any other
    change triggers a full rebuild. A lookup skips files whose range contains none of its keys. This
    is effective when IDs increase over time, or the batch has fewer keys than the index has files.
    """

    def __init__(self, feeds: Feeds, path: str, fields: Sequence[str]):
        self.feeds = feeds
        self.fields = [INDEX_KEY, *fields]
        self.table = StoredTable(feeds.spark, f"{path}/rows")
        self.ranges = StoredTable(feeds.spark, f"{path}/ranges")

    def bookings_for(self, reports: DataFrame) -> DataFrame:
        """Return a superset of the bookings that match ``reports``."""
        ledger_df = self.feeds.read("ledger_txns")
        if not ledger_df.inputFiles():
            return ledger_df
        self._follow(ledger_df)
        keys_df = reports.select(match_key().alias(INDEX_KEY)).dropna()
        schema = ledger_df.select(*self.fields).schema
        spark = self.feeds.spark
        if not (paths := self.files_for(keys_df)):
            return empty_dataframe(spark, schema)
        return materialize(
            prefilter_by_batch_keys(
                spark.read.schema(schema).parquet(*paths), keys_df, INDEX_KEY
            )
        )

    def files_for(self, keys_df: DataFrame) -> list[str]:
        """Return the index files whose min/max range contains any of the given keys."""
        file_ranges = [tuple(row) for row in self.ranges.read().collect()]

        def find_candidate_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sorted_keys = sorted(batch[INDEX_KEY].to_pylist())
                candidate_files = [
                    file
                    for file, min_key, max_key in file_ranges
                    if bisect_left(sorted_keys, min_key)
                    < bisect_right(sorted_keys, max_key)
                ]
                yield pa.record_batch({"file": pa.array(candidate_files, pa.string())})

        file_rows = (
            keys_df.mapInArrow(find_candidate_files, "file string").distinct().collect()
        )
        return sorted(unquote(file) for (file,) in file_rows)

    def _follow(self, ledger_df: DataFrame) -> None:
        """Refresh the index. New rows become visible only once their key ranges are committed."""
        paths = list(map(unquote, ledger_df.inputFiles()))
        listing_df = self.feeds.spark.read.load(paths, "binaryFile").selectExpr(
            "_metadata.file_path", "concat(length, '@', unix_millis(modificationTime))"
        )
        source_files = dict(
            listing_df.coalesce(len(paths) // _LISTED_PER_TASK + 1).collect()
        )
        indexed_files = self.ranges.progress.get("sources", {})
        if source_files == indexed_files:
            return
        input_bytes = estimate_input_bytes(ledger_df)
        is_folder = not self.feeds.table("ledger_txns")
        if (
            is_incremental := is_folder
            and bool(indexed_files)
            and indexed_files.items() <= source_files.items()
        ):
            new_files = sorted(source_files.keys() - indexed_files.keys())
            ledger_df = ledger_df.filter(F.col("_metadata.file_path").isin(new_files))
            input_bytes = input_bytes * len(new_files) // len(source_files)

        index_df = ledger_df.select(*self.fields).dropna(subset=[INDEX_KEY])
        # Including the row hash lets a hot key span multiple files.
        partition_cols = INDEX_KEY, F.hash(*self.fields)
        num_cores = self.feeds.spark.sparkContext.defaultParallelism
        num_partitions = max(
            input_bytes // LEDGER_BYTES_PER_FILE + 1,
            min(input_bytes // _LEDGER_BYTES_PER_TASK, num_cores),
        )
        partitioned_df = index_df.repartitionByRange(num_partitions, *partition_cols)
        (new_folders,) = self.table.replace_folders(
            [] if is_incremental else self.table.folders, partitioned_df
        )
        ranges_df = (
            self.table.read_folders(new_folders)
            .groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.min(INDEX_KEY).alias("low"), F.max(INDEX_KEY).alias("high"))
        )
        self.ranges.fold()
        (self.ranges.append if is_incremental else self.ranges.replace)(
            ranges_df, sources=source_files
        )
