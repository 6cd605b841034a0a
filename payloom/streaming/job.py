"""Shared infrastructure for streaming jobs: checkpoints, triggers and exactly-once writes."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payloom.errors import LayoutError, LostCheckpointError
from payloom.session import WRITE_SETTINGS, default_settings, is_local
from payloom.sources import files
from payloom.sources.feeds import FeedStream
from payloom.sources.scratch import new_scratch_path
from payloom.sources.tables import KeyedTable, StoredTable, empty_dataframe

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_batch_pending(table: StoredTable | KeyedTable, batch_id: int) -> bool:
    """Return whether the micro-batch has not yet been committed to the table."""
    return not table.version or table.progress["batch_id"] < batch_id


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless an earlier attempt already committed it."""
    if is_batch_pending(table, batch_id):
        table.fold()
        table.append(df, batch_id=batch_id)


class StreamJob(ABC):
    """Base class for a streaming query that keeps its checkpoint and tables in one folder.

    Spark replays the last micro-batch after a failure. Every table commits the batch ID atomically
    with its rows, so a replayed batch is detected and skipped. The schemas of all available input
    files are validated before a batch is written.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)
        self.table = self.open_table()
        self._refusal: LayoutError | None = None

    @abstractmethod
    def open_table(self) -> StoredTable | KeyedTable:
        """Open the table that ``store`` writes last. A batch is complete once committed to it."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream, recording ``batch_id`` as progress."""

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.table.read()

    def start(
        self, *streams: FeedStream, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or availableNow if None."""
        checkpoint_dir, self._refusal = f"{self.folder}/checkpoint", None
        if not is_batch_pending(self.table, 0) and not files.list_names(
            self.spark, checkpoint_dir
        ):
            raise LostCheckpointError(
                f"{checkpoint_dir} is gone; restore it or start in a new folder"
            )
        trigger = {"availableNow": True}
        if every is not None:
            trigger = {"processingTime": f"{every.total_seconds()} seconds"}
        writer = (
            self.transform(*(stream.rows for stream in streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self._store_once(
                    batch_df, batch_id, *streams
                )
            )
        )
        settings = STATE_SETTINGS | WRITE_SETTINGS
        if is_local(self.spark):
            # State partitions are never coalesced, and the default 200 is too many for local mode.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        # The query snapshots the session config when it starts.
        with default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, *streams: FeedStream) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        try:
            self.start(*streams).awaitTermination()
        except StreamingQueryException as exc:
            if self._refusal:
                raise self._refusal from exc
            raise
        if not self.table.version:
            schema = self.transform(*(stream.rows for stream in streams)).schema
            self.store(empty_dataframe(self.spark, schema), -1)
        return self.result()

    def _store_once(
        self, batch_df: DataFrame, batch_id: int, *streams: FeedStream
    ) -> None:
        try:
            for stream in streams:
                stream.check()
        except LayoutError as exc:
            # Spark propagates only the error message, so save the exception to re-raise later.
            self._refusal = exc
            raise
        if is_batch_pending(self.table, batch_id):
            self.store(batch_df, batch_id)
        else:
            # Stateful operators update their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
