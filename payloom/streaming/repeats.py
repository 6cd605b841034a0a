"""Stream deduplication, regardless of how late or how often a row is redelivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def without_repeats(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. Select only the needed columns beforehand.

    On a stream, Spark shuffles all duplicates before dropping any, so a heavily duplicated row
    would overload one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
