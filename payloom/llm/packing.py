"""Pack tokenised documents into fixed-capacity sequences, splitting only oversized documents."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import iter_text_blocks
from payloom.llm.bins import best_fit_decreasing, improve_packing
from payloom.llm.columns import AliasedTable, null_as_empty
from payloom.llm.steps import checkpoint_with_totals
from payloom.llm.tokens import ID_TYPE, Encoder
from payloom.operators.skew import find_hot_keys, is_hot
from payloom.session import default_settings
from payloom.sources.sizes import estimate_input_bytes

CAPACITY = 2048

_BLOCK_BYTES = 4 << 20

# Keep Arrow batches small: sending one to Python holds several copies, all off the executor heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}

# Larger tasks get a higher hit rate from the encoder's word cache.
_TASK_BYTES = 128 << 20
_MAX_TASKS = (1 << 31) - 1


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, a ``start`` offset in the document, a
    ``length``, and token ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is
    read on the driver and sent to the tasks.

    A null or empty text yields only the EOS token, and long texts are never truncated. Document ids
    may be null or duplicated, and each duplicate row yields its own chunks. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos = np.array([eos_token_id], ID_TYPE).tobytes()
    bytes_per_chunk = capacity * ID_TYPE.itemsize

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoded_docs = (ids + eos for ids in encoder(block["text"]))
            row_indices, chunk_indices, chunks = zip(
                *(
                    (
                        row_index,
                        start // bytes_per_chunk,
                        ids[start : start + bytes_per_chunk],
                    )
                    for row_index, ids in enumerate(encoded_docs)
                    for start in range(0, len(ids), bytes_per_chunk)
                )
            )
            doc_ids = block["doc_id"].take(list(row_indices))
            chunk_indices = pa.array(chunk_indices, pa.int32())
            yield pa.record_batch(
                {"doc_id": doc_ids, "piece": chunk_indices, "ids": pa.array(chunks)}
            )

    texts = docs.select("doc_id", null_as_empty("text").alias("text"))
    num_partitions = max(
        estimate_input_bytes(texts) // _TASK_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, ids binary"
    return (
        texts.coalesce(min(num_partitions, _MAX_TASKS))
        .mapInArrow(tokenize_and_chunk, schema)
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def _pack_group(group: pa.Table, capacity: int, num_groups: int) -> pa.Table:
    group = group.sort_by("digest")
    lengths = group["length"].to_numpy()
    bins = improve_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = bins.argsort(kind="stable")
    bins, lengths = bins[order], lengths[order]
    starts = lengths.cumsum() - lengths
    return pa.table(
        {
            "row": group["row"].take(order),
            "sequence_id": bins * num_groups + group["group"][0].as_py(),
            "offset": starts - starts[bins.searchsorted(bins)],
        }
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, group_size: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    Chunks (``doc_id``, ``piece``, ``length``) are hash-partitioned into groups of about
    ``group_size`` with the same length distribution. Each group is packed with best-fit decreasing
    and refined by swaps, so partitioning wastes about half a sequence per group. Chunks within a
    sequence are contiguous from offset 0.

    Ties in length are broken by chunk hash, and each duplicate row gets its own position. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``. Other columns pass through
    unless an output column has the same name, and empty input returns no rows.
    """
    aliased = AliasedTable(chunks)
    length = aliased["length"].cast("long")
    digest = F.xxhash64(aliased["doc_id"], aliased["piece"], length)
    with default_settings(chunks.sparkSession, _SMALL_BATCH_CONF):
        checkpointed, totals = checkpoint_with_totals(
            aliased.rows.withColumn("row", F.monotonically_increasing_id()),
            fitting=F.count_if(length.between(1, capacity)),
        )
    if totals["fitting"] < totals["rows"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    num_groups = totals["rows"] // group_size + 1
    items = checkpointed.select("row", length.alias("length"), digest.alias("digest"))
    salt = F.when(is_hot(find_hot_keys(items, "digest"), "digest"), F.col("row"))
    assignments = (
        items.withColumn("group", F.pmod(F.xxhash64("digest", salt), F.lit(num_groups)))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, num_groups),
            "row long, sequence_id long, offset long",
        )
    )
    packed = checkpointed.join(assignments.hint("shuffle_hash"), "row")
    return aliased.restored(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
