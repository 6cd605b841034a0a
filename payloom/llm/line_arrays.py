"""Arrow implementations of the two line deduplication passes that process every word.

Spark interprets a lambda separately for every array element. Here, each distinct word in a block
is lowercased, hashed and ranked only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from payloom.llm.arrays import (
    hash_strings,
    run_indices,
    pack_integers,
    positions_in_runs,
    split_words,
    iter_text_blocks,
    unpack_integers,
)

_BLOCK_BYTES = 2 << 20

# Words are counted in a fixed-size table of hash buckets, which is aggregated by slice.
_SLICES, _SLICE_CELLS = 32, 1 << 17
_CELLS = _SLICES * _SLICE_CELLS

# Must match the seed of Spark's ``xxhash64``, which later steps use to look up lines.
_SPARK_SEED = 42

_SIGNATURE_SCHEMA = (
    "line_no int, line long, size int, low_bits long, high_bits long, prefix array<int>"
)


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    # Python's lowercasing matches Spark's; Arrow ignores the final sigma and dotted capital I rules.
    raw_bytes = bytes(vocabulary.buffers()[2] or b"")
    if any(char.encode() in raw_bytes for char in "Σİ"):
        return hash_strings(
            pa.array(map(str.lower, vocabulary.to_numpy(zero_copy_only=False)))
        )
    return hash_strings(pc.utf8_lower(vocabulary))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CELLS, np.int64)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        np.add.at(
            counts,
            _hash_words(words.vocabulary) & (_CELLS - 1),
            np.bincount(words.codes),
        )
    slices = [
        pack_integers(slice_counts) for slice_counts in counts.reshape(_SLICES, -1)
    ]
    yield pa.record_batch({"slice": np.arange(_SLICES), "counts": slices})


def _to_frequency_levels(parts: pa.Table) -> pa.Table:
    counts = sum(unpack_integers(value).astype(np.int64) for value in parts["counts"])
    log_counts = np.log2(np.maximum(counts, 1))
    levels = (
        np.minimum(2 * log_counts, 20 + log_counts / 3).clip(max=31).astype(np.uint8)
    )
    return pa.table({"slice": parts["slice"][:1], "levels": [pack_integers(levels)]})


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return each hash bucket's log-scaled frequency level, from 0 (one occurrence) to 31."""
    slices = (
        texts.select("text")
        .mapInArrow(_count, "slice long, counts binary")
        .groupBy("slice")
        .applyInArrow(_to_frequency_levels, "slice long, levels binary")
        .toArrow()
    )
    levels = np.zeros((_SLICES, _SLICE_CELLS), np.uint8)
    for slice_id, packed_levels in zip(slices["slice"].to_pylist(), slices["levels"]):
        levels[slice_id] = unpack_integers(packed_levels)
    return levels.ravel()


def compute_signatures_with_arrays(
    texts: DataFrame, prefix_length: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the ``place``, hash, word count, bitmap and ``prefix`` of each line that has words."""
    levels = _frequency_levels(texts)

    def compute_block_signatures(block: pa.RecordBatch) -> pa.RecordBatch:
        line_lists = pc.split_pattern(block["text"], "\n")
        lines = line_lists.flatten()
        lines_per_doc = np.diff(line_lists.offsets.to_numpy())
        words = split_words(lines)
        hashes, inverse = np.unique(_hash_words(words.vocabulary), return_inverse=True)
        tokens = levels[hashes & (_CELLS - 1)].astype(np.int32) << 26 | (
            hashes >> 38
        ).astype("i4")
        frequency_order = tokens.argsort()
        tokens = tokens[frequency_order]
        rank = frequency_order.argsort()[inverse]

        entries = np.sort(run_indices(words.sizes) << 32 | rank[words.codes])
        entries = entries[np.diff(entries, prepend=-1) > 0]
        tokens = tokens[entries & 0xFFFFFFFF]
        nonempty_indices = np.flatnonzero(words.sizes)
        starts = entries.searchsorted(nonempty_indices << 32)
        sizes = np.diff(starts, append=len(entries))
        lengths = np.minimum(prefix_length(sizes), sizes)
        bits = np.int64(1) << (tokens & 63)
        high_bits = np.bitwise_xor.reduceat(bits * (tokens >> 6 & 1), starts)
        line_bytes = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[
            nonempty_indices
        ]
        digests = (xxhash.xxh64_intdigest(line, _SPARK_SEED) for line in line_bytes)
        return pa.record_batch(
            {
                "doc": block["doc"].take(run_indices(lines_per_doc)[nonempty_indices]),
                "line_no": positions_in_runs(lines_per_doc)[nonempty_indices].astype(
                    np.int32
                ),
                "line": np.fromiter(digests, np.uint64).view(np.int64),
                "size": sizes.astype(np.int32),
                "low_bits": np.bitwise_xor.reduceat(bits, starts) ^ high_bits,
                "high_bits": high_bits,
                "prefix": pa.ListArray.from_arrays(
                    np.append(0, lengths.cumsum()),
                    tokens[starts.repeat(lengths) + positions_in_runs(lengths)],
                ),
            }
        )

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_SIGNATURE_SCHEMA}"
    signatures = texts.mapInArrow(
        lambda batches: map(
            compute_block_signatures, iter_text_blocks(batches, _BLOCK_BYTES)
        ),
        schema,
    )
    return signatures.selectExpr(
        "struct(doc, line_no) AS place", "* EXCEPT (doc, line_no)"
    )
