"""Executor-side array helpers for text batching, tokenization, hashing and compression."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Per-row overhead counted toward the block size, in addition to the text.
_ROW_BYTES = 128


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    bits = (bits ^ (bits >> 30)) * _FIRST
    bits = (bits ^ (bits >> 27)) * _SECOND
    return bits ^ (bits >> 31)


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Map each seed to a uniform value in the open interval (0, 1)."""
    return ((mix64(seeds) >> 12).view(np.int64) + 0.5) / (1 << 52)


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the sizes of consecutive runs."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in sorted key order, and each element's group ID."""
    index_bits = len(keys).bit_length()
    if keys.dtype == np.int64 and np.abs(keys).max(initial=0) >> (62 - index_bits) == 0:
        # Sorting keys with their index in the low bits is several times faster than argsort.
        sorted_keys = np.sort(keys << index_bits | np.arange(len(keys)))
        order = sorted_keys & ((1 << index_bits) - 1)
        sorted_keys = sorted_keys >> index_bits
    else:
        order = keys.argsort()
        sorted_keys = keys[order]
    is_group_start = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_group_start[1:])
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = is_group_start.cumsum(dtype=np.int32) - 1
    return order[is_group_start], group_ids


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_bytes`` bytes, without splitting any text."""
    pending, remaining = [], block_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start = consumed = 0
        while start < len(batch):
            stop = min(np.searchsorted(ends, consumed + remaining) + 1, len(batch))
            pending.append(batch[start:stop])
            remaining -= ends[stop - 1] - consumed
            start, consumed = stop, ends[stop - 1]
            if remaining <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining = block_bytes
                yield block
    if pending:
        yield pa.concat_batches(pending)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, flattened word IDs and word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The texts must not be null."""
    splits = pc.ascii_split_whitespace(texts)
    tokens = splits.flatten()
    sizes = np.diff(splits.offsets.to_numpy()).astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if not is_word.all():
        tokens = tokens.filter(is_word)
        sizes = np.bincount(run_indices(sizes)[is_word], minlength=len(sizes))
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), sizes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def pack_integers(values: np.ndarray) -> bytes:
    """Serialize non-negative integers to compressed bytes."""
    downcast = np.ascontiguousarray(
        values, np.min_scalar_type(values.max(initial=0))
    ).ravel()
    raw = downcast.view(np.uint8)
    # Small integers compress best when byte-shuffled; hashes compress best as whole repeated values.
    if downcast.itemsize < 8:
        raw = raw.reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(raw.tobytes(), 1)


def unpack_integers(value: pa.Scalar) -> np.ndarray:
    """Deserialize a binary value from ``pack_integers`` into a flat array of unsigned integers."""
    data = value.as_py()
    width = data[0]
    raw = np.frombuffer(zstandard.decompress(data[1:]), np.uint8)
    if width < 8:
        raw = raw.reshape(width, -1).T.ravel()
    return raw.view(f"<u{width}")
