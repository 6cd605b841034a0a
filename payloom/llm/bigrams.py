"""Exact bigram counts for a corpus, partitioned so that each text's bigrams can be looked up.

One row per token would shuffle many times the corpus size. Instead, texts are stored in *blocks* of
word IDs, and each block sends its distinct bigrams as compressed requests to the *shards* that count
them. A shard records each block's request, so it can later respond in the same order without join
keys. Blocks and shards are bounded in size, and their number scales with the corpus.

Words are identified by 64-bit hashes. The end-of-text token is also the first word's context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    hash_strings,
    pack_integers,
    split_words,
    iter_text_blocks,
    unpack_integers,
)
from payloom.llm.steps import checkpoint_with_totals

BLOCK_BYTES = 16 << 20
SHARD_TOKENS = 2_500_000

# Response codes for bigrams seen zero times or once in training. Repeated ones are numbered from 2.
UNSEEN, SEEN_ONCE, FIRST_REPEATED = 0, 1, 2

# Minimum fraction of a block's tokens for a word to be reported as common.
_COMMON_SHARE = 1e-4

_BLOCK_SCHEMA = (
    "trains array<boolean>, sizes array<long>, tokens binary, vocabulary array<long>,"
    " common array<long>, common_counts array<long>"
)
_REQUEST_SCHEMA = "shard long, block long, contexts binary, words binary, counts binary"
_SHARD_SCHEMA = (
    "shard long, word array<long>, count array<long>, followers array<long>, leaders array<long>,"
    " menu array<long>, dishes binary, blocks array<long>, asked array<long>, answers binary,"
    " once long, twice long"
)


def to_single_row_table(**values) -> pa.Table:
    """Build a single-row Arrow table, converting arrays to list columns."""

    def to_column(value) -> pa.Array:
        is_list = isinstance(value, np.ndarray | pa.Array)
        return (
            pa.ListArray.from_arrays([0, len(value)], value)
            if is_list
            else pa.array([value])
        )

    return pa.table({name: to_column(value) for name, value in values.items()})


def list_to_numpy(value: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list scalar to a NumPy array."""
    return value.values.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class ShardGrid:
    """A square grid of shards, with rows partitioned by context and columns by word.

    This limits each word to a few shards. Bigrams of ``hot`` words would skew a row or column, so
    they are salted with their other word to spread them across the whole grid.
    """

    side: int
    hot: tuple[int, ...]

    def bigrams(self, block: dict[str, pa.Scalar]) -> tuple[np.ndarray, ...]:
        """Return distinct bigrams (shard, context, word) in shard order, and each token's bigram."""
        hashes = list_to_numpy(block["vocabulary"])
        words = unpack_integers(block["tokens"])
        contexts = np.roll(words, 1)
        unique_idx, bigram_ids = factorize(
            contexts.astype(np.int64) * len(hashes) + words
        )
        contexts = contexts[unique_idx]
        words = words[unique_idx]
        bucket, salt = (
            (part % self.side).astype(np.int32) for part in (hashes, hashes >> 32)
        )
        row, column = bucket[contexts], bucket[words]
        if (is_hot := np.isin(hashes, self.hot)).any():
            row = (row + is_hot[contexts] * salt[words]) % self.side
            column = (column + is_hot[words] * salt[contexts]) % self.side
        shard_ids = (row * self.side + column).astype(np.min_scalar_type(self.side**2))
        order = shard_ids.argsort(kind="stable")
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order), dtype=np.int32)
        return (
            shard_ids[order],
            contexts[order],
            words[order],
            inverse_order[bigram_ids],
        )


def get_row(table: pa.Table | pa.RecordBatch, index: int = 0) -> dict[str, pa.Scalar]:
    """Return one row as a dict of Arrow scalars keyed by column name."""
    return {name: table[name][index] for name in table.column_names}


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes):
        words = split_words(pc.ascii_lower(block["text"]))
        hashes = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([""]))
        ).view(np.int64)
        tokens = np.insert(words.codes, words.sizes.cumsum(), len(hashes) - 1)
        counts = np.bincount(tokens)
        # Assign word IDs by frequency so that the tokens compress well.
        order = np.argsort(-counts, kind="stable")
        is_common = counts >= _COMMON_SHARE * len(tokens)
        yield from to_single_row_table(
            doc_ids=block["doc_id"],
            trains=block["trains"],
            sizes=words.sizes + 1,
            tokens=pack_integers(order.argsort().astype(np.int32)[tokens]),
            vocabulary=hashes[order],
            common=hashes[is_common],
            common_counts=counts[is_common],
        ).to_batches()


def _build_shard_requests(
    grid: ShardGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (get_row(batch, i) for batch in batches for i in range(len(batch))):
        shard_ids, contexts, words, bigram_ids = grid.bigrams(block)
        hashes = list_to_numpy(block["vocabulary"]).view(np.uint64)
        is_training = np.repeat(
            list_to_numpy(block["trains"]), list_to_numpy(block["sizes"])
        )
        counts = np.bincount(bigram_ids[is_training], minlength=len(shard_ids))
        splits = np.flatnonzero(np.diff(shard_ids)) + 1
        yield pa.record_batch(
            {
                "shard": shard_ids[np.append(0, splits)].astype(np.int64),
                "block": np.full(len(splits) + 1, block["block"].as_py()),
                "contexts": [
                    pack_integers(hashes[chunk]) for chunk in np.split(contexts, splits)
                ],
                "words": [
                    pack_integers(hashes[chunk]) for chunk in np.split(words, splits)
                ],
                "counts": [pack_integers(chunk) for chunk in np.split(counts, splits)],
            }
        )


def _count_shard(requests: pa.Table) -> pa.Table:
    """Aggregate a shard's requests into partial word statistics, repeated bigrams and responses."""
    request_counts = [
        unpack_integers(value).astype(np.uint32) for value in requests["counts"]
    ]
    contexts, words = (
        np.concatenate(
            [unpack_integers(value) for value in requests[name]], dtype=np.uint64
        )
        for name in ("contexts", "words")
    )
    unique_idx, bigram_ids = factorize(contexts * GOLDEN_GAMMA + words)
    counts = np.bincount(bigram_ids, np.concatenate(request_counts)).astype(np.int64)
    responses = np.where(
        counts > 1, (counts > 1).cumsum() + (FIRST_REPEATED - 1), counts
    )
    responses = pack_integers(responses.astype(np.int32)[bigram_ids])

    unique_idx = unique_idx[counts > 0]
    counts = counts[counts > 0]
    encoded = pa.array(
        np.append(contexts[unique_idx], words[unique_idx]).view(np.int64)
    ).dictionary_encode()
    hashes, (contexts, words) = (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().reshape(2, -1),
    )
    is_repeated = counts > 1
    vocab_ids, codes = np.unique(
        np.append(contexts[is_repeated], words[is_repeated]), return_inverse=True
    )
    return to_single_row_table(
        shard=requests["shard"][0].as_py(),
        word=hashes,
        count=np.bincount(words, counts, len(hashes)).astype(np.int64),
        followers=np.bincount(contexts, minlength=len(hashes)),
        leaders=np.bincount(words, minlength=len(hashes)),
        menu=hashes[vocab_ids],
        dishes=pack_integers(np.append(codes, counts[is_repeated])),
        blocks=requests["block"].to_numpy(),
        asked=np.array([len(chunk) for chunk in request_counts]),
        answers=responses,
        once=int((counts == 1).sum()),
        twice=int((counts == 2).sum()),
    )


@dataclass(frozen=True)
class BigramCounts:
    """Bigram statistics for a corpus, computed from its training texts only.

    ``words`` holds each word's ``count`` and its numbers of distinct successors (``followers``) and
    predecessors (``leaders``). Each row of ``shards`` stores its repeated bigrams in ``dishes``: the
    contexts and words as indices into the ``menu`` dictionary, followed by the counts.
    """

    grid: ShardGrid
    blocks: DataFrame
    shards: DataFrame
    words: DataFrame
    tokens: int
    vocabulary: int
    rare_bigrams: tuple[int, int]
    rare_words: tuple[int, int]


def count_bigrams(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES, shard_tokens: int = SHARD_TOKENS
) -> BigramCounts:
    """Count bigrams in the (``doc_id``, ``trains``, ``text``) rows where ``trains`` is true."""
    schema = f"doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>, {_BLOCK_SCHEMA}"
    blocks_df, corpus_totals = checkpoint_with_totals(
        texts.mapInArrow(partial(_encode_blocks, block_bytes), schema).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        tokens=F.sum(F.expr("aggregate(sizes, 0L, (total, size) -> total + size)")),
    )
    side = max(math.ceil(math.sqrt(corpus_totals["tokens"] / shard_tokens)), 1)
    # Fewer than 2 * side words can exceed this threshold, so the result is safe to collect.
    hot_words_df = (
        blocks_df.select(F.inline(F.arrays_zip("common", "common_counts")))
        .groupBy("common")
        .agg(F.sum("common_counts").alias("count"))
        .filter(F.col("count") > corpus_totals["tokens"] / (2 * side))
    )
    grid = ShardGrid(side, tuple(word for word, _ in hot_words_df.collect()))

    shards_df, bigram_totals = checkpoint_with_totals(
        blocks_df.select("block", "trains", "sizes", "tokens", "vocabulary")
        .mapInArrow(partial(_build_shard_requests, grid), _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_count_shard, _SHARD_SCHEMA),
        once=F.sum("once"),
        twice=F.sum("twice"),
    )
    stat_cols = ("count", "followers", "leaders")
    words_df, word_totals = checkpoint_with_totals(
        shards_df.select(F.inline(F.arrays_zip("word", *stat_cols)))
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in stat_cols)),
        tokens=F.sum("count"),
        once=F.count_if(F.col("leaders") == 1),
        twice=F.count_if(F.col("leaders") == 2),
    )
    rare_counts = (
        (totals["once"], totals["twice"]) for totals in (bigram_totals, word_totals)
    )
    return BigramCounts(
        grid,
        blocks_df,
        shards_df,
        words_df,
        word_totals["tokens"],
        word_totals["rows"],
        *rare_counts,
    )
