"""Test chunking against the reference tokenizer, and check bin packing invariants and bounds."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payloom.llm import tokens
from payloom.llm.bins import best_fit_decreasing, improve_packing
from payloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from payloom.llm.tokens import ID_TYPE, Encoder
from tests.llm.samples import (
    documents,
    edge_case_documents,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    parts = [*" \t\n\r\x0b\x0c\x1f\x00\x85 ́e'sΣİ1.🙂", "<|endoftext|>", "Word", "'ll"]
    texts = ["".join(rng.choices(parts, k=i % 12)) for i in range(3_000)]
    expected = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        for text in texts
    ]
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        assert encoder(pa.array(texts)) == [ids.tobytes() for ids in expected]
    assert encoder(pa.array(["", ""])) == [b"", b""]


def test_encoder_memory_stays_bounded_on_unseen_words():
    encoder = Encoder(Tokenizer.from_file(tokenizer_file()).to_str())
    warmup_batch, *batches = (pa.array([generate_text(i, 10_000)]) for i in range(5))
    encoder(warmup_batch)
    tracemalloc.start()
    try:
        for batch in batches:
            encoder(batch)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 200_000


@pytest.mark.parametrize(
    ("limit", "value"),
    [("_REMEMBERED_WORDS", 50), ("_REMEMBERED_BYTES", 900), ("_SLOTS", 8)],
)
def test_cache_eviction_does_not_change_token_ids(monkeypatch, limit, value):
    monkeypatch.setattr(tokens, limit, value)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    for i in range(200):
        text = f"{generate_text(i % 3, i % 70)} {'w' * (i % 50)}"
        expected = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )
        assert encoder(pa.array([text])) == [expected.tobytes()]


def test_arrow_batches_stay_small_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["id"][:1], "bytes": [batch.nbytes]})

    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "id", "repeat('a ', 5000) AS text"
    )
    sizes_df = texts_df.mapInArrow(measure_batches, "doc_id long, bytes long")
    packed_rows = pack_chunks(
        sizes_df.selectExpr("*", "0 AS piece", "1 AS length")
    ).collect()
    assert max(row.bytes for row in packed_rows) < 2 << 20


def test_swaps_save_one_bin_over_best_fit_decreasing():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert np.bincount(initial_bins, lengths).tolist() == [8, 9, 3]
    assert np.bincount(
        improve_packing(lengths, initial_bins, 10), lengths
    ).tolist() == [10, 10]


@pytest.mark.parametrize("seed", range(5))
def test_local_search_stops_at_lower_bound_or_local_optimum(seed):
    lengths = np.random.default_rng(seed).integers(26, 55, 80)
    initial_bins = best_fit_decreasing(lengths, 100)
    bins = improve_packing(lengths, initial_bins, 100, patience=1_000)
    loads = np.bincount(bins, lengths)
    assert (
        0 < loads.min() and loads.max() <= 100 and len(loads) <= initial_bins.max() + 1
    )
    if len(loads) > -(-lengths.sum() // 100):
        for bin_id in np.flatnonzero(loads < 100):
            swap_sizes = {
                sum(subset)
                for size in range(3)
                for subset in combinations(lengths[bins == bin_id], size)
            }
            for item in np.flatnonzero((bins != bin_id) & (loads[bins] < 100)):
                before = np.array([loads[bin_id], loads[bins[item]]])
                for after in (
                    before + (lengths[item] - swap_size) * np.array([1, -1])
                    for swap_size in swap_sizes
                ):
                    assert after.max() > 100 or after @ after <= before @ before


def test_sequences_contain_every_token_exactly_once(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    capacity = 256
    texts = [generate_text(i, i % 90) for i in range(300)] + [
        "a " * count for count in (255, 256)
    ]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + edge_case_documents()
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))

    chunks_df = chunk_documents(documents(spark, rows), tokenizer_file(), capacity)
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df), capacity, group_size=400
    )
    assert_rows_equal(
        packed_df.select(*chunks_df.columns, "row"),
        [(*row, "extra") for row in expected],
    )

    sequences = assemble_sequences(packed_df).collect()
    unpacked = []
    for _, ids, doc_ids, offsets in sequences:
        assert offsets[0] == 0 and len(ids) <= 4 * capacity
        chunks = np.split(np.frombuffer(ids, ID_TYPE), offsets[1:])
        unpacked += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(doc_ids, chunks)
        ]
    assert_rows_equal(unpacked, [(row[0], row[-1]) for row in expected])
    assert len(sequences) <= sum(row[3] for row in expected) / capacity + 3


def test_duplicate_chunks_are_balanced_across_groups(spark, as_if_large):
    packed_rows = pack_chunks(
        make_df(spark, [(1, 0, 1_024)] * 3_999, PIECE_SCHEMA), group_size=1_000
    ).collect()
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 3_999
    assert max(Counter(row.sequence_id % 4 for row in packed_rows).values()) < 1_200


@pytest.mark.parametrize("length", [None, 0, 2_049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 2048"):
        pack_chunks(make_df(spark, [(1, 0, length)], PIECE_SCHEMA))
