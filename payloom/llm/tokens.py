"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import re
import struct
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from payloom.llm.arrays import hash_strings, split_words

ID_TYPE = np.dtype("<u4")

# Per-task cache limits: the number of words and the characters per word.
_REMEMBERED_WORDS = 1_300_000
_MAX_CACHED_WORD_LENGTH = 40

# Size of the buffer shared by cached words and their ids, and the number of hash table slots.
_REMEMBERED_BYTES = 28 << 20
_SLOTS = 1 << 22

_TEXTS_PER_CALL = 2_000

_PLAIN_WORD = re.compile("([A-Za-z]+)([.,]?)")

# Probe inputs that detect how a tokenizer handles whitespace and plain words.
_WHITESPACE_PROBE = " an\ta.\n\n. 1  2\r\x0b\x0cs "
_PLAIN_PROBES = ["a", "A.", "the,", "camelCase", "UNRECOGNISABLE.", "Zyxq" * 60]


class _WordCache:
    """Cache of words interleaved with their token ids, in fixed-size buffers that reset when full.

    On a slot collision the latest word evicts the previous one, which must then be re-encoded.
    """

    def __init__(self):
        self._raw = np.empty(_REMEMBERED_BYTES, np.uint8)
        self._ends = np.zeros(2 * _REMEMBERED_WORDS + 3, np.int32)
        # Unused slots point to the first two entries, empty sentinels that never match a word.
        self._places = np.zeros(_SLOTS, np.int32)
        self._size = 2

    def find(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._raw)]
        entries = pa.Array.from_buffers(pa.binary(), self._size, buffers)
        indices = self._places[slots]
        is_hit = pc.equal(entries.take(indices), words.cast(pa.binary()))
        return entries.take(pc.if_else(is_hit, indices + 1, None)).cast(
            pa.large_binary()
        )

    def add(self, words: pa.Array, slots: np.ndarray, ids: pa.Array) -> None:
        """Cache the words within the length limit, up to the capacity of the buffers."""
        cacheable = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        interleaved = np.column_stack([cacheable, cacheable + len(words)]).ravel()
        _, offsets, raw = (
            pa.concat_arrays([words.cast(ids.type), ids]).take(interleaved).buffers()
        )
        ends = np.frombuffer(offsets, np.int64, len(interleaved) + 1)
        exceeds_entry_limit = self._size + len(interleaved) >= len(self._ends)
        if exceeds_entry_limit or self._ends[self._size] + ends[-1] > len(self._raw):
            self._places[:], self._size = 0, 2
        count = min(_REMEMBERED_WORDS, ends[2::2].searchsorted(len(self._raw), "right"))
        first_entry = self._size
        start = self._ends[self._size]
        ends = ends[: 2 * count + 1]
        self._size += 2 * count
        self._raw[start : start + ends[-1]] = np.frombuffer(raw, np.uint8, ends[-1])
        self._ends[first_entry : self._size + 1] = start + ends
        self._places[slots[cacheable[:count]]] = np.arange(first_entry, self._size, 2)


class Encoder:
    """Encodes texts as packed unsigned 32-bit token ids, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, which is many times faster. If its only preprocessing
    of plain words is to lowercase them and split off a trailing period or comma, those words take
    a fast path directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._stops = {"": b""} | {punct: self._by_model(punct) for punct in ".,"}
        text_ids, *word_ids = self._encoded(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = text_ids == b"".join(word_ids) and all(
            len(token.split()) == 1 for token in added_tokens
        )
        self._has_shortcut = not any(map(_PLAIN_WORD.fullmatch, added_tokens)) and (
            self._encoded(_PLAIN_PROBES)
            == list(map(self._of_plain_word, _PLAIN_PROBES))
        )
        self._known = _WordCache()

    def _encoded(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for batch in batched(texts, _TEXTS_PER_CALL):
            ids, ends = [], [0]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                ends.append(len(ids) * ID_TYPE.itemsize)
            raw = np.array(ids, ID_TYPE).tobytes()
            encoded += [raw[start:end] for start, end in pairwise(ends)]
        return encoded

    def _by_model(self, pretoken: str) -> bytes:
        ids = [token.id for token in self._tokenize(pretoken)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _of_plain_word(self, word: str) -> bytes | None:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return None
        return self._by_model(match[1].lower()) + self._stops[match[2]]

    def _of_new_words(self, words: list[str]) -> list[bytes]:
        encoded = [
            self._of_plain_word(word) if self._has_shortcut else None for word in words
        ]
        fallback_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            fallback_indices, self._encoded([words[i] for i in fallback_indices])
        ):
            encoded[i] = ids
        return encoded

    def _of_words(self, words: pa.Array) -> pa.Array:
        slots = hash_strings(words) % _SLOTS
        cached = self._known.find(words, slots)
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        new_words = words.filter(is_miss)
        ids = pa.array(
            self._of_new_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            cached.type,
        )
        self._known.add(new_words, slots[is_miss], ids)
        return pc.replace_with_mask(cached, is_miss, ids)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encoded(texts.to_pylist())
        words = split_words(texts)
        _, offsets, raw = self._of_words(words.vocabulary).take(words.codes).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.append(0, words.sizes.cumsum())]
        return [raw[start:end].to_pybytes() for start, end in pairwise(ends.tolist())]
