"""Text metrics and hashed features for quality scoring, computed per block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    hash_strings,
    mix64,
    run_indices,
    split_words,
)

# A symbol is any character other than a letter, digit or common punctuation mark.
# A plain word contains only letters and common punctuation.
_SYMBOL_PATTERN = r"[^\pL\pM\pN.,;:?'\"()\-‘’“”«»¿]"
_PLAIN_WORD_PATTERN = (
    r"^[('\"‘“«¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[)'\"’”»]?[.,;:?!]?[)'\"’”»]?$"
)

# Word shape (pattern, replacement) rules for runs of uppercase letters, other letters and digits.
_WORD_SHAPE_RULES = (
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}\pM]+", "a"),
    (r"\pN+", "0"),
)

# Feature value for a binned metric. The word and shape feature vectors each have unit L2 norm.
_MEASURE_VALUE = 0.5


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text."""

    texts: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.row, self.value * weights[self.column], self.texts)


class TextProfile:
    """Word counts for a block of texts, computed once and reused for metrics and features."""

    def __init__(self, texts: pa.Array):
        self._vocabulary, word_ids, self._sizes = split_words(texts)
        text_ids = run_indices(self._sizes)
        keys, self._count = np.unique(text_ids << 32 | word_ids, return_counts=True)
        self._text = keys >> 32
        self._word = keys & 0xFFFFFFFF
        self.measures = self._word_measures() | self._pair_measures(text_ids, word_ids)

    def _total(self, word_values: pa.Array) -> np.ndarray:
        values = word_values.to_numpy(zero_copy_only=False)
        return np.bincount(
            self._text, self._count * values[self._word], len(self._sizes)
        )

    def _word_measures(self) -> dict[str, np.ndarray]:
        vocabulary = self._vocabulary
        n_words = np.maximum(self._sizes, 1)
        n_chars = np.maximum(self._total(pc.utf8_length(vocabulary)), 1)
        n_letters = pc.utf8_length(
            pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", "")
        )
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        n_distinct = np.bincount(self._text, minlength=len(n_words))
        top_word_count = np.ones(len(n_words), np.int64)
        np.maximum.at(top_word_count, self._text, self._count)
        return {
            "words": self._sizes,
            "word_length": n_chars / n_words,
            "letter_share": self._total(n_letters) / n_chars,
            "capital_share": self._total(
                pc.count_substring_regex(vocabulary, r"\p{Lu}")
            )
            / n_chars,
            "symbols_per_word": self._total(
                pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)
            )
            / n_words,
            "plain_word_share": self._total(is_plain) / n_words,
            "letterless_share": self._total(pc.equal(n_letters, 0)) / n_words,
            "variety": np.log1p(n_distinct) / np.log1p(n_words),
            "top_word_share": (top_word_count - 1) / n_words,
        }

    def _pair_measures(
        self, text_ids: np.ndarray, word_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        is_same_text = text_ids[1:] == text_ids[:-1]
        text_ids = text_ids[1:][is_same_text]
        first_word = word_ids[:-1][is_same_text]
        second_word = word_ids[1:][is_same_text]
        unique_bigram_idx, _ = factorize(
            (text_ids << 32 | first_word).view(np.uint64) * GOLDEN_GAMMA
            + second_word.astype(np.uint64)
        )
        n_texts = len(self._sizes)
        n_words = np.maximum(self._sizes, 1)
        n_repeats = (
            n_words - 1 - np.bincount(text_ids[unique_bigram_idx], minlength=n_texts)
        )
        return {
            "echo_share": np.bincount(
                text_ids[first_word == second_word], minlength=n_texts
            )
            / n_words,
            "repeated_pair_share": n_repeats / n_words,
        }

    def features(self, dimensions: int) -> SparseFeatures:
        """Build hashed features from words, word shapes and binned metrics.

        Words and shapes are weighted by the square root of their relative frequency.
        """
        n_texts = len(self._sizes)
        term_freq = self._count / self._sizes[self._text]
        feature_groups = [
            (
                self._text,
                hash_strings(pc.utf8_lower(self._vocabulary))[self._word],
                np.sqrt(term_freq),
            )
        ]

        shapes = self._vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        shape_ids = shapes.indices.to_numpy()[self._word]
        first_idx, group_ids = factorize(self._text << 32 | shape_ids)
        hashes = mix64(hash_strings(shapes.dictionary))[shape_ids[first_idx]]
        feature_groups.append(
            (self._text[first_idx], hashes, np.sqrt(np.bincount(group_ids, term_freq)))
        )

        for name_hash, values in zip(
            hash_strings(pa.array(list(self.measures))), self.measures.values()
        ):
            bins = (12 * np.log1p(values)).astype(np.uint64)
            feature_groups.append(
                (
                    np.arange(n_texts),
                    mix64(name_hash + bins),
                    np.full(n_texts, _MEASURE_VALUE),
                )
            )
        row, hashes, value = map(np.concatenate, zip(*feature_groups))
        return SparseFeatures(
            n_texts, row, (hashes % dimensions).astype(np.int64), value
        )
