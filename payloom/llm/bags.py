"""BagMinHash signatures and exact weighted Jaccard similarity for multisets of word shingles."""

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
    positions_in_runs,
    split_words,
    uniform,
)

# Arrival times are integer ticks so that their sums do not depend on batching.
_TICK_SCALE = float(1 << 36)

# When few Poisson processes remain active, each draws several points per iteration.
_POINTS_PER_SWEEP = 20_000
_MAX_STEPS = 256

_MATRIX_CELLS = 1 << 22


class ShingleBags(NamedTuple):
    """Shingle counts for a batch of ``texts`` texts, one entry per distinct (text, shingle)."""

    texts: int
    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count lowercase ``width``-word shingles per text. A shorter or empty text is one shingle."""
    words = split_words(texts)
    padded_sizes = np.maximum(words.sizes, width)
    starts = padded_sizes.cumsum() - padded_sizes
    padded = np.zeros(padded_sizes.sum() + width, np.uint64)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded[np.repeat(starts, words.sizes) + positions_in_runs(words.sizes)] = hashes[
        words.codes
    ]
    rolling_hash = np.zeros(padded_sizes.sum(), np.uint64)
    for offset in range(width):
        rolling_hash = (
            rolling_hash * GOLDEN_GAMMA + padded[offset : offset + len(rolling_hash)]
        )

    counts = padded_sizes - width + 1
    text_ids = run_indices(counts)
    shingles = rolling_hash[starts[text_ids] + positions_in_runs(counts)]
    unique_idx, group_ids = factorize(shingles + text_ids.view(np.uint64))
    return ShingleBags(
        len(texts), text_ids[unique_idx], shingles[unique_idx], np.bincount(group_ids)
    )


def bag_minhash(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature per text; slots match with probability equal to the weighted Jaccard.

    Implements BagMinHash (Ertl, 2018) for integer weights. Each shingle has one Poisson process per
    weight range (0, 1], (1, 2], (2, 4] and so on, with a rate equal to the range's width. Each point
    is assigned to one unit of weight by bisecting the range with random bits, and is accepted if the
    shingle's weight covers that unit. It then goes to a random slot, which keeps the minimum arrival
    time. A process stops once its time reaches the maximum over all slots of its text.
    """
    num_levels = np.frexp(bags.weight - 1)[1] + 1
    entry_idx = run_indices(num_levels)
    level = positions_in_runs(num_levels)
    lower = (1 << level) >> 1
    state = mix64(mix64(bags.shingle[entry_idx]) + level.view(np.uint64))
    text_ids = bags.owner[entry_idx]
    width = np.maximum(lower, 1)
    residual = bags.weight[entry_idx] - lower
    current_time = np.zeros(len(state), np.int64)
    sentinel = np.iinfo(np.int64).max
    signature = np.full((bags.texts, num_slots), sentinel)

    while len(state):
        steps = min(max(_POINTS_PER_SWEEP // len(state), 1), _MAX_STEPS)
        states = (
            state + GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        intervals = (np.log(uniform(states)) * (-_TICK_SCALE / width)).astype(np.int64)
        times = current_time + (intervals.cumsum(axis=0) if steps > 1 else intervals)
        bits = mix64(~states)
        accepted = (bits.view(np.int64) & (width - 1)) < residual
        flat_idx = text_ids * num_slots + (
            (bits >> 32).view(np.int64) * num_slots >> 32
        )
        np.minimum.at(
            signature.reshape(-1),
            flat_idx.ravel(),
            np.where(accepted, times, sentinel).ravel(),
        )
        active = np.flatnonzero(times[-1] < signature.max(axis=1)[text_ids])
        state = states[-1][active]
        current_time = times[-1][active]
        text_ids = text_ids[active]
        width = width[active]
        residual = residual[active]
    return mix64(signature.view(np.uint64))


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute sum(min counts) / sum(max counts) for each aligned pair of texts."""
    keys = (bags.shingle + bags.owner.view(np.uint64) for bags in (left, right))
    _, left_idx, right_idx = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weight[left_idx], right.weight[right_idx])
    intersection = np.bincount(left.owner[left_idx], min_weights, left.texts)
    total = np.bincount(left.owner, left.weight) + np.bincount(
        right.owner, right.weight
    )
    return intersection / (total - intersection)


def similarity_matrix(bags: ShingleBags) -> np.ndarray:
    """Compute all-pairs ``weighted_jaccard`` by multiplying unit-weight indicator matrices."""
    text_ids = np.repeat(bags.owner, bags.weight)
    _, unit_ids = factorize(
        np.repeat(mix64(bags.shingle), bags.weight)
        + positions_in_runs(bags.weight).view("u8")
    )
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(unit_ids) > 1
    text_ids = text_ids[is_shared[unit_ids]]
    unit_ids = (is_shared.cumsum() - 1)[unit_ids[is_shared[unit_ids]]]

    intersection = np.zeros((bags.texts, bags.texts))
    num_units = is_shared.sum()
    chunk_size = _MATRIX_CELLS // bags.texts
    for start in range(0, num_units, chunk_size):
        in_chunk = unit_ids // chunk_size == start // chunk_size
        indicator = np.zeros(
            (bags.texts, min(chunk_size, num_units - start)), np.float32
        )
        indicator[text_ids[in_chunk], unit_ids[in_chunk] - start] = 1
        intersection += indicator @ indicator.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes + sizes[:, None] - intersection)
