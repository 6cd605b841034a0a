"""Bin packing within a single task: best-fit decreasing, then swap-based local search."""

from collections import Counter
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in, and return their bin IDs."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_slack: list[list[int]] = [[] for _ in range(capacity + 1)]
    slack_mask = 0  # Bit n is set while some bin has a remaining capacity of n.
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := slack_mask >> length:
            slack = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_slack[slack].pop()
            if not bins_by_slack[slack]:
                slack_mask ^= 1 << slack
        else:
            slack = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_slack[slack - length].append(bin_id)
        slack_mask |= 1 << (slack - length)
    return bins


class _Packing:
    """Local search state. Swaps between underfull bins increase the sum of squared bin loads."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths = lengths
        self.bins = bins.copy()
        self.capacity = capacity
        self.fill = np.bincount(bins, lengths).astype(np.int64)
        self.content: list[list[int]] = [[] for _ in self.fill]
        for item, bin_id in enumerate(bins.tolist()):
            self.content[bin_id].append(item)

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return subsets of zero, one or two of a bin's items, keyed by total length."""
        length_counts: Counter[int] = Counter()
        items = {}
        for item in self.content[bin_id]:
            length = int(self.lengths[item])
            length_counts[length] += 1
            if length_counts[length] <= 2:
                items[item] = length
        subsets = (subset for size in (2, 1, 0) for subset in combinations(items, size))
        return {sum(items[item] for item in subset): subset for subset in subsets}

    def _move(self, item: int, target: int) -> None:
        source = self.bins[item]
        self.content[source].remove(item)
        self.content[target].append(item)
        self.fill[source] -= self.lengths[item]
        self.fill[target] += self.lengths[item]
        self.bins[item] = target

    def exchange(self, bin_id: int, candidates: np.ndarray) -> bool:
        """Apply the best improving swap, if any, of up to two of a bin's items for a candidate."""
        subsets = self._offers(bin_id)
        totals = np.array(sorted(subsets))
        incoming = self.lengths[candidates]
        other_bins = self.bins[candidates]
        load = self.fill[bin_id]
        other_loads = self.fill[other_bins]
        # The gain is convex in the load delta, so only the smallest and largest feasible totals matter.
        low = totals.searchsorted(incoming - (self.capacity - load))
        high = (
            totals.searchsorted(incoming + (self.capacity - other_loads), "right") - 1
        )
        feasible = np.flatnonzero(
            (low <= high) & (other_bins != bin_id) & (other_loads < self.capacity)
        )
        outgoing = totals[[low[feasible], high[feasible]]]
        delta = incoming[feasible] - outgoing
        gains = delta * (load - other_loads[feasible] + delta)
        if gains.max(initial=0) <= 0:
            return False
        bound_idx, best_idx = np.unravel_index(gains.argmax(), gains.shape)
        for item in subsets[outgoing[bound_idx, best_idx]]:
            self._move(item, other_bins[feasible[best_idx]])
        self._move(int(candidates[feasible[best_idx]]), bin_id)
        return True

    def sweep(self) -> bool:
        """Apply swaps to each underfull bin until none improve it. Return whether any item moved."""
        moved = False
        candidates = np.flatnonzero(self.fill[self.bins] < self.capacity)
        for bin_id in np.argsort(-self.fill, kind="stable").tolist():
            while 0 < self.fill[bin_id] < self.capacity and self.exchange(
                bin_id, candidates
            ):
                moved = True
                candidates = candidates[
                    self.fill[self.bins[candidates]] < self.capacity
                ]
        return moved


def improve_packing(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = 2
) -> np.ndarray:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins.

    Each step increases the sum of squared bin loads, which drains the least loaded bins. The search
    stops at a local optimum, at the lower bound on the bin count, or after ``patience`` consecutive
    sweeps that empty no bins. The remaining bins are renumbered from 0.
    """
    packing = _Packing(lengths, bins, capacity)
    min_bins = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    num_bins = np.count_nonzero(packing.fill)
    stalled_sweeps = 0
    while num_bins > min_bins and stalled_sweeps < patience and packing.sweep():
        new_num_bins = np.count_nonzero(packing.fill)
        num_bins, stalled_sweeps = new_num_bins, (
            0 if new_num_bins < num_bins else stalled_sweeps + 1
        )
    return np.unique(packing.bins, return_inverse=True)[1]
