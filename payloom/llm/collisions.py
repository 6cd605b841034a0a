"""Query-aware collision counting (Huang, Feng, Zhang, Fang and Ng, 2015) on a tile of vectors."""

import math
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np

# Window half-width, in units of the distance at the similarity threshold. This value best
# separates pairs at that distance from pairs twice as far apart.
_WINDOW = 1.36


def _count_bits_by_position(bitsets: np.ndarray, n_bits: int) -> np.ndarray:
    """Count how many stacked bitsets have each of ``n_bits`` bits set, adding 64 bits at a time."""
    counts = np.zeros((bitsets.shape[1], n_bits), np.min_scalar_type(len(bitsets)))
    place_value = 1
    while len(bitsets):
        sum_bits, carries = bitsets[0], []
        for pair in batched(bitsets[1:], 2):
            pair_carry, pair_sum = (
                (pair[0] & pair[1], pair[0] ^ pair[1]) if pair[1:] else (0, pair[0])
            )
            carries.append(pair_carry | (sum_bits & pair_sum))
            sum_bits = sum_bits ^ pair_sum
        bits = np.unpackbits(
            sum_bits.view(np.uint8), axis=1, count=n_bits, bitorder="little"
        )
        counts += bits * counts.dtype.type(place_value)
        bitsets, place_value = carries, 2 * place_value
    return counts


@dataclass(frozen=True)
class Search:
    """Locality-sensitive hashing (LSH) settings. ``calibrated`` derives them from a target recall.

    In each of ``tables`` hash tables, the signs of ``bits`` projections determine a vector's cell
    (its LSH bucket). Two vectors in a cell are a candidate pair if they are within ``window`` of
    each other on at least ``collisions`` of the ``projections`` random projections.
    """

    threshold: float
    tables: int
    bits: int
    projections: int
    window: float
    collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        threshold: float,
        recall: float,
        cells: float,
        projections: int = 48,
        seed: int = 0,
    ) -> "Search":
        """Choose settings that find a pair at the threshold with probability ``recall``.

        Closer pairs have higher recall. The false negative budget is split evenly between cell
        assignment and collision counting.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        max_miss_rate = (1 - recall) / 2
        bits = math.ceil(math.log2(max(cells, 1)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** bits
        tables = (
            math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_cell)) if bits else 1
        )
        if tables >= 1 << bits:
            tables, bits = 1, 0

        p_collision = math.erf(_WINDOW / math.sqrt(2))
        binomial_cdf = accumulate(
            math.comb(projections, count)
            * p_collision**count
            * (1 - p_collision) ** (projections - count)
            for count in range(projections + 1)
        )
        min_collisions = sum(
            probability <= max_miss_rate for probability in binomial_cdf
        )
        window = _WINDOW * math.sqrt(2 - 2 * threshold)
        return cls(threshold, tables, bits, projections, window, min_collisions, seed)

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in every hash table."""
        sign_bits = (
            unit_vectors
            @ self._directions(0, unit_vectors.shape[1], self.tables * self.bits)
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def collision_counts(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count the projections on which each point falls in the window around each query.

        A window is a contiguous range of the sorted points, so it is the difference of two
        prefixes. Each prefix is stored as a bitset.
        """
        directions = self._directions(1, points.shape[1], self.projections).T
        centres, values = directions @ queries.T, directions @ points.T
        point_order = values.argsort(axis=1)
        proj_idx = np.arange(self.projections)[:, None]
        prefix_bitsets = np.zeros(
            (len(points) + 1, self.projections, len(points) // 64 + 1), "<u8"
        )
        bit_masks = np.uint64(1) << (point_order & 63).astype(np.uint64)
        prefix_bitsets[np.arange(len(points)) + 1, proj_idx, point_order >> 6] = (
            bit_masks
        )
        prefix_bitsets = np.bitwise_or.accumulate(prefix_bitsets).reshape(
            -1, prefix_bitsets.shape[2]
        )
        # Binary search is several times faster when the window bounds are in sorted order.
        query_order = centres.argsort(axis=1)
        values, centres, ranks = (
            values[proj_idx, point_order],
            centres[proj_idx, query_order],
            np.empty_like(query_order),
        )

        def lookup_prefixes(bounds: np.ndarray, side: str) -> np.ndarray:
            ranks[proj_idx, query_order] = [
                row.searchsorted(row_bounds, side)
                for row, row_bounds in zip(values, bounds)
            ]
            return prefix_bitsets.take(ranks * self.projections + proj_idx, axis=0)

        window_bitsets = lookup_prefixes(centres + self.window, "right")
        window_bitsets ^= lookup_prefixes(centres - self.window, "left")
        return _count_bits_by_position(window_bitsets, len(points))

    def links(
        self, table_idx: int, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of verified pairs that share no cell in an earlier hash table.

        If ``queries`` and ``points`` are the same array, each pair is returned once.
        """
        is_candidate = self.collision_counts(queries, points) >= self.collisions
        if queries is points:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_candidate = is_candidate[rows][:, columns]
        queries = queries[rows]
        points = points[columns]
        for query_cells, point_cells in zip(
            self.cells(queries).T[:table_idx], self.cells(points).T
        ):
            is_candidate &= query_cells[:, None] != point_cells
        query_idx, point_idx = np.nonzero(
            is_candidate & (queries @ points.T >= self.threshold)
        )
        return rows[query_idx], columns[point_idx]
