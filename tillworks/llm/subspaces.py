"""Geometry for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A
rotation preserves that distance and spreads it across all coordinates. If the coordinates are then
split into m equal blocks, at least one block contributes at most 1/m of it. A range join on each
block with that distance budget therefore finds every such pair.

A vector's code is its rotated coordinates, quantized to int8. The budget accounts for rounding
error, and clipping only reduces distances, so there are no false negatives. Arithmetic on codes is
exact, so all tasks agree on which blocks a pair matches in, and the pair is emitted as a candidate
only for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np

from tillworks.llm import arrays

# Vector norm before the rotation, and typical coordinate magnitude after quantization.
_FINE_UNIT, _SPREAD = 1 << 30, 48
_LEAF_ROWS, _ROWS_AT_ONCE = 256, 2048

# Left row indices, right row indices, and a boolean mask selecting pairs of them.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Subspaces:
    """Block layout and per-block squared distance budget for vectors of a given dimension."""

    def __init__(self, dimensions: int, block_size: int, threshold: float):
        self.width = 1 << (dimensions - 1).bit_length()
        self.blocks = max(self.width // block_size, 1)
        # Rounding can shift each of the two vectors by half a unit in every coordinate.
        radius = np.sqrt(self.width) * (_SPREAD * np.sqrt(2 - 2 * threshold) + 1) + 1
        self._budget = ceil(radius**2 / self.blocks)
        # Sums over a full code are exact in float32 only while they stay below 2 ** 24.
        self._float = (
            np.float32 if 4 * (_SPREAD + 1) ** 2 * self.width < 1 << 24 else np.float64
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize each vector, apply a randomized Hadamard transform and quantize to int8."""
        num_vectors, dimensions = vectors.shape
        signs = 1.0 - 2 * (
            arrays.splitmix64_finalize(np.arange(dimensions, dtype=np.uint64)) & 1
        )
        points = np.zeros((self.width, num_vectors))
        points[:dimensions] = np.rint(
            signs * vectors * (_FINE_UNIT / _compute_norms(vectors))[:, None]
        ).T
        for level in range(self.width.bit_length() - 1):
            upper, lower = points.reshape(1 << level, 2, -1).swapaxes(0, 1)
            upper += lower
            lower *= -2
            lower += upper
        codes = np.clip(np.rint(points * (_SPREAD / _FINE_UNIT)), -127, 127)
        return codes.T.astype(np.int8, order="C")

    def in_blocks(self, codes: np.ndarray) -> np.ndarray:
        """Convert code bytes to float coordinates with shape (vector, block, axis)."""
        shape = -1, self.blocks, self.width // self.blocks
        return codes.view(np.int8).astype(self._float).reshape(shape)

    def cells_in_reach(
        self, points: np.ndarray, grid_edges: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to grid cells, returning row indices, cell ids and home flags.

        Each point goes to its home cell and is replicated to every higher-numbered cell within the
        distance budget. Two nearby points are therefore compared in exactly one of their home cells.
        """
        rows = np.arange(len(points))
        sq_distances = np.zeros(len(points))
        home_cells = cells = np.zeros(len(points), np.int64)
        for values, axis_edges in zip(points.T, grid_edges):
            edges = np.concatenate([[-np.inf], axis_edges, [np.inf]])
            home_cells = home_cells * (len(edges) - 1) + np.searchsorted(
                axis_edges, values
            )
            deltas = np.clip(values[:, None], edges[:-1], edges[1:]) - values[:, None]
            totals = sq_distances[:, None] + deltas[rows] ** 2
            parent_idx, bin_idx = np.nonzero(totals <= self._budget)
            rows = rows[parent_idx]
            sq_distances = totals[parent_idx, bin_idx]
            cells = cells[parent_idx] * (len(edges) - 1) + bin_idx
        keep = cells >= home_cells[rows]
        return rows[keep], cells[keep], cells[keep] == home_cells[rows[keep]]

    def candidates(
        self, rotated: np.ndarray, block: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield pairs that first match in this block and whose full codes fit the total budget.

        ``left`` and ``right`` must be identical or disjoint. Each pair is yielded once.
        """
        points = np.ascontiguousarray(rotated[:, block].T)
        full_codes = rotated.reshape(-1, self.width)
        left_aug, right_aug = (
            np.ascontiguousarray(side.T)
            for side in _augment_for_squared_distance(full_codes.T, full_codes.T)
        )
        leaves = list(self._leaves(points, left, right))
        rank = np.full(len(rotated), len(rotated))
        visit_order = np.concatenate([left[:0], *(leaf for leaf, _ in leaves)])
        rank[visit_order] = np.arange(len(visit_order))
        for leaf, neighbours in leaves:
            remaining = neighbours[rank[neighbours] > rank[leaf[0]]]
            for offset in range(0, len(remaining), _ROWS_AT_ONCE):
                a = leaf
                b = remaining[offset : offset + _ROWS_AT_ONCE]
                pair_mask = self._close(points.take(a, 1), points.take(b, 1))
                a, b, pair_mask = _drop_unpaired_rows(a, b, pair_mask)
                pair_mask &= (
                    right_aug[b] @ left_aug[a].T <= self._budget * self.blocks
                ).T
                a, b, pair_mask = _drop_unpaired_rows(a, b, pair_mask)
                a, b, pair_mask = _drop_unpaired_rows(
                    a, b, pair_mask & (rank[a, None] < rank[b])
                )
                for prev_block in range(block if pair_mask.size else 0):
                    already_matched = self._close(
                        rotated[a, prev_block].T, rotated[b, prev_block].T
                    )
                    a, b, pair_mask = _drop_unpaired_rows(
                        a, b, pair_mask & ~already_matched
                    )
                if pair_mask.size:
                    yield a, b, pair_mask

    def _leaves(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split ``left`` into k-d tree leaves, pruning ``right`` by distance to each bounding box."""
        if not len(left) or not len(right):
            return
        left_points = points.take(left, 1)
        deltas = points.take(right, 1)
        low = left_points.min(axis=1, keepdims=True)
        high = left_points.max(axis=1, keepdims=True)
        deltas -= np.clip(deltas, low, high)
        right = right.compress(_compute_squared_norms(deltas) <= self._budget)
        if len(left) > _LEAF_ROWS:
            for half in np.array_split(
                left[np.argsort(left_points[np.argmax(high - low)])], 2
            ):
                yield from self._leaves(points, half, right)
        else:
            yield left, right

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs within the distance budget. Inputs have shape (axis, point)."""
        left_aug, right_aug = _augment_for_squared_distance(left, right)
        return (right_aug.T @ left_aug <= self._budget).T


def verify_candidates(
    candidates: Iterable[Pairs], vectors: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Keep the candidates whose double-precision cosine similarity meets the threshold."""
    norms = _compute_norms(vectors)
    for a, b, pair_mask in candidates:
        cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
        yield a, b, pair_mask & (cosines >= threshold)


def _augment_for_squared_distance(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add two dimensions to each side so that a dot product gives the squared distance."""
    left_aug = np.vstack(
        [-2 * left, _compute_squared_norms(left), np.ones_like(left[0])]
    )
    return left_aug, np.vstack(
        [right, np.ones_like(right[0]), _compute_squared_norms(right)]
    )


def _compute_squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", points, points)


def _drop_unpaired_rows(a: np.ndarray, b: np.ndarray, pair_mask: np.ndarray) -> Pairs:
    """Drop rows on either side that are not part of any pair."""
    keep_a = pair_mask.any(axis=1)
    keep_b = pair_mask.any(axis=0)
    return a[keep_a], b[keep_b], pair_mask.T[keep_b].T[keep_a]


def compute_grid_edges(sample: np.ndarray, min_cells: int) -> list[np.ndarray]:
    """Return per-axis quantiles that split a block into a grid of at least ``min_cells`` cells."""
    num_splits = (min_cells - 1).bit_length()
    num_axes = sample.shape[1]
    bins_per_axis = [
        1 << (num_splits + num_axes - 1 - axis) // num_axes for axis in range(num_axes)
    ]
    return [
        np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
        for values, num_bins in zip(sample.T, bins_per_axis)
    ]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which is exact and keeps the squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
