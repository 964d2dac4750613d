"""Find similar pairs of sets using an R-tree over their count vectors (Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by a vector of its token counts per group. The overlap of two
sets is at most the sum of their vectors' element-wise minima. The same sum against a bounding box's upper corner bounds
the overlap with every set in the box, so a search can prune whole subtrees. Candidate pairs are then verified exactly.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cardwarden.llm.arrays import parent_indices, concat_ranges

FAN_OUT = 16
# With few tokens per group, unrelated sets differ in most coordinates, which keeps the bound tight.
TOKENS_PER_GROUP = 3
MIN_GROUPS = 16


def is_similar(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
    return overlap * threshold.denominator >= union * threshold.numerator


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count vector for each set of hashed tokens."""
    n_sets = len(offsets) - 1
    n_groups = max(MIN_GROUPS, len(tokens) // (n_sets * TOKENS_PER_GROUP))
    flat_idx = parent_indices(offsets) * n_groups + (tokens % n_groups).astype(np.int64)
    counts = np.bincount(flat_idx, minlength=n_sets * n_groups).reshape(
        n_sets, n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max()))


@dataclass(frozen=True)
class _Boxes:
    """One level of the tree: each node's bounding box and its minimum and maximum set size."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.low), FAN_OUT)
        low, smallest = (
            np.minimum.reduceat(values, starts) for values in (self.low, self.smallest)
        )
        high, largest = (
            np.maximum.reduceat(values, starts) for values in (self.high, self.largest)
        )
        return _Boxes(low, high, smallest, largest)

    def may_match(
        self,
        nodes: np.ndarray,
        points: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        max_overlap = np.minimum(
            np.minimum(points, self.high[nodes]).sum(axis=1, dtype=np.uint32),
            self.largest[nodes],
        )
        min_union = sizes + np.maximum(self.smallest[nodes] - max_overlap, 0)
        if self.low is not self.high:
            min_union = np.maximum(
                min_union,
                np.maximum(points, self.low[nodes]).sum(axis=1, dtype=np.uint32),
            )
        return is_similar(max_overlap, min_union, threshold)


class CountTree:
    """An R-tree, bulk-loaded top-down. Node ``i`` has up to ``FAN_OUT`` children, starting at ``i * FAN_OUT``."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(points, sizes, np.arange(len(points)))
        points = points[self._order]
        sizes = sizes[self._order]
        self._levels = [_Boxes(points, points, sizes, sizes)]
        while len(self._levels[0].low) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(
        self, probes: np.ndarray, pair_mask: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, point) pairs in ``pair_mask`` whose similarity upper bound meets the threshold."""
        sizes = probes.sum(axis=1, dtype=np.int64)
        level_masks = [pair_mask[:, self._order]]
        for level in reversed(self._levels[1:]):
            level_masks.insert(
                0,
                np.logical_or.reduceat(
                    level_masks[0], np.arange(0, len(level.low), FAN_OUT), 1
                ),
            )

        is_candidate = np.ones((len(probes), 1), bool)
        for level, level_mask in zip(self._levels, level_masks):
            is_candidate = (
                np.repeat(is_candidate, FAN_OUT, axis=1)[:, : len(level.low)]
                & level_mask
            )
            probe, node = np.nonzero(is_candidate)
            is_candidate[probe, node] = level.may_match(
                node, probes[probe], sizes[probe], threshold
            )
        probe, node = np.nonzero(is_candidate)
        return probe, self._order[node]


class Overlaps:
    """Compute exact set intersection sizes using bitmaps."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._bit_of = np.zeros(len(vocabulary), np.int64)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the overlap of ``left[i]`` and ``right[i]``. Only ``left`` tokens get a bit, so it should have few distinct sets."""
        (left, left_idx), (right, right_idx) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        left_tokens = np.unique(self._tokens_of(left))
        self._bit_of[left_tokens] = np.arange(1, len(left_tokens) + 1)
        left_bitmaps, right_bitmaps = (
            self._bitmaps(side, len(left_tokens) // 64 + 1) for side in (left, right)
        )
        self._bit_of[left_tokens] = 0
        return np.bitwise_count(left_bitmaps[left_idx] & right_bitmaps[right_idx]).sum(
            axis=1, dtype=np.int64
        )

    def _tokens_of(self, set_ids: np.ndarray) -> np.ndarray:
        return self._tokens[concat_ranges(self._starts[set_ids], self._sizes[set_ids])]

    def _bitmaps(self, set_ids: np.ndarray, n_words: int) -> np.ndarray:
        bits = np.zeros(len(set_ids) * n_words * 64, bool)
        row_starts = np.repeat(
            np.arange(len(set_ids)) * n_words * 64, self._sizes[set_ids]
        )
        bits[row_starts + self._bit_of[self._tokens_of(set_ids)]] = True
        return np.packbits(bits).view(np.uint64).reshape(len(set_ids), n_words)


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sort point indices along the widest axis, treating set size as an extra axis, then recurse into each subtree."""
    if len(indices) <= FAN_OUT:
        return indices
    widest_coords = points[indices, np.ptp(points[indices], axis=0).argmax()]
    sort_key = (
        sizes[indices]
        if np.ptp(sizes[indices]) >= np.ptp(widest_coords)
        else widest_coords
    )
    indices, capacity = indices[np.argsort(sort_key, kind="stable")], FAN_OUT
    while capacity * FAN_OUT < len(indices):
        capacity *= FAN_OUT
    subtrees = (
        indices[start : start + capacity] for start in range(0, len(indices), capacity)
    )
    return np.concatenate(
        [_packing_order(points, sizes, subtree) for subtree in subtrees]
    )
