"""Jaccard similarity join within one tile: two blocks of a neighbourhood, or one block joined with itself.

One block is indexed in a ``CountTree`` and the other probes it. Candidate pairs are verified, and the task emits
only a spanning forest and a link count for each document.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from cardwarden.llm.arrays import unpack
from cardwarden.llm.count_tree import CountTree, Overlaps, count_vectors, is_similar

FOREST_SCHEMA = "doc_id bigint, root bigint, n_near bigint"

_PROBE_BATCH_SIZE = 64


def join_tile(tile: pa.Table, threshold: Fraction, count_links: bool) -> pa.Table:
    """Return each linked document's root and link count within the tile, counting exact duplicates of its matches.

    The root is the smallest ``doc_id`` in the connected component. Without ``count_links``, documents already in the
    same component are not compared.
    """
    tile = tile.sort_by("doc_id")
    doc_ids, n_copies, block_ids = (
        tile[name].to_numpy() for name in ("doc_id", "n_copies", "block")
    )
    probe_rows, indexed_rows = (
        np.flatnonzero(block_ids == tile[name][0].as_py())
        for name in ("first_block", "second_block")
    )
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)

    owned_mask = _owned_pair_mask(tile, probe_rows, indexed_rows)
    probe_rows = probe_rows[owned_mask.any(axis=1)]
    owned_mask = owned_mask[owned_mask.any(axis=1)]
    index = _TileIndex(tile, indexed_rows, threshold) if len(probe_rows) else None
    for start in range(0, len(probe_rows), _PROBE_BATCH_SIZE):
        batch_rows = probe_rows[start : start + _PROBE_BATCH_SIZE]
        batch_mask = owned_mask[start : start + _PROBE_BATCH_SIZE]
        left, right = index.similar(
            batch_rows,
            batch_mask
            & (count_links | (roots[batch_rows, None] != roots[indexed_rows])),
        )
        np.add.at(link_counts, left, n_copies[right])
        np.add.at(link_counts, right, n_copies[left])
        roots = _merge_trees(roots, left, right)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "doc_id": doc_ids[linked],
            "root": doc_ids[roots[linked]],
            "n_near": link_counts[linked],
        }
    )


class _TileIndex:
    """A tile's shingle sets, with an R-tree over the count vectors of ``indexed_rows``."""

    def __init__(
        self, tile: pa.Table, indexed_rows: np.ndarray, threshold: Fraction
    ) -> None:
        shingles, offsets = unpack(tile["shingles"], np.uint64)
        self._points = count_vectors(shingles, offsets)
        self._sizes = np.diff(offsets)
        self._tree = CountTree(self._points[indexed_rows])
        self._overlaps = Overlaps(shingles, offsets)
        self._indexed = indexed_rows
        self._threshold = threshold

    def similar(
        self, probe_rows: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe row, indexed row) pairs in ``pair_mask`` that meet the similarity threshold."""
        probe_indices, point_indices = self._tree.search(
            self._points[probe_rows], pair_mask, self._threshold
        )
        left = probe_rows[probe_indices]
        right = self._indexed[point_indices]
        overlap = self._overlaps.between(left, right)
        is_match = is_similar(
            overlap, self._sizes[left] + self._sizes[right] - overlap, self._threshold
        )
        return left[is_match], right[is_match]


def _owned_pair_mask(
    tile: pa.Table, probe_rows: np.ndarray, indexed_rows: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs this tile owns. Each pair is compared once, in its first shared neighbourhood."""
    owned_mask = (probe_rows[:, None] < indexed_rows) | (
        not np.array_equal(probe_rows, indexed_rows)
    )
    anchor_lists = tile["earlier_anchors"].combine_chunks()
    anchors, anchor_indices = np.unique(
        anchor_lists.flatten().to_numpy(), return_inverse=True
    )
    bitmaps = np.zeros((-(-len(anchors) // 8), len(tile)), np.uint8)
    np.bitwise_or.at(
        bitmaps,
        (anchor_indices // 8, anchor_lists.value_parent_indices().to_numpy()),
        (1 << anchor_indices % 8).astype(np.uint8),
    )
    for bits in bitmaps:
        affected = np.flatnonzero(bits[probe_rows])
        owned_mask[affected] &= (
            bits[probe_rows[affected], None] & bits[indexed_rows] == 0
        )
    return owned_mask


def _merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components with union-find, using the smallest row index as the root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
