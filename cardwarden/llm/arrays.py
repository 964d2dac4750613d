"""Ragged arrays in NumPy: many lists stored as a flat array of values and an array of offsets.

List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Packing a list into a binary column lets it be shuffled as a single
value, which is much cheaper than one row per element.
"""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to 0, and ``True`` counts as 1."""
    totals = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the non-empty buckets, and their offsets in that order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return order, buckets[order[offsets[:-1]]].astype(np.int64), offsets


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged array into a binary column with one value per list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by ``pack``, or the bytes of a string column without nulls, into values and offsets."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode lists of mostly small, non-negative integers as varints: seven data bits and a high continuation bit per byte."""
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(lengths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    write_idx = byte_offsets[:-1]
    while len(write_idx):
        has_more = values > 127
        packed[write_idx] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        write_idx = write_idx[has_more] + 1
        values = values[has_more] >> 7
    return pack(packed, byte_offsets[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column created by ``pack_varints`` into values and offsets."""
    packed, byte_offsets = unpack(column, np.uint8)
    ends = np.flatnonzero(packed < 128)
    values = packed[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(lengths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | packed[ends[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[lengths[pending] > bytes_read]
    return values, np.searchsorted(ends, byte_offsets)


class HashSet:
    """Sorted 64-bit hashes, with a prefilter on their leading bits that rejects most misses in one lookup."""

    SLOTS_PER_HASH = 16

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        prefix_bits = max(
            16, (len(sorted_hashes) * self.SLOTS_PER_HASH).bit_length() - 1
        )
        self._hashes = sorted_hashes
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._slots(sorted_hashes)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the query hashes found in the set, and the index of each one's first match."""
        candidates = np.flatnonzero(self._occupied[self._slots(queries)])
        match_idx = np.searchsorted(self._hashes, queries[candidates]).clip(
            max=len(self._hashes) - 1
        )
        found = self._hashes[match_idx] == queries[candidates]
        return candidates[found], match_idx[found]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
