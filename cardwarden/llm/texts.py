"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardwarden.llm.arrays import mix64, segment_sums, unpack

SPACE = ord(" ")

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)
ALPHANUMERIC_TRANSLATION = make_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, each terminated by a newline. Null texts are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from an Arrow string column."""
        data, bounds = unpack(
            pc.binary_join_element_wise(
                column.cast(pa.string()).fill_null(""), "", "\n"
            ),
            np.uint8,
        )
        return cls(data.tobytes(), bounds)

    def word_counts(self) -> np.ndarray:
        """Count each text's words, delimited by ASCII whitespace. This is cheaper than splitting the texts."""
        data = np.frombuffer(self.data, np.uint8)
        is_whitespace = (data == SPACE) | (data >= ord("\t")) & (data <= ord("\r"))
        return segment_sums(np.roll(is_whitespace, 1) > is_whitespace, self.bounds)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within the containing text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.bounds[
            np.searchsorted(self.bounds, byte_offsets, "right") - 1
        ]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation: bytes) -> Self:
        """Normalise the texts with a table from ``make_translation_table`` and split on its separators."""
        data = texts.data.translate(translation)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word, inclusive, to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, vectorized across ranges, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        n_remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(n_remaining, 8)]
        )
        pending = pending[n_remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, indexed by its first word. Windows may cross text boundaries."""
    n_windows = max(0, len(word_hashes) - width + 1)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_windows]
    return hashes
