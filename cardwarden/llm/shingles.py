"""Represent each text as a set of word shingles, stored as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from cardwarden.llm.arrays import lengths_to_offsets, run_offsets
from cardwarden.llm.texts import WHITESPACE_TRANSLATION, Texts, Words, window_hashes


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and the offsets of each set.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII whitespace, and A-Z is
    lowercased.
    """
    words = Words.of(Texts.of(texts), WHITESPACE_TRANSLATION)
    word_hashes = words.hashes()
    n_words = np.diff(words.bounds)
    hashes = window_hashes(np.pad(word_hashes, (0, width - 1)), width)
    is_shingle_start = words.remaining() >= width
    for length in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        starts = words.bounds[:-1][n_words == length]
        short_text_hashes = word_hashes[(starts[:, None] + np.arange(length)).ravel()]
        hashes[starts], is_shingle_start[starts] = (
            window_hashes(short_text_hashes, length)[::length],
            True,
        )

    hashes = hashes[is_shingle_start]
    offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.zeros(len(hashes) + 1, bool)
    is_first_occurrence[run_offsets(hashes)] = is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set."""
    return [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
