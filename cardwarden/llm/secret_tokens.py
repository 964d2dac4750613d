"""Tokenize texts for the secret tagger and extract token shape, context and file type features.

A token is a run of letters, digits and non-ASCII characters, or one punctuation mark. Each line is one CRF sequence.
"""

import string

import numpy as np

from cardwarden.llm.arrays import parent_indices, segment_sums
from cardwarden.llm.crf import N_SLOTS
from cardwarden.llm.texts import Texts, hash_ranges

LOWER, UPPER, DIGIT, NON_ASCII, NON_HEX, PUNCTUATION = (1 << bit for bit in range(6))
_WORD_CLASS_MASK = LOWER | UPPER | DIGIT | NON_ASCII
_CLASS_MEMBERS = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    NON_ASCII: "".join(map(chr, range(128, 256))),
    NON_HEX: "".join(
        letter for letter in string.ascii_letters if letter not in string.hexdigits
    ),
    PUNCTUATION: string.punctuation,
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, members in _CLASS_MEMBERS.items() if chr(byte) in members)
    for byte in range(256)
)

# Bin edges for token length, character class transitions per token, and file-level token ratios.
_LENGTH_BINS = (2, 3, 5, 8, 12, 16, 20, 28)
_CHANGE_BINS = (1, 2, 4, 7)
_RATIO_BINS = (0.02, 0.2)

_SLOT_SHIFT = 32 - (N_SLOTS - 1).bit_length()


class Tokens:
    """Tokens of a batch of texts as byte ranges, with the token offsets of each text and line."""

    def __init__(self, texts: Texts) -> None:
        self.texts = texts
        self._classes = np.frombuffer(texts.data.translate(_BYTE_CLASSES), np.uint8)
        is_punctuation = self._classes == PUNCTUATION
        in_word = self._classes & _WORD_CLASS_MASK > 0
        self.starts = np.flatnonzero(is_punctuation | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_punctuation | in_word & ~np.roll(in_word, -1)) + 1
        self.classes = np.bitwise_or.reduceat(self._classes, self.starts)
        self.text_bounds = np.searchsorted(self.starts, texts.bounds)
        line_ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
        self.line_bounds = np.unique(
            np.searchsorted(self.starts, np.append(0, line_ends))
        )

    def feature_slots(self) -> np.ndarray:
        """Return hashed feature indices, one row per template. Only the file type feature depends on other lines."""
        is_word = self.classes != PUNCTUATION
        length = _bucketize(self.ends - self.starts, _LENGTH_BINS)
        transitions = _bucketize(self._class_changes(), _CHANGE_BINS)
        first_byte = np.frombuffer(self.texts.data, np.uint8)[self.starts]
        is_adjacent = self.starts == np.roll(self.ends, 1)
        token_type = np.where(is_word, self.classes, first_byte).astype(np.uint32)
        token_shape = (token_type * 2 + is_adjacent) * 4 + np.minimum(transitions, 3)

        field_offsets = np.append(np.flatnonzero(~is_adjacent), len(token_type))
        field_transitions = np.maximum.reduceat(transitions, field_offsets[:-1])
        field_classes = np.bitwise_or.reduceat(
            self.classes, field_offsets[:-1]
        ) & ~np.uint8(PUNCTUATION)
        field_shape = np.repeat(
            field_transitions * 64 + field_classes, np.diff(field_offsets)
        )
        token_hashes = hash_ranges(
            self.texts.data.lower(), self.starts, self.ends
        ).astype(np.uint32)
        prev_word, second_prev_word, next_word = self._neighbouring_words(
            token_hashes, is_word
        )
        context_shapes = [
            _shift_within_groups(token_shape, self.line_bounds, offset)
            for offset in (-1, -2, 1, 2)
        ]

        templates = [
            token_shape,
            token_type * 16 + length,
            transitions * 16 + length,
            field_shape * 2 + is_word,
            token_hashes,
            prev_word * 2 + is_word,
            second_prev_word * 2 + is_word,
            next_word,
            (prev_word * 1024 + context_shapes[0]) * 2 + is_word,
            *(neighbour * 2 + is_word for neighbour in context_shapes),
            context_shapes[2] * 128 + token_type,
            self._file_kinds() * 128 + token_type,
        ]
        slots = np.empty((len(templates), len(token_type)), np.int32)
        for template_id, codes in enumerate(templates):
            slots[template_id] = (
                codes * np.uint32(37) + np.uint32(template_id)
            ) * np.uint32(0x9E3779B1) >> _SLOT_SHIFT
        return slots

    def _class_changes(self) -> np.ndarray:
        """Count each token's transitions between lowercase, uppercase and digits. Random strings have many."""
        char_classes = np.where(
            self._classes == NON_ASCII, LOWER, self._classes & _WORD_CLASS_MASK
        ).astype(np.uint8)
        transitions = np.flatnonzero(
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] > 0)
            & (char_classes[:-1] > 0)
        )
        return np.bincount(
            np.searchsorted(self.starts, transitions, "right") - 1,
            minlength=len(self.starts),
        )

    def _neighbouring_words(
        self, token_hashes: np.ndarray, is_word: np.ndarray
    ) -> list[np.ndarray]:
        """Return each token's previous, second previous and next word hashes, skipping punctuation; 0 if absent."""
        n_prev_words = np.cumsum(is_word) - is_word
        positions = n_prev_words + 2 * (parent_indices(self.line_bounds) + 1)
        padded_hashes = np.zeros(
            len(token_hashes) + 2 * len(self.line_bounds), np.uint32
        )
        padded_hashes[positions[is_word]] = token_hashes[is_word]
        return [
            padded_hashes[positions - 1],
            padded_hashes[positions - 2],
            padded_hashes[positions + is_word],
        ]

    def _file_kinds(self) -> np.ndarray:
        """Return each token's file type code, based on the file's ratios of number, assignment and bracket tokens."""
        first_byte = np.frombuffer(self.texts.data, np.uint8)[self.starts]
        masks = (
            self.classes & DIGIT > 0,
            np.isin(first_byte, list(b"=:")),
            np.isin(first_byte, list(b"{}[]();")),
        )
        n_tokens = np.diff(self.text_bounds)
        file_types = 0
        for mask in masks:
            ratios = segment_sums(mask, self.text_bounds) / np.maximum(n_tokens, 1)
            file_types = file_types * (len(_RATIO_BINS) + 1) + np.searchsorted(
                _RATIO_BINS, ratios
            )
        return np.repeat(file_types.astype(np.uint32), n_tokens)


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    bin_lookup = np.searchsorted(
        bin_edges, np.arange(bin_edges[-1] + 1), "right"
    ).astype(np.uint32)
    return bin_lookup.take(values, mode="clip")


def _shift_within_groups(
    values: np.ndarray, bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return the lead (positive ``offset``) or lag (negative) of each value within its group, or 0 if out of range."""
    for _ in range(abs(offset)):
        values = np.roll(values, -np.sign(offset))
        values[bounds[:-1] if offset < 0 else bounds[1:] - 1] = 0
    return values
