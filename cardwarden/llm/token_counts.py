"""Count the tokens of a unigram tokenizer (Kudo, 2018) by dynamic programming over a trie of pre-tokens.

Text is split into pre-tokens whose boundaries no vocabulary piece can cross: each is a word with its leading spaces,
or a line feed. The best segmentation of a prefix does not depend on what follows, so each task inserts its distinct
pre-tokens into a trie and computes one Viterbi score per node, however many pre-tokens share it. A pre-token's
terminal node stores its token count, and a document's count is the sum over its pre-tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cardwarden.functions.columns import aliased_columns
from cardwarden.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    segment_sums,
    unpack,
)
from cardwarden.llm.frames import annotate, chunk_batches
from cardwarden.llm.texts import SPACE

# Approximate maximum size of the sorted pre-tokens in one trie. Bounds task memory without affecting the counts.
TRIE_BYTES = 500_000

# Natural-log probability penalty for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0

_SPACE_MARKER = "▁"
_LINE_FEED = ord("\n")
_CODE_POINT_BITS = 21
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
_CHUNK_BYTES = 12 << 20
_NODE_BATCH_SIZE = 8_192
_COUNTS_SCHEMA = "n_pretokens bigint, n_tokens bigint, log_probability double"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log-probabilities keyed by piece. Pieces use plain spaces rather than the SentencePiece space marker.

    An out-of-vocabulary character counts as one token per byte with ``byte_fallback``, and as one token otherwise.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load a SentencePiece model file. The caller must apply any Unicode normalisation that the model expects.

        A unigram model provides log-probabilities directly. A BPE model's scores are merge ranks, which are converted
        to log-probabilities using Zipf's law, so the resulting counts only approximate true BPE token counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = (
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ") for piece_id in ids
        )
        return cls(
            dict(zip(pieces, scores.tolist())),
            any(map(model.is_byte, range(len(model)))),
        )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Add ``n_pretokens``, plus the ``n_tokens`` and ``log_probability`` of each full text's best segmentation.

    A space is prepended to the text, as in SentencePiece. Ties go to the segmentation with the longer last piece.
    Null or empty text has no tokens and log-probability 0. Returns one row per input row, including duplicates,
    without a shuffle.
    """
    segmenter = Segmenter(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        pretokens, offsets = _pretokenize(texts)
        encoded = pretokens.dictionary_encode()
        distinct = pa.record_batch(
            {"text": encoded.dictionary, "number": np.arange(len(encoded.dictionary))}
        )
        scores = np.zeros(len(distinct))
        counts = np.zeros(len(distinct), np.int64)
        for chunk in chunk_batches([distinct.sort_by("text")], "text", trie_bytes):
            trie, ids = Trie(chunk["text"]), chunk["number"].to_numpy()
            scores[ids], counts[ids] = (
                values[trie.terminals] for values in segmenter.forward(trie)
            )
        indices = encoded.indices.to_numpy()
        return [
            np.diff(offsets),
            segment_sums(counts[indices], offsets),
            segment_sums(scores[indices], offsets),
        ]

    return annotate(docs, ["text"], _COUNTS_SCHEMA, count_batch, _CHUNK_BYTES)


def aggregate_token_counts(
    token_counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate ``count_tokens`` output by group. ``fertility`` is tokens per pre-token, or null without pre-tokens."""
    return token_counts.groupBy(*group_by).agg(
        *aliased_columns(n_documents="count(*)", n_tokens="sum(n_tokens)"),
        *aliased_columns(fertility="try_divide(sum(n_tokens), sum(n_pretokens))"),
    )


class Trie:
    """An array-backed trie of distinct, non-empty strings. Node 0 is the root, and nodes are ordered by depth."""

    def __init__(self, sorted_strings: pa.Array) -> None:
        lengths = pc.utf8_length(sorted_strings).to_numpy()
        n_strings = max(1, len(sorted_strings))
        chars = np.frombuffer(
            unpack(sorted_strings, np.uint8)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        offsets = lengths_to_offsets(lengths)

        # The predecessor has the longest common prefix of any earlier string, so new nodes start at the first mismatch.
        prev_indices = np.arange(len(chars)) - np.repeat(
            np.append(0, lengths[:-1])[: len(lengths)], lengths
        )
        mismatches = np.flatnonzero(
            (chars != chars[prev_indices])
            | (prev_indices >= np.repeat(offsets[:-1], lengths))
        )
        n_shared = mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1]
        depths = concat_ranges(n_shared + 1, lengths - n_shared)
        n_new = lengths - n_shared
        node_keys = np.sort(
            np.append(0, depths * n_strings + np.repeat(np.arange(len(lengths)), n_new))
        )

        self.depths, string_ids = np.divmod(node_keys, n_strings)
        self.characters = np.append(
            0, chars[offsets[string_ids[1:]] + self.depths[1:] - 1]
        )
        self.parents = np.maximum(
            np.searchsorted(node_keys, node_keys - n_strings, "right") - 1, 0
        )
        self.terminals = np.empty(len(lengths), np.int64)
        terminal_nodes = np.flatnonzero(self.depths[1:] == lengths[string_ids[1:]]) + 1
        self.terminals[string_ids[terminal_nodes]] = terminal_nodes

    def __len__(self) -> int:
        return len(self.parents)


class Segmenter:
    """Viterbi segmenter for a trie of pre-tokens. Vocabulary pieces are stored reversed in a second trie."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        reversed_pieces = sorted(piece[::-1] for piece in vocabulary.scores if piece)
        piece_trie = Trie(pa.array(reversed_pieces, pa.string()))
        self._edges = pd.Index(
            piece_trie.parents[1:] << _CODE_POINT_BITS | piece_trie.characters[1:]
        )
        self._piece_scores = np.full(len(piece_trie), -np.inf)
        self._piece_scores[piece_trie.terminals] = [
            vocabulary.scores[piece[::-1]] for piece in reversed_pieces
        ]
        self._longest_piece = max(1, piece_trie.depths[-1])
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback

    def forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Compute the best segmentation's score and token count for every node's prefix, one trie level at a time."""
        scores = np.zeros(len(trie))
        counts = np.zeros(len(trie), np.int64)
        for batch_start in range(1, len(trie), _NODE_BATCH_SIZE):
            nodes = np.arange(
                batch_start, min(batch_start + _NODE_BATCH_SIZE, len(trie))
            )
            prev_nodes, piece_scores, n_tokens = self._last_pieces(trie, nodes)
            row_starts = np.arange(len(nodes)) * self._longest_piece
            for start, end in pairwise(run_offsets(trie.depths[nodes]).tolist()):
                candidate_scores = (
                    scores[prev_nodes[start:end]] + piece_scores[start:end]
                )
                best = row_starts[start:end] + candidate_scores.argmax(axis=1)
                best_prev = prev_nodes.take(best)
                scores[batch_start + start : batch_start + end] = scores[
                    best_prev
                ] + piece_scores.take(best)
                counts[batch_start + start : batch_start + end] = counts[
                    best_prev
                ] + n_tokens.take(best)
        return scores, counts

    def _last_pieces(
        self, trie: Trie, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the preceding node, score and token count of each node's candidate last pieces, longest first."""
        shape = len(nodes), self._longest_piece
        prev_nodes = np.zeros(shape, np.int64)
        piece_scores = np.full(shape, -np.inf)
        n_tokens = np.ones(shape, np.int8)
        rows = np.arange(len(nodes))
        text_nodes = nodes
        piece_nodes = np.zeros(len(nodes), np.int64)
        for length in range(1, self._longest_piece + 1):
            piece_nodes = (
                self._edges.get_indexer(
                    piece_nodes << _CODE_POINT_BITS | trie.characters[text_nodes]
                )
                + 1
            )
            active = np.flatnonzero((piece_nodes > 0) & (text_nodes > 0))
            rows = rows[active]
            text_nodes = trie.parents[text_nodes[active]]
            piece_nodes = piece_nodes[active]
            prev_nodes[rows, -length], piece_scores[rows, -length] = (
                text_nodes,
                self._piece_scores[piece_nodes],
            )
        unknown = np.flatnonzero(piece_scores[:, -1] == -np.inf)
        prev_nodes[unknown, -1], piece_scores[unknown, -1] = (
            trie.parents[nodes[unknown]],
            self._unknown_score,
        )
        if self._byte_fallback:
            chars = trie.characters[nodes[unknown]]
            n_tokens[unknown, -1] = np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, chars, "right"
            )
        return prev_nodes, piece_scores, n_tokens


def _pretokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the pre-tokens of all texts as a view of one buffer, plus each text's offsets into that array."""
    texts = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), _SPACE_MARKER, " "
    )
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = unpack(texts, np.uint8)
    is_space = data == SPACE
    is_line_feed = data == _LINE_FEED
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1] | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[text_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    return pack(data, pretoken_offsets).view(pa.string()), np.searchsorted(
        pretoken_offsets, text_offsets
    )
