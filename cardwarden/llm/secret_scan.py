"""Detect secrets in documents with a linear-chain conditional random field (CRF).

Viterbi decoding assigns every token a BIO tag (begin, inside or outside a secret) using token shape, neighbouring
words and file type as features. Predicted spans are merged with the matches of a few fixed rules, so the result
always includes everything the rules find. The scan requires no shuffle.
"""

import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.arrays import concat_ranges, run_offsets
from cardwarden.llm.crf import EXAMPLE_SCHEMA, ChainModel, build_example_batch
from cardwarden.llm.frames import annotate, sample_distinct_rows
from cardwarden.llm.secret_examples import augment
from cardwarden.llm.secret_rules import Span, find_rule_spans
from cardwarden.llm.secret_tokens import DIGIT, Tokens
from cardwarden.llm.spans import replace_spans, rewrite_texts
from cardwarden.llm.texts import Texts

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"
REDACTED = "[SECRET]"

# Default limits on training documents and tokens per document. A document's secrets may exceed the token limit.
MAX_TRAINING_DOCUMENTS = 600
MAX_TRAINING_TOKENS = 400

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_CONTEXT_TOKENS = 4
_PLAIN_TOKENS = 40
_L2_PENALTY = 0.1


def train_tagger(
    docs: DataFrame,
    has_labels: bool = False,
    augmented_lines: int = 3_000,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = 0,
    max_tokens: int = MAX_TRAINING_TOKENS,
) -> ChainModel:
    """Train a tagger on a seeded sample of at most ``max_documents`` distinct texts.

    With ``has_labels``, labels come from the ``start`` and ``end`` offsets in the ``spans`` column; otherwise they come
    from the rules. About ``augmented_lines`` lines of synthetic credentials and hard negatives are added to the
    sample to cover formats missing from the labels. A tagger trained on no text predicts no secrets.

    Every secret in a sampled text is included with its context tokens, even if that exceeds ``max_tokens``. The
    remaining budget goes to a seeded sample of the whole text: one random window, then windows around numbers.
    """
    texts = docs.selectExpr(
        "make_valid_utf8(string(text)) AS text", *["spans"] * has_labels
    )
    sampled_texts = sample_distinct_rows(texts, "text", max_documents, seed)
    lines_per_doc = math.ceil(augmented_lines / max(1, sampled_texts.count()))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if has_labels:
                labels = [
                    [(span["start"], span["end"]) for span in doc_spans or []]
                    for doc_spans in batch["spans"].to_pylist()
                ]
            else:
                labels = _to_offsets(find_rule_spans(batch["text"]))
            for text, spans in zip(batch["text"].to_pylist(), labels):
                yield _build_training_sequences(
                    text,
                    spans,
                    lines_per_doc,
                    max_tokens,
                    random.Random(f"{seed} {text}"),
                )

    return ChainModel.fit(
        sampled_texts.mapInArrow(generate_examples, EXAMPLE_SCHEMA),
        n_labels=3,
        l2=_L2_PENALTY,
    )


def find_secrets(
    docs: DataFrame, tagger: ChainModel, whole_matches: bool = False
) -> DataFrame:
    """Scan each text in full and add a ``spans`` column: ``kind``, ``start`` and exclusive ``end`` in code points.

    The kind is a rule name, or ``tagged`` for a predicted span not contained in any rule match. Spans are sorted by
    start, then by rule, with the tagger last. Null and empty texts have no spans. Every input row, including
    duplicates, produces one output row.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the name being assigned.
    """
    return annotate(
        docs,
        ["text"],
        _SPANS_SCHEMA,
        lambda texts: [_scan(texts, tagger, whole_matches)],
    )


def redact_secrets(
    docs: DataFrame, tagger: ChainModel, replacement: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``. Other columns and texts without secrets are unchanged."""

    def redact(texts: pa.Array) -> list[pa.Array]:
        return [replace_spans(texts, _to_offsets(_scan(texts, tagger)), replacement)]

    return rewrite_texts(docs, lambda df: annotate(df, ["text"], "text string", redact))


def _scan(
    texts: pa.Array, tagger: ChainModel, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = find_rule_spans(texts, whole_matches)
    for row, start, end in _predict_spans(Tokens(Texts.of(texts)), tagger):
        spans_by_row[row].append(Span(TAGGED_KIND, start, end))
    return [_merged(spans) if len(spans) > 1 else spans for spans in spans_by_row]


def _to_offsets(spans_by_row: list[list[Span]]) -> list[list[tuple[int, int]]]:
    return [[(span.start, span.end) for span in spans] for spans in spans_by_row]


def _predict_spans(
    tokens: Tokens, tagger: ChainModel
) -> Iterator[tuple[int, int, int]]:
    """Return the text index, start and end of each run of tokens that Viterbi decoding tags as a secret."""
    tags = tagger.decode(tokens.feature_slots(), tokens.line_bounds)
    secret_indices = np.flatnonzero(tags != OUTSIDE)
    line_ids = np.searchsorted(tokens.line_bounds, secret_indices, "right")
    span_offsets = run_offsets(
        secret_indices - np.arange(len(secret_indices)),
        line_ids,
        np.cumsum(tags[secret_indices] == BEGIN),
    )
    first_tokens = secret_indices[span_offsets[:-1]]
    last_tokens = secret_indices[span_offsets[1:] - 1]
    starts, ends = tokens.texts.code_points(
        np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
    ).tolist()
    return zip(
        (np.searchsorted(tokens.text_bounds, first_tokens, "right") - 1).tolist(),
        starts,
        ends,
    )


def _merged(spans: list[Span]) -> list[Span]:
    """Sort rule and tagger spans by start, dropping tagger spans that are already fully covered."""
    merged_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != TAGGED_KIND or span.end > max_end:
            merged_spans.append(span)
            max_end = max(max_end, span.end)
    return merged_spans


def _build_training_sequences(
    text: str,
    spans: list[tuple[int, int]],
    n_lines: int,
    max_tokens: int,
    rng: random.Random,
) -> pa.RecordBatch:
    """Build the most informative sequences: windows around secrets and numbers, a random window and augmented lines."""
    augmented_text, spans = augment(text, spans, n_lines, rng)
    tokens = Tokens(Texts.of(pa.array([augmented_text])))
    starts, ends = tokens.texts.code_points(np.stack([tokens.starts, tokens.ends]))
    tags = np.full(len(starts), OUTSIDE)
    for start, end in sorted(spans, reverse=True):
        span_tags = tags[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ]
        span_tags[:], span_tags[:1] = INSIDE, BEGIN

    n_original = np.searchsorted(starts, len(text))
    secret_context = _get_context_indices(
        np.flatnonzero(tags[:n_original] != OUTSIDE), n_original
    )
    random_window = rng.randrange(max(1, n_original - _PLAIN_TOKENS)) + np.arange(
        min(n_original, _PLAIN_TOKENS)
    )
    digit_indices = np.flatnonzero(tokens.classes[:n_original] & DIGIT > 0)
    np.random.default_rng(rng.getrandbits(64)).shuffle(digit_indices)
    sampled = pd.unique(
        np.concatenate(
            [
                secret_context,
                random_window,
                _get_context_indices(digit_indices, n_original),
            ]
        )
    )[: max(max_tokens, len(secret_context))]
    selected = np.union1d(sampled, np.arange(n_original, len(tags)))
    sequence_offsets = run_offsets(
        selected - np.arange(len(selected)),
        np.searchsorted(tokens.line_bounds, selected, "right"),
    )
    return build_example_batch(
        tokens.feature_slots()[:, selected], tags[selected], sequence_offsets
    )


def _get_context_indices(positions: np.ndarray, n_tokens: int) -> np.ndarray:
    """Return the distinct token indices in the context window of each position, preserving input order."""
    indices = concat_ranges(
        positions - _CONTEXT_TOKENS, np.full(len(positions), 2 * _CONTEXT_TOKENS + 1)
    )
    return pd.unique(indices[(indices >= 0) & (indices < n_tokens)])
