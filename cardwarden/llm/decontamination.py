"""Detect benchmark contamination in training documents using a broadcast hash set of the benchmark's word n-grams.

Documents and benchmark items share the same normalisation: A-Z is lower-cased, and non-alphanumeric ASCII characters
are word delimiters. Each document window is hashed and looked up in the set, and each hit is verified against the
benchmark text, so hash collisions cannot cause false positives. The scan does not shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.llm.arrays import (
    HashSet,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from cardwarden.llm.frames import (
    annotate,
    join_lookup,
    max_broadcast_bytes,
    wrap_in_struct,
)
from cardwarden.llm.spans import replace_spans, rewrite_texts
from cardwarden.llm.texts import ALPHANUMERIC_TRANSLATION, Texts, Words, window_hashes
from cardwarden.plans.scratch import materialize, create_scratch_folder
from cardwarden.schemas import to_ddl

WINDOW_WORDS = 10

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_CONTAMINATION_SCHEMA = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": _SPANS_TYPE,
}
_ACCUMULATED_COLUMNS = ("item_ids", "spans")
_DIGEST = "unhex(sha2(make_valid_utf8(string(text)), 256)) AS digest"

# Index size per item: its text, plus 20 bytes per word, since each word can start a window.
_ESTIMATED_INDEX_BYTES = (
    r"octet_length(text) + 20L * regexp_count(text, r'[\p{Alnum}\P{ASCII}]+') + 1"
)
_MIN_PART_BYTES = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Items are split into sliding windows of ``window_words`` words; a shorter item is a single window. A document word
    is a hit if it is part of a matching window. Adds ``n_words``, ``n_hit``, ``item_ids`` (the matching items, as
    sorted strings) and ``spans`` (runs of consecutive hits, in both code points and words).

    Null and empty texts have no words, on either side. Items with a null id produce hits but are omitted from
    ``item_ids``, and duplicate ids are listed once. Returns one row per input row, including duplicates. An empty
    benchmark matches nothing. A benchmark too large to broadcast is split into parts, each requiring a pass over the
    documents that stores only its hits.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "make_valid_utf8(string(text)) AS text"
    ).distinct()
    index_bytes = items.selectExpr(
        f"coalesce(sum({_ESTIMATED_INDEX_BYTES}), 1)"
    ).first()[0]
    n_parts = math.ceil(index_bytes / max(_MIN_PART_BYTES, max_broadcast_bytes(docs)))

    def scan(df: DataFrame, part: int) -> DataFrame:
        index = _WindowIndex.of(
            items.filter(
                f"pmod(xxhash64(item_id, text), {n_parts}) = {part}"
            ).toArrow(),
            window_words,
        )
        scanner = _ContaminationScanner(
            docs.sparkSession.sparkContext.broadcast(vars(index))
        )
        return annotate(
            df, ["text", *_ACCUMULATED_COLUMNS], to_ddl(_CONTAMINATION_SCHEMA), scanner
        )

    empty_arrays = {
        name: f"CAST(array() AS {_CONTAMINATION_SCHEMA[name]})"
        for name in _ACCUMULATED_COLUMNS
    }
    if n_parts == 1:
        return scan(extend(docs, **empty_arrays), 0)

    texts = extend(docs.select("text"), **empty_arrays)
    hits_path = create_scratch_folder(docs.sparkSession, "hits")
    for part in range(1, n_parts):
        part_hits = (
            scan(texts, part)
            .filter("n_hit > 0")
            .selectExpr(_DIGEST, *_ACCUMULATED_COLUMNS)
        )
        part_hits.distinct().write.parquet(f"{hits_path}/part={part}")
    prior_hits = docs.sparkSession.read.parquet(hits_path).groupBy("digest")
    prior_hits = materialize(
        prior_hits.agg(
            *aliased_columns(
                **{
                    name: f"flatten(collect_list({name}))"
                    for name in _ACCUMULATED_COLUMNS
                }
            )
        ),
        "hits",
    )
    prior_exprs = [
        f"coalesce({name}, {default}) AS {name}"
        for name, default in empty_arrays.items()
    ]
    joined = join_lookup(
        wrap_in_struct(docs.drop(*_ACCUMULATED_COLUMNS), _DIGEST),
        prior_hits,
        ["digest"],
        spread_by="to_json(doc)",
        how="left",
    )
    return scan(joined.selectExpr("doc.*", *prior_exprs), 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_share: float = 0.0,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``. Documents with no words are kept."""
    annotated = find_contamination(
        wrap_in_struct(docs, "text"), benchmark, window_words
    )
    return annotated.filter(col("n_hit") <= max_hit_share * col("n_words")).select(
        "doc.*"
    )


def redact_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    replacement: str = "",
) -> DataFrame:
    """Replace contaminated spans in ``text`` with ``replacement``, preserving all rows and all other columns."""

    def redact_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
        ranges = [
            [(span["start"], span["end"]) for span in doc_spans]
            for doc_spans in spans.to_pylist()
        ]
        return [replace_spans(texts, ranges, replacement)]

    def rewrite(df: DataFrame) -> DataFrame:
        return annotate(
            find_contamination(df, benchmark, window_words),
            ["text", "spans"],
            "text string",
            redact_spans,
        )

    return rewrite_texts(docs, rewrite)


@dataclass(frozen=True)
class _WindowIndex:
    """Index of benchmark windows, sorted by hash. Each is ``data[start:end]`` and maps to one of the ``item_ids``."""

    data: bytes
    widths: list[int]
    item_ids: list[str | None]
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window_words: int) -> Self:
        words = Words.of(
            Texts.of(table["text"].combine_chunks()), ALPHANUMERIC_TRANSLATION
        )
        item_indices = parent_indices(words.bounds)
        word_hashes = words.hashes()
        window_widths = np.minimum(np.diff(words.bounds), window_words)[item_indices]
        first_words = np.flatnonzero(words.remaining() >= window_widths)
        widths = np.unique(window_widths).tolist()
        hashes = np.zeros(len(first_words), np.uint64)
        for width in widths:
            mask = window_widths[first_words] == width
            hashes[mask] = window_hashes(word_hashes, width)[first_words[mask]]
        order = np.argsort(hashes)
        first_words = first_words[order]
        locations = (
            words.starts[first_words],
            words.ends[first_words + window_widths[first_words] - 1],
            item_indices[first_words],
        )
        return cls(
            words.data,
            widths,
            table["item_id"].to_pylist(),
            hashes[order],
            *np.array(locations, np.int32),
        )

    def items_with(self, words: list[bytes], entry: int) -> set[str | None]:
        """Return the item ids of the windows that share the hash of ``entry`` and match ``words`` exactly."""
        candidates = range(
            entry, np.searchsorted(self.hashes, self.hashes[entry], "right")
        )
        matches = (
            i
            for i in candidates
            if self.data[self.starts[i] : self.ends[i]].split() == words
        )
        return {self.item_ids[self.items[i]] for i in matches}


class _ContaminationScanner:
    """Scans texts against one broadcast window index and merges the hits with those from previous passes."""

    def __init__(self, broadcast_index: Broadcast) -> None:
        self._shared = broadcast_index
        self._windows: _WindowIndex | None = None
        self._hash_set: HashSet | None = None

    def __call__(
        self, column: pa.Array, prior_ids: pa.ListArray, prior_spans: pa.ListArray
    ) -> list:
        texts = Texts.of(column)
        words = Words.of(texts, ALPHANUMERIC_TRANSLATION)
        item_ids = [set(ids) for ids in prior_ids.to_pylist()]
        is_hit = np.zeros(len(words.starts), bool)
        flat_spans = prior_spans.flatten()
        first_words = (
            words.bounds[prior_spans.value_parent_indices()]
            + flat_spans.field("first_word").to_numpy()
        )
        is_hit[concat_ranges(first_words, flat_spans.field("n_words").to_numpy())] = (
            True
        )

        text_indices = parent_indices(words.bounds)
        for match_starts, width, ids in self._verified_hits(words):
            for start in match_starts:
                is_hit[start : start + width] = True
            for text_index in set(text_indices[match_starts].tolist()):
                item_ids[text_index] |= ids
        sorted_ids = [sorted(ids - {None}) for ids in item_ids]
        return [
            np.diff(words.bounds),
            segment_sums(is_hit, words.bounds),
            sorted_ids,
            _build_hit_spans(texts, words, is_hit, text_indices),
        ]

    def _verified_hits(self, words: Words) -> Iterator[tuple[list[int], int, set]]:
        """Yield the starting word indices, width and item ids of each distinct matching window."""
        if self._windows is None:
            self._windows = _WindowIndex(**self._shared.value)
            self._hash_set = HashSet(self._windows.hashes)
        word_hashes = words.hashes()
        remaining = words.remaining()
        for width in self._windows.widths:
            first_words, entries = self._hash_set.find(
                window_hashes(word_hashes, width)
            )
            hits = np.stack(
                [
                    first_words,
                    entries,
                    words.starts[first_words],
                    words.ends[first_words + width - 1],
                ],
                axis=1,
            )
            occurrences = defaultdict(list)
            for first_word, entry, start, end in hits[
                remaining[first_words] >= width
            ].tolist():
                occurrences[words.data[start:end], entry].append(first_word)
            for (window, entry), match_starts in occurrences.items():
                if ids := self._windows.items_with(window.split(), entry):
                    yield match_starts, width, ids


def _build_hit_spans(
    texts: Texts, words: Words, is_hit: np.ndarray, text_indices: np.ndarray
) -> pa.ListArray:
    hit_indices = np.flatnonzero(is_hit)
    runs = run_offsets(
        hit_indices - np.arange(len(hit_indices)), text_indices[hit_indices]
    )
    first = hit_indices[runs[:-1]]
    last = hit_indices[runs[1:] - 1]
    start, end = texts.code_points(np.stack([words.starts[first], words.ends[last]]))
    fields = [start, end, first - words.bounds[text_indices[first]], np.diff(runs)]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    return to_list_array(spans, np.searchsorted(first, words.bounds))
