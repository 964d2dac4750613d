"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The *target* model is trained on the documents flagged ``in_target``, and the *background* model on all documents. They
share the same vocabulary (built from the target), order and smoothing, and the background counts are scaled to the
target's size. Each order is smoothed towards the next lower one by a Dirichlet prior (MacKay and Peto, 1995). Scoring
is leave-one-out: a document's own counts are excluded so that they cannot leak into its score.

The n-gram tables are never pruned, broadcast or collected. The corpus is split into shards, and each shard's n-gram
counts are pre-aggregated and shuffled to hash buckets. Each bucket sums the counts and returns the totals that each
shard needs. An n-gram is therefore shuffled once per shard, regardless of its frequency.

The vocabulary size is also unbounded. The most frequent words are broadcast as an optimization, and all others are
resolved by the same kind of distributed lookup, against hash buckets of the vocabulary table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from cardwarden.functions.columns import aliased_columns
from cardwarden.llm import arrays
from cardwarden.llm.frames import max_broadcast_bytes, bucket_count, chunk_batches
from cardwarden.llm.texts import WHITESPACE_TRANSLATION, Texts, Words
from cardwarden.plans.scratch import BatchScratch, materialize

SHARD_BYTES = 4 << 20

# Token ids start at 1 so that n-grams of different orders never encode to the same integer.
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3

# Task memory per broadcast word: its hash plus its entry in the hash index.
_WORD_BYTES = 24

_SHARD_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, n_tokens array<bigint>, tokens binary"
_COUNT_SCHEMA = "shard bigint, bucket bigint, target binary, background binary"
_SCORE_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint, n_unknown bigint, "
    "target_entropy double, background_entropy double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains the words that occur at least ``min_count`` times in the target; all others map to a single
    unknown token. ``prior`` is the weight of the next lower order, as a pseudo-count.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 500.0


def cross_entropy_difference(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    per_token: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each row of ``doc_id``, ``text`` and boolean ``in_target``. Lower scores are closer to the target.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. The result has
    ``doc_id``, ``in_target``, ``n_tokens``, ``n_unknown``, ``target_entropy`` and ``background_entropy`` in bits per
    token, and their difference as ``score``. ``per_token`` adds each token's difference as ``token_scores``.

    A text that is null or has no words has no tokens, and null entropies and score. A null ``in_target`` counts as false.
    Each row is a separate document, even if it is a duplicate or has a null id. If the target is empty, all scores are 0.
    """
    corpus = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "coalesce(boolean(in_target), false) AS in_target",
    )
    shards, radix = _tokenize_corpus(corpus, settings.min_count, shard_bytes)
    doc_lengths = shards.selectExpr("inline(arrays_zip(in_target, n_tokens))").where(
        "n_tokens > 0"
    )
    target_tokens, target_texts, all_tokens, all_texts = doc_lengths.selectExpr(
        "sum(IF(in_target, n_tokens, 0))",
        "count_if(in_target)",
        "sum(n_tokens)",
        "count(*)",
    ).first()
    sizes = np.array([target_tokens or 0, all_tokens or 0]), np.array(
        [target_texts, all_texts]
    )
    models = _ModelContext(
        settings,
        radix,
        bucket_count((all_tokens or 0) * max(1, settings.order - 1)),
        *sizes,
        per_token,
    )

    local_counts = shards.mapInArrow(
        partial(_count_shards, models), f"{_COUNT_SCHEMA}, gaps binary, rest binary"
    )
    global_counts = local_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNT_SCHEMA
    )
    cogrouped = shards.groupBy("shard").cogroup(global_counts.groupBy("shard"))
    schema = _SCORE_SCHEMA + ", token_scores array<double>" * per_token
    return cogrouped.applyInArrow(
        lambda shard, totals: _score_shard(models, shard, totals), schema
    )


def _tokenize_corpus(
    corpus: DataFrame, min_count: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the corpus as materialized shards of token ids, and the exclusive upper bound of those ids."""
    with BatchScratch() as scratch:
        vocabulary = scratch.materialize(
            _build_vocabulary(corpus.where("in_target").select("text"), min_count),
            "words",
        )
        n_words, rare_cutoff = _get_vocabulary_stats(
            vocabulary, max_broadcast_bytes(corpus) // _WORD_BYTES
        )
        common_words = vocabulary.where(col("uses") > rare_cutoff).toArrow()
        common_words = common_words.sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )["word"].to_numpy()

        has_rare = len(common_words) < n_words
        encode_fn = partial(
            _encode_shards,
            corpus.sparkSession.sparkContext.broadcast(common_words),
            has_rare,
            shard_bytes,
        )
        shards = corpus.mapInArrow(
            encode_fn, _SHARD_SCHEMA + ", pending binary" * has_rare
        )
        shards = shards.withColumn("shard", monotonically_increasing_id())
        if has_rare:
            unresolved_shards = scratch.materialize(shards, "draft-shards")
            rare_words = vocabulary.where(col("uses") <= rare_cutoff)
            shards = _resolve_rare_words(
                unresolved_shards,
                rare_words,
                range(_FIRST_WORD + len(common_words), _FIRST_WORD + n_words),
            )
        return materialize(shards, "token-shards"), _FIRST_WORD + n_words


def _build_vocabulary(target_docs: DataFrame, min_count: int) -> DataFrame:
    """Return each vocabulary word's hash (``word``) and frequency in the target (``uses``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", SHARD_BYTES):
            hashes, frequencies = np.unique(
                Words.of(Texts.of(chunk["text"]), WHITESPACE_TRANSLATION).hashes(),
                return_counts=True,
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "uses": frequencies})

    counts = (
        target_docs.mapInArrow(count_words, "word bigint, uses bigint")
        .groupBy("word")
        .agg(*aliased_columns(uses="sum(uses)"))
    )
    return counts.where(col("uses") >= min_count)


def _get_vocabulary_stats(vocabulary: DataFrame, max_common: int) -> tuple[int, int]:
    """Return the vocabulary size and the lowest frequency cutoff that at most ``max_common`` words exceed."""
    n_words = rare_cutoff = 0
    for frequency, word_count in sorted(
        vocabulary.groupBy("uses").count().collect(), reverse=True
    ):
        n_words += word_count
        if n_words > max_common:
            rare_cutoff = max(rare_cutoff, frequency)
    return n_words, rare_cutoff


def _encode_shards(
    words: Broadcast,
    has_rare: bool,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of documents, with the texts encoded as token ids.

    If ``has_rare`` is set, ``words`` covers only part of the vocabulary. A chunk's other words are then listed in
    ``pending`` and given temporary ids that follow the broadcast ids, in list order.
    """
    common_index = pd.Index(words.value)
    for chunk in chunk_batches(batches, "text", shard_bytes):
        chunk_words = Words.of(Texts.of(chunk["text"]), WHITESPACE_TRANSLATION)
        hashes = chunk_words.hashes().view(np.int64)
        n_words = np.diff(chunk_words.bounds)
        extra_columns = {}
        rank = common_index.get_indexer(hashes)
        if has_rare:
            pending_indices, pending = pd.factorize(hashes[rank < 0])
            rank[rank < 0] = len(common_index) + pending_indices
            extra_columns["pending"] = arrays.pack(pending, np.array([0, len(pending)]))
        tokens = np.insert(
            np.where(rank < 0, _UNKNOWN, _FIRST_WORD + rank),
            chunk_words.bounds[1:][n_words > 0],
            _END,
        )
        n_tokens = n_words + (n_words > 0)
        per_document = {
            "doc_ids": chunk["doc_id"],
            "in_target": chunk["in_target"],
            "n_tokens": n_tokens,
        }
        row = {
            name: arrays.to_list_array(values, np.array([0, len(chunk)]))
            for name, values in per_document.items()
        }
        yield pa.record_batch(
            {
                **row,
                "tokens": arrays.pack_varints(tokens, np.array([0, len(tokens)])),
                **extra_columns,
            }
        )


def _resolve_rare_words(
    shards: DataFrame, rare_words: DataFrame, token_ids: range
) -> DataFrame:
    """Return the shards with final token ids, assigning ``token_ids`` to ``rare_words`` in (bucket, hash) order."""
    n_buckets = bucket_count(
        len(token_ids)
        + shards.selectExpr("sum(octet_length(pending) DIV 8)").first()[0]
    )
    words_by_bucket = rare_words.selectExpr(
        "word", f"pmod(word, {n_buckets}) AS bucket"
    ).groupBy("bucket")
    sizes = dict(words_by_bucket.count().collect())
    bucket_start_ids = token_ids.start + arrays.lengths_to_offsets(
        [sizes.get(bucket, 0) for bucket in range(n_buckets)]
    )

    key_schema = "shard bigint, bucket bigint"
    requests = shards.select("shard", "pending").mapInArrow(
        partial(_build_lookup_requests, n_buckets), f"{key_schema}, words binary"
    )
    cogrouped = requests.groupBy("bucket").cogroup(words_by_bucket)
    responses = cogrouped.applyInArrow(
        lambda left, right: _lookup_token_ids(bucket_start_ids, left, right),
        f"{key_schema}, numbers binary",
    )
    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda left, right: _remap_shard_tokens(
            token_ids.start, n_buckets, left, right
        ),
        f"{_SHARD_SCHEMA}, shard bigint",
    )


def _build_lookup_requests(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard and bucket, with the shard's pending words that hash to that bucket."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        pending, _ = arrays.unpack(row["pending"], np.int64)
        if len(pending):
            order, buckets, offsets = arrays.group_by_bucket(pending % n_buckets)
            key_columns = {
                "shard": pa.repeat(row["shard"][0], len(buckets)),
                "bucket": buckets,
            }
            yield pa.record_batch(
                key_columns | {"words": arrays.pack(pending[order], offsets)}
            )


def _lookup_token_ids(
    bucket_start_ids: np.ndarray, requests: pa.Table, rare_words: pa.Table
) -> pa.Table:
    """Map the word hashes in each lookup request to token ids."""
    words, offsets = arrays.unpack(requests["words"], np.int64)
    rank = pd.Index(np.sort(rare_words["word"].to_numpy())).get_indexer(words)
    start_ids = np.repeat(
        bucket_start_ids[requests["bucket"].to_numpy()], np.diff(offsets)
    )
    token_ids = arrays.pack_varints(
        np.where(rank < 0, _UNKNOWN, start_ids + rank), offsets
    )
    return requests.select(["shard", "bucket"]).append_column("numbers", token_ids)


def _remap_shard_tokens(
    first_rare_id: int, n_buckets: int, row: pa.Table, responses: pa.Table
) -> pa.Table:
    (tokens, offsets), (pending, _) = arrays.unpack_varints(
        row["tokens"]
    ), arrays.unpack(row["pending"], np.int64)
    if len(pending):
        resolved_ids, (order, _, _) = np.empty_like(pending), arrays.group_by_bucket(
            pending % n_buckets
        )
        resolved_ids[order], _ = arrays.unpack_varints(
            responses.sort_by("bucket")["numbers"]
        )
        is_pending = tokens >= first_rare_id
        tokens[is_pending] = resolved_ids[tokens[is_pending] - first_rare_id]
    shard = row.drop_columns("pending")
    return shard.set_column(
        shard.column_names.index("tokens"),
        "tokens",
        arrays.pack_varints(tokens, offsets),
    )


@dataclass(frozen=True)
class _ModelContext:
    """Model parameters passed to every task. ``n_tokens`` and ``n_texts`` hold the [target, background] totals."""

    settings: NgramSettings
    radix: int
    n_buckets: int
    n_tokens: np.ndarray
    n_texts: np.ndarray
    per_token: bool

    @property
    def n_digits(self) -> int:
        """The number of an n-gram's tokens that fit in one 64-bit integer."""
        return max(
            n for n in range(1, self.settings.order + 1) if self.radix**n < 2**63
        )


class _Shard:
    """A decoded shard and its distinct ``ngrams`` of all orders.

    Each n-gram is a row of one or more integers, with its token ids packed as base-``radix`` digits. The rows are
    sorted. For each order, ``ending`` holds the index of the n-gram that ends at each token.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, models: _ModelContext) -> None:
        self.doc_ids = pc.list_flatten(row["doc_ids"])
        self.in_target = pc.list_flatten(row["in_target"]).to_numpy(
            zero_copy_only=False
        )
        self.bounds = arrays.lengths_to_offsets(
            pc.list_flatten(row["n_tokens"]).to_numpy()
        )
        self.text_of = arrays.parent_indices(self.bounds)
        self.text_starts = np.unique(self.bounds)[:-1]
        self.tokens, _ = arrays.unpack_varints(row["tokens"])

        ngrams_by_order, self.ending = [], []
        ngram = np.zeros(
            (len(self.tokens), math.ceil(models.settings.order / models.n_digits)),
            np.int64,
        )
        lagged_tokens = self.tokens
        for lag in range(models.settings.order):
            column, digit = divmod(lag, models.n_digits)
            ngram[:, -1 - column] += lagged_tokens * models.radix**digit
            values, inverse = _distinct_rows(ngram)
            self.ending.append(inverse + sum(map(len, ngrams_by_order)))
            ngrams_by_order.append(values)
            lagged_tokens = np.roll(lagged_tokens, 1)
            lagged_tokens[self.text_starts] = _END
        self.ngrams = np.concatenate(ngrams_by_order)
        self.sending_order, self.buckets, self.bucket_bounds = arrays.group_by_bucket(
            arrays.mix64(self.ngrams).sum(axis=1) % models.n_buckets
        )


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and inverse indices. A single column is flattened, which sorts much faster."""
    values, inverse = np.unique(
        rows, return_inverse=True, axis=0 if rows.shape[1] > 1 else None
    )
    return values.reshape(-1, rows.shape[1]), inverse.ravel()


def _count_shards(
    models: _ModelContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard and bucket, with the n-grams and their counts.

    The sorted first column of the n-grams is delta-encoded in ``gaps``. Any remaining columns are stored in ``rest``.
    """
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        shard = _Shard(row, models)
        order, offsets, ngram_ids = (
            shard.sending_order,
            shard.bucket_bounds,
            np.stack(shard.ending),
        )
        first = shard.ngrams[order, 0]
        rest = shard.ngrams[order, 1:]
        deltas = np.diff(first, prepend=0)
        deltas[offsets[:-1]] = first[offsets[:-1]]
        value_columns = {
            "target": np.bincount(
                ngram_ids[:, shard.in_target[shard.text_of]].ravel(),
                minlength=len(order),
            )[order],
            "background": np.bincount(ngram_ids.ravel())[order],
            "gaps": deltas,
        }
        key_columns = {
            "shard": pa.repeat(row["shard"][0], len(shard.buckets)),
            "bucket": shard.buckets,
        }
        packed = {
            name: arrays.pack_varints(values, offsets)
            for name, values in value_columns.items()
        }
        yield pa.record_batch(
            key_columns
            | packed
            | {"rest": arrays.pack_varints(rest.ravel(), offsets * rest.shape[1])}
        )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Replace each shard's local n-gram counts with the corpus-wide totals."""
    deltas, offsets = arrays.unpack_varints(bucket["gaps"])
    prefix_sums = np.cumsum(deltas)
    ngram_ids, _ = pd.factorize(
        prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], np.diff(offsets))
    )
    for column in arrays.unpack_varints(bucket["rest"])[0].reshape(len(deltas), -1).T:
        ngram_ids, _ = pd.factorize(ngram_ids * len(deltas) + pd.factorize(column)[0])
    result = bucket.select(["shard", "bucket"])
    for name in ("target", "background"):
        totals = np.bincount(ngram_ids, arrays.unpack_varints(bucket[name])[0]).astype(
            np.int64
        )
        result = result.append_column(
            name, arrays.pack_varints(totals[ngram_ids], offsets)
        )
    return result


def _score_shard(
    models: _ModelContext, row: pa.Table, global_counts: pa.Table
) -> pa.Table:
    shard, global_counts = _Shard(row, models), global_counts.sort_by("bucket")
    totals = np.empty((2, len(shard.ngrams)))
    totals[:, shard.sending_order] = [
        arrays.unpack_varints(global_counts[name])[0]
        for name in ("target", "background")
    ]
    target, background = _token_losses(models, shard, totals)

    n_tokens = np.diff(shard.bounds)
    scores = {
        "doc_id": shard.doc_ids,
        "in_target": shard.in_target,
        "n_tokens": n_tokens,
    }
    scores["n_unknown"] = arrays.segment_sums(shard.tokens == _UNKNOWN, shard.bounds)
    for name, losses in (
        ("target_entropy", target),
        ("background_entropy", background),
        ("score", target - background),
    ):
        scores[name] = pa.array(
            arrays.segment_sums(losses, shard.bounds) / np.maximum(n_tokens, 1),
            mask=n_tokens == 0,
        )
    if models.per_token:
        scores["token_scores"] = arrays.to_list_array(target - background, shard.bounds)
    return pa.table(scores)


def _token_losses(
    models: _ModelContext, shard: _Shard, totals: np.ndarray
) -> np.ndarray:
    """Return each token's leave-one-out log loss, in bits, under the target and background models."""
    is_counted = np.stack(
        [shard.in_target[shard.text_of], np.ones(len(shard.tokens), bool)]
    )
    scale = np.array([[1.0], [models.n_tokens[0] / max(1, models.n_tokens[1])]])
    n_symbols = models.radix - 1

    probabilities, prior = 1 / n_symbols, n_symbols
    context_counts = (
        models.n_tokens[:, None] - is_counted * np.diff(shard.bounds)[shard.text_of]
    )
    for ngram_ids in shard.ending:
        doc_ngram_ids, _ = pd.factorize(shard.text_of * len(shard.ngrams) + ngram_ids)
        ngram_counts = (
            totals[:, ngram_ids]
            - is_counted * np.bincount(doc_ngram_ids)[doc_ngram_ids]
        )
        probabilities = (scale * ngram_counts + prior * probabilities) / (
            scale * context_counts + prior
        )
        context_counts = np.roll(ngram_counts, 1, axis=1)
        prior = models.settings.prior
        context_counts[:, shard.text_starts] = (
            models.n_texts[:, None] - is_counted[:, shard.text_starts]
        )
    return -np.log2(probabilities)
