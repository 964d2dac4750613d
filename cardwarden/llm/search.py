"""Exact top-k inner product search with term-at-a-time scoring (Turtle and Flood, 1995).

Vectors are sparse rows of ``vec_id``, ``terms`` and integer ``weights``. Queries are partitioned into blocks and the
corpus into shards, both of bounded size, and each (block, shard) pair is processed in one task. The task builds an
inverted index of the shard, accumulates each term's weighted postings into a dense score matrix, and selects the top
k with ``np.partition``. Spark merges the per-shard results. Nothing is broadcast, so the query count is unbounded.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend
from cardwarden.llm.arrays import run_offsets
from cardwarden.plans.sizes import get_shuffle_partitions

# Size limit for a query block or corpus shard, counted as one entry per term plus one per row.
# Each side is replicated once per partition of the other, so partitions are as large as a task can comfortably hold.
MAX_BLOCK_ENTRIES = 2_000_000
# Number of scores accumulated at once, small enough to fit in the CPU cache.
MAX_SCORE_MATRIX_CELLS = 1 << 18
# A term in more than this fraction of a shard's rows is stored as one dense row, reused across its queries.
DENSE_TERM_THRESHOLD = 0.1

_TILE_KEYS = ("block", "shard")
_TOP_K_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to a sparse row: component ``x`` at index ``term`` gets weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Weights saturate at the bigint limits.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    dense = embeddings.filter(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * x)) AS dense"
    )
    terms_expr = "filter(transform(dense, (weight, term) -> IF(weight = 0, -1, term)), term -> term >= 0) AS terms"
    return dense.selectExpr("vec_id", terms_expr, "array_remove(dense, 0L) AS weights")


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. Rows that share no term with a query score 0 and are still ranked, so
    vectors may differ in length or be empty. With ``exclude_self``, rows with the query's id are skipped. Scores
    are exact and saturate at the bigint limits. Rows with a null id, term or weight, or with unequal numbers of terms
    and weights, are dropped. The weights of a term repeated within a row are summed. Duplicate corpus rows
    are separate candidates; queries with the same id share one ranking.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    n_blocks = _get_partition_count(queries, block_entries)
    n_shards = _get_partition_count(corpus, block_entries)
    n_shards = max(
        n_shards, corpus.sparkSession.sparkContext.defaultParallelism // n_blocks
    )
    blocks = extend(
        queries.distinct(),
        block=_hash_partition_expr(n_blocks),
        shard=_explode_partitions_expr(n_shards),
    )
    shards = extend(
        corpus,
        block=_explode_partitions_expr(n_blocks),
        shard=_hash_partition_expr(n_shards),
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k, exclude_self)

    n_tasks = get_shuffle_partitions(corpus.sparkSession)
    blocks, shards = (
        df.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (blocks, shards)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    candidates = blocks.cogroup(shards).applyInArrow(search_tile, _TOP_K_SCHEMA)
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "size(terms) = size(weights) AND NOT exists(concat(terms, weights), value -> value IS NULL)"
    cast_exprs = [
        f"CAST({name} AS array<bigint>) AS {name}" for name in ("terms", "weights")
    ]
    return vectors.selectExpr("bigint(vec_id) AS vec_id", *cast_exprs).filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _get_partition_count(vectors: DataFrame, block_entries: int) -> int:
    return math.ceil(
        vectors.selectExpr("coalesce(sum(size(terms) + 1), 1)").first()[0]
        / block_entries
    )


def _hash_partition_expr(n_partitions: int) -> str:
    return f"pmod(xxhash64(vec_id), {n_partitions})"


def _explode_partitions_expr(n_partitions: int) -> str:
    return f"explode(sequence(0L, {n_partitions - 1}L))"


@dataclass(frozen=True)
class _InvertedIndex:
    """Inverted index of sparse vectors, mapping each term to a posting list of row indices and weights."""

    ids: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table, dtype) -> Self:
        term_lists = table["terms"].combine_chunks()
        order = np.argsort(term_lists.flatten().to_numpy(), kind="stable")
        terms, rows = (
            term_lists.flatten().to_numpy()[order],
            term_lists.value_parent_indices().to_numpy()[order],
        )
        weights = pc.list_flatten(table["weights"]).to_numpy().astype(dtype)[order]
        run_starts = run_offsets(terms, rows)[:-1]
        terms, rows, weights = (
            terms[run_starts],
            rows[run_starts],
            np.add.reduceat(weights, run_starts, dtype=dtype),
        )
        offsets = run_offsets(terms).tolist()
        postings = {
            int(terms[start]): (rows[start:end], weights[start:end])
            for start, end in zip(offsets, offsets[1:])
        }
        return cls(table["vec_id"].to_numpy(), postings)

    def dense_rows(self, dtype) -> dict[int, np.ndarray]:
        """Return the posting lists of frequent terms as dense arrays with one weight per row."""
        frequent_terms = [
            term
            for term, (rows, _) in self.lists.items()
            if len(rows) > DENSE_TERM_THRESHOLD * len(self.ids)
        ]
        dense = dict(
            zip(frequent_terms, np.zeros((len(frequent_terms), len(self.ids)), dtype))
        )
        for term, row in dense.items():
            row[self.lists[term][0]] = self.lists[term][1]
        return dense


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        dtype = _choose_score_dtype(block, shard)
        postings = _InvertedIndex.of(shard, dtype)
        dense_postings = postings.dense_rows(dtype)
        batch_size = max(1, MAX_SCORE_MATRIX_CELLS // len(shard))
        for start in range(0, len(block), batch_size):
            queries = _InvertedIndex.of(block.slice(start, batch_size), dtype)
            scores = _accumulate_scores(queries, postings, dense_postings, dtype)
            results.append(
                _select_top_k(scores, queries.ids, postings.ids, k, exclude_self)
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _choose_score_dtype(block: pa.Table, shard: pa.Table):
    """Return the narrowest dtype that holds every score without overflow."""

    def max_l1_norm(table: pa.Table) -> float:
        weights = table["weights"].combine_chunks()
        abs_weights = np.abs(weights.flatten().to_numpy().astype(float))
        return np.bincount(weights.value_parent_indices().to_numpy(), abs_weights).max(
            initial=1
        )

    upper_bound = max_l1_norm(block) * max_l1_norm(shard)
    return (
        np.int32 if upper_bound < 2**30 else np.int64 if upper_bound < 2**62 else object
    )


def _accumulate_scores(
    queries: _InvertedIndex,
    postings: _InvertedIndex,
    dense_postings: dict[int, np.ndarray],
    dtype,
) -> np.ndarray:
    scores = np.zeros((len(queries.ids), len(postings.ids)), dtype)
    dense_queries = queries.dense_rows(dtype)
    for term in queries.lists.keys() & postings.lists.keys():
        (query_rows, query_weights), (rows, weights) = (
            queries.lists[term],
            postings.lists[term],
        )
        if term in dense_postings and term in dense_queries:
            scores += np.multiply.outer(dense_queries[term], dense_postings[term])
        else:
            scores[np.ix_(query_rows, rows)] += np.multiply.outer(
                query_weights, weights
            )
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if dtype is object
        else scores
    )


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    """Return the query ids, vector ids and scores of each query's top ``k``. Columns must be sorted by vector id."""
    is_candidate = (
        query_ids[:, None] != vec_ids if exclude_self else np.ones(scores.shape, bool)
    )
    scores[~is_candidate] = np.iinfo(scores.dtype).min
    kth = max(0, len(vec_ids) - k)
    rows, cols = np.nonzero(
        (scores >= np.partition(scores, kth, axis=1)[:, kth, None]) & is_candidate
    )
    order = np.lexsort((cols, ~scores[rows, cols], rows))
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return np.stack(
        [
            query_ids[rows[selected]],
            vec_ids[cols[selected]],
            scores[rows[selected], cols[selected]],
        ]
    )
