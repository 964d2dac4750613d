"""Test top-k search against a brute-force implementation."""

from collections import Counter
from random import Random

import pytest

from cardwarden.llm import plain_sql, queries
from cardwarden.llm.search import quantize, top_k
from tests.llm.corpus import assert_matches_sql, add_conflicting_columns

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    def to_vector(row: tuple) -> Counter:
        term_weights = Counter()
        for term, weight in zip(row[1], row[2]):
            term_weights[term] += weight
        return term_weights

    results = []
    for query in query_rows:
        candidates = [
            row for row in corpus_rows if not (exclude_self and row[0] == query[0])
        ]
        scores = [
            (
                sum(w * to_vector(row)[term] for term, w in to_vector(query).items()),
                row[0],
            )
            for row in candidates
        ]
        ranked = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query[0], rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "n_terms, largest, exclude_own", [(6, 2, True), (300, 2**25, False)]
)
def test_blocked_and_sharded_search_matches_brute_force(
    spark, n_terms, largest, exclude_own
):
    rng, rows = Random(0), []
    for vec_id in range(-10, 140):
        terms = rng.choices(range(n_terms), k=rng.randint(0, 6))
        rows.append((vec_id, terms, [rng.randint(-largest, largest) for _ in terms]))
    rows += [(vec_id, *rows[3][1:]) for vec_id in range(200, 260)] + rows[:2]
    query_rows = rows[:150:7]
    corpus_df = add_conflicting_columns(
        spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA), "score", "shard", "rank"
    )
    result_df = top_k(
        spark.createDataFrame(query_rows * 2, SPARSE_VECTOR_SCHEMA),
        corpus_df,
        4,
        exclude_own,
        block_entries=150,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        query_rows, rows, 4, exclude_own
    )


def test_drops_invalid_vectors_and_keeps_short_vectors(spark):
    vectors = [
        [1.0, -0.001],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf")],
        [0.5],
        [],
    ]
    quantized_df = quantize(
        spark.createDataFrame(
            list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
        )
    )
    assert sorted(quantized_df.collect()) == [
        (0, [0, 1], [256, -1]),
        (5, [0], [128]),
        (6, [], []),
    ]
    assert sorted(
        top_k(quantized_df.filter("vec_id = 0"), quantized_df, 5).collect()
    ) == [(0, 1, 5, 32768), (0, 2, 6, 0)]


def test_scores_are_clamped_to_bigint_range(spark):
    rows = [
        (0, [0], [2**62]),
        (1, [0], [2**62]),
        (2, [0], [-(2**62)]),
        (3, [0], [1]),
        (None, [0], [1]),
        (4, [0], []),
    ]
    vectors_df = spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA)
    results = sorted(top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5).collect())
    assert results == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 2**62), (0, 3, 2, -(2**63))]


def test_returns_no_results_without_queries_or_candidates(spark):
    df = spark.createDataFrame([(0, [1], [1])], SPARSE_VECTOR_SCHEMA)
    assert (
        top_k(df, df.limit(0), 5).count()
        == top_k(df.limit(0), df, 5).count()
        == top_k(df, df, 5).count()
        == 0
    )


def test_nearest_vectors_matches_plain_sql(spark, sample_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_data),
        sample_data,
        plain_sql.NEAREST_VECTORS,
    )
