"""Test the array, tokenization and model helpers against plain Python reference implementations."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import arrays
from cardwarden.llm.crf import ChainModel, NegativeLogLikelihood
from cardwarden.llm.fitting import minimize
from cardwarden.llm.frames import (
    annotate,
    join_lookup,
    chunk_batches,
    sample_distinct_rows,
)
from cardwarden.llm.texts import WHITESPACE_TRANSLATION, Texts, Words
from tests import builders
from tests.llm.corpus import NO_BROADCAST_SETTINGS, make_documents_df

FAST_HYPOTHESIS_SETTINGS = settings(max_examples=60, deadline=None, database=None)


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
def test_varint_packing_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = arrays.lengths_to_offsets([len(sublist) for sublist in lists])
    unpacked, unpacked_offsets = arrays.unpack_varints(
        arrays.pack_varints(values, offsets)
    )
    assert (
        unpacked.tolist() == values.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "A", "é", "\0", " ", "\n", "x" * 31])).map(
            "".join
        )
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(Texts.of(pa.array(texts, pa.string())), WHITESPACE_TRANSLATION)
    expected = [re.findall(r"[^ \n]+", (text or "").lower()) for text in texts]
    assert np.diff(tokenized.bounds).tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), tokenized.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunks_by_byte_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 50, "d"]})
    assert [len(chunk) for chunk in chunk_batches([batch], "text", chunk_bytes=10)] == [
        3,
        1,
        1,
    ]


def test_annotate_replaces_conflicting_columns_and_preserves_unusual_names(spark):
    df = spark.sql(
        "SELECT string(X'61FF') AS TEXT, 1 AS Size, 2 AS `a.b`, 3 AS twin, 4 AS twin, 5 AS _0"
    )
    result_df = annotate(
        df,
        ["text"],
        "size bigint",
        lambda texts: [[len(text) for text in texts.to_pylist()]],
    )
    assert result_df.columns == ["TEXT", "a.b", "twin", "twin", "_0", "size"]
    assert tuple(result_df.first()) == ("a�", 2, 3, 4, 5, 2)


def test_lookup_is_broadcast_only_within_size_limit(spark, capsys):
    df = spark.range(60).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key")
    with builders.settings(spark, NO_BROADCAST_SETTINGS):
        shuffled_df = join_lookup(df, lookup_df, ["key"], "id")
        shuffled_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert shuffled_df.count() == 40
    assert join_lookup(df, lookup_df, ["key"], "id").count() == 40


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, [None, "", *["copied"] * 200, *map(str, range(50))]
    )
    first, second = (
        sorted(sample_distinct_rows(df, "text", 20, seed=1).collect())
        for df in (docs_df, docs_df.repartition(7))
    )
    assert first == second and len({row.text for row in first} - {None, ""}) == 20


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.array([-1.2, 1.0]), 500, 1e-12) == pytest.approx(
        [1, 1], abs=1e-4
    )


def score_path(model: ChainModel, feature_ids: np.ndarray, path: tuple) -> float:
    transition_score = sum(model.transitions[a, b] for a, b in zip(path, path[1:]))
    return (
        model.opening[path[0]]
        + transition_score
        + sum(
            model.weights[feature_ids[:, i], label].sum()
            for i, label in enumerate(path)
        )
    )


@pytest.fixture
def random_chains():
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets([3, 0, 1, 7, 4, 6])
    model = ChainModel(
        rng.normal(size=(7, 3)), rng.normal(size=3), 2 * rng.normal(size=(3, 3))
    )
    chains = [
        slice(start, end) for start, end in zip(offsets, offsets[1:]) if end > start
    ]
    return model, rng.integers(0, 7, (2, offsets[-1])), offsets, chains


@pytest.mark.parametrize("piece_items", [1, 2, 100])
def test_viterbi_finds_highest_scoring_path(random_chains, piece_items):
    model, feature_ids, offsets, chains = random_chains
    labels = model.decode(feature_ids, offsets, piece_items)
    for chain in chains:
        paths = product(range(3), repeat=chain.stop - chain.start)
        assert tuple(labels[chain]) == max(
            paths, key=lambda path: score_path(model, feature_ids[:, chain], path)
        )


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(
    random_chains,
):
    model, feature_ids, offsets, chains = random_chains
    labels = np.arange(offsets[-1]) % 3
    params = np.vstack([model.weights, model.opening, model.transitions]).ravel()
    objective = NegativeLogLikelihood(feature_ids, labels, offsets, n_labels=3, l2=0.0)
    expected_loss = 0.0
    for chain in chains:
        scores = [
            score_path(model, feature_ids[:, chain], path)
            for path in product(range(3), repeat=len(labels[chain]))
        ]
        expected_loss += np.logaddexp.reduce(scores) - score_path(
            model, feature_ids[:, chain], tuple(labels[chain])
        )
    loss, gradient = objective(params)
    numerical_gradient = [
        (objective(params + 1e-6 * step)[0] - loss) / 1e-6
        for step in np.eye(len(params))
    ]
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        numerical_gradient, abs=1e-4
    )
