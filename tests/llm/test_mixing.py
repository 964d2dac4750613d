"""Test water-filling allocation against exact fractions, and sampling against the per-source targets."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from cardwarden.llm import queries
from cardwarden.llm.mixing import (
    Mix,
    assign_cyclic_weights,
    allocate_budget,
    add_word_counts,
)
from tests.builders import settings
from tests.llm.corpus import (
    BLANK_TEXTS,
    NO_BROADCAST_SETTINGS,
    make_documents_df,
    add_conflicting_columns,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def brute_force_allocation(
    sizes: dict, weights: dict, budget: int, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, capping one source at a time and redistributing the remainder."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        budget_per_weight = Fraction(budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: float(budget_per_weight * weights[source])
                for source in uncapped
            }
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
    return targets


@pytest.fixture(scope="module")
def uneven(spark):
    rng = Random(0)
    counts = {"hot": 3000, "B": 400, "a": 60, "é": 2, "": 500, None: 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.paretovariate(1.5) * 20))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "void", 0), (-2, "void", None), (None, "hot", 5), rows[0]]
    return add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SIZE_SCHEMA),
        "draw",
        "target",
        "lot",
        "source_key",
    )


@pytest.mark.parametrize("budget", [0, 1000, 2500, 10_000])
def test_redistributes_budget_until_no_source_exceeds_its_cap(spark, budget):
    sizes = {"a": 10, "b": 70, "c": 0, "d": 150, "e": 1000}
    weights = {"a": 3, "b": 2, "c": 1, "d": 3, "e": 1}
    rows = [(source, sizes[source], float(weights[source])) for source in sizes]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    targets = dict(
        allocate_budget(sources_df, budget, 3).select("source", "target").collect()
    )
    assert targets == pytest.approx(brute_force_allocation(sizes, weights, budget))


def test_each_source_is_within_half_a_document_of_its_target(spark, uneven):
    weights_df = assign_cyclic_weights(uneven, (1, 2, 3))
    expected_weights = {"": 1, "B": 2, "a": 3, "hot": 1, "void": 2, "é": 3, None: 1}
    assert dict(weights_df.collect()) == expected_weights
    rows = Mix.plan(uneven, weights_df).with_copies(uneven).collect()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size or 0 for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in brute_force_allocation(
        sizes, expected_weights, sum(sizes.values())
    ).items():
        source_rows, copies = by_source[source], {
            row.copies for row in by_source[source]
        }
        size_error = abs(
            sum((row.size or 0) * row.copies for row in source_rows) - target
        )
        assert (
            source_rows[0].target == pytest.approx(target)
            and source_rows[0].source_size == sizes[source]
        )
        assert (
            size_error <= max(row.size or 0 for row in source_rows) / 2
            and size_error <= 0.01 * target
        )
        assert max(copies) - min(copies) <= 1 and max(copies) <= 3

    with settings(spark, NO_BROADCAST_SETTINGS):
        repartitioned_df = uneven.repartition(7)
        assert Counter(
            Mix.plan(repartitioned_df, weights_df)
            .with_copies(repartitioned_df)
            .collect()
        ) == Counter(rows)
    assert Counter(
        Mix.plan(uneven, weights_df, seed=1).with_copies(uneven).collect()
    ) != Counter(rows)


def test_mixed_corpus_has_one_row_per_copy(spark):
    sizes_df = spark.createDataFrame(
        [(1, "small", 10), (2, "unweighted", 90), (3, "negative", 5)],
        DOCUMENT_SIZE_SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("small", 1.0), ("small", 1.0), ("negative", -1.0), ("absent", 1.0)],
        WEIGHT_SCHEMA,
    )
    docs_df = add_conflicting_columns(
        sizes_df.union(spark.createDataFrame([(4, "new", 1)], DOCUMENT_SIZE_SCHEMA)),
        "copies",
        "epoch",
    )
    mixed_df = Mix.plan(sizes_df, weights_df, max_epochs=2).sample(docs_df)
    assert sorted(mixed_df.collect()) == [
        (1, "small", 10, "copies", 1),
        (1, "small", 10, "copies", 2),
    ]


def test_word_counts_split_on_ascii_whitespace(spark):
    sizes_df = add_word_counts(
        add_conflicting_columns(
            make_documents_df(spark, [*BLANK_TEXTS, "a\vb c ", "ka " * 500_000]), "size"
        )
    )
    assert [row.size for row in sorted(sizes_df.collect())] == [0, 0, 0, 2, 500_000]


def test_mix_planning_returns_sizes_but_no_text_from_python_workers(spark, monkeypatch):
    rng, output_types = Random(0), []
    # Synthetic texts made of whitespace characters and their adjacent code points.
    texts = [
        None,
        *(
            "".join(rng.choices("\b\t\n\v\f\r\x0e\x1f !\x85\xa0é", k=length))
            for length in range(60)
        ),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "'web' AS source")
    original_map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        output_types.append([field.dataType.simpleString() for field in schema])
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    _, sizes_df = queries.plan_source_mix(docs_df)
    assert [row.size for row in sorted(sizes_df.collect())] == [
        len(re.findall("[^ \t-\r]+", text or "")) for text in texts
    ]
    assert output_types == [["bigint", "string", "bigint"]]


def test_empty_corpus_yields_empty_mix(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SIZE_SCHEMA)
    assert (
        Mix.plan(empty_df, assign_cyclic_weights(empty_df, (1, 2, 3)))
        .sample(empty_df)
        .count()
        == 0
    )


def test_source_mix_uses_corpus_word_count_as_budget(spark, sample_data):
    rows = queries.source_mix(spark, sample_data).collect()
    sizes = dict(sorted({row.source: row.source_size for row in rows}.items()))
    weights = {source: 1 + position % 3 for position, source in enumerate(sizes)}
    for source, target in brute_force_allocation(
        sizes, weights, sum(row.size for row in rows)
    ).items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.02
        )
