"""Test the Jaccard join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardwarden.llm import plain_sql, queries
from cardwarden.llm.count_tree import CountTree, count_vectors
from cardwarden.llm.jaccard import drop_near_duplicates, jaccard_join
from cardwarden.llm.neighbourhoods import assign_neighbourhoods
from cardwarden.llm.shingles import build_shingle_sets
from tests.builders import settings
from tests.llm.corpus import (
    BLANK_TEXTS,
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    generate_words,
)


def brute_force_near_duplicates(
    texts: list, threshold: Fraction, width: int
) -> list[tuple]:
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = [
        [
            b
            for b, other in enumerate(shingle_sets)
            if b != a
            and shingles
            and len(shingles & other) >= threshold * len(shingles | other)
        ]
        for a, shingles in enumerate(shingle_sets)
    ]
    component_ids, previous_ids = list(range(len(texts))), None
    while component_ids != previous_ids:
        component_ids, previous_ids = [
            min(component_ids[b] for b in [a, *neighbours])
            for a, neighbours in enumerate(adjacency)
        ], component_ids
    return [
        (a, len(shingle_sets[a]), component_ids[a], len(adjacency[a]), 1)
        for a in range(len(texts))
    ]


def make_overlapping_texts() -> list:
    """Generate texts with varying degrees of overlap.

    Includes exact duplicates, near duplicates on both sides of the threshold, a chain of overlapping texts,
    and a passage shared by a third of the texts.
    """
    rng = Random(0)
    texts = [
        *BLANK_TEXTS,
        None,
        "ka",
        "KA",
        "ka lo",
        "ka  lo\n",
        "É ka",
        "é ka",
        "ka " * 40,
        "ka " * 9,
    ]
    for n_words, n_copies in (12, 8), (60, 50), (150, 25), (4000, 3):
        original = generate_words(rng, n_words)
        for _ in range(n_copies):
            variant = list(original)
            for _ in range(rng.randint(0, 1 + n_words // 50)):
                variant[rng.randrange(n_words)] = rng.choice(["xa", "xo"])
            texts.append(" ".join(variant))
    chain_words = generate_words(rng, 300)
    passage = generate_text(rng, 40)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 6)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(70)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, spread",
    [
        (Fraction(3, 4), 5, {}),
        (Fraction(3, 4), 5, NO_BROADCAST_SETTINGS),
        (Fraction(1, 2), 2, {}),
    ],
    ids=["defaults", "small tiles and salted shingles", "loose"],
)
def test_components_and_link_counts_match_brute_force(spark, threshold, width, spread):
    texts = make_overlapping_texts()
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "n_shingles", "anchor", "fingerprint"
    )
    join_options = {"block_shingles": 2000, "sample_rate": 0.5} if spread else {}
    with settings(spark, spread):
        assert sorted(
            jaccard_join(docs_df, threshold, width, **join_options).collect()
        ) == brute_force_near_duplicates(texts, threshold, width)


def test_components_match_brute_force_without_link_counting(spark):
    texts = make_overlapping_texts()
    joined_df = jaccard_join(
        make_documents_df(spark, texts), count_links=False, block_shingles=700
    )
    assert sorted(joined_df.drop("n_rows").collect()) == [
        row[:3] for row in brute_force_near_duplicates(texts, Fraction(3, 4), 5)
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(13)]
    joined_df = jaccard_join(
        make_documents_df(
            spark, [" ".join(words[:10]), " ".join(words[:12]), " ".join(words[3:])]
        )
    )
    assert [tuple(row)[1:4] for row in sorted(joined_df.collect())] == [
        (6, 0, 1),
        (8, 0, 1),
        (6, 2, 0),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(Random(1), 90)
    other_text = generate_text(Random(2), 20)
    rows = [
        (5, text),
        (3, f"{text} ka"),
        (3, f"{text} ka"),
        (7, "ka"),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "listed",
        "doc",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (tuple(row)[:2] for row in deduplicated_df.collect()), key=str
    ) == sorted([rows[1], *rows[4:]], key=str)


def test_empty_table_has_no_components(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    hashes, offsets = build_shingle_sets(
        pa.array(
            [
                text
                for text in make_overlapping_texts()
                if text and 50 < len(text) < 2000
            ]
        ),
        5,
    )
    vectors = count_vectors(hashes, offsets)
    sizes = np.diff(offsets)
    max_overlap = np.minimum(vectors[:, None], vectors).sum(axis=2, dtype=int)
    expected = set(
        zip(*np.nonzero(4 * max_overlap >= 3 * (sizes[:, None] + sizes - max_overlap)))
    )
    assert (
        set(
            zip(
                *CountTree(vectors).search(
                    vectors, np.ones(max_overlap.shape, bool), Fraction(3, 4)
                )
            )
        )
        == expected
    )
    assert len(expected) < 0.25 * max_overlap.size


def test_shared_passage_alone_produces_no_candidates(spark):
    rng = Random(3)
    passage = generate_text(rng, 50)
    docs_df = make_documents_df(
        spark, [f"{passage} {generate_text(rng, 50)}" for _ in range(100)]
    )
    assert (
        assign_neighbourhoods(
            docs_df,
            docs_df.selectExpr("doc_id", "96 AS n_shingles"),
            9600,
            5,
            Fraction(3, 4),
        ).count()
        == 0
    )


def test_near_duplicates_matches_plain_sql(spark, sample_data):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_data),
        sample_data,
        plain_sql.NEAR_DUPLICATES,
    )
