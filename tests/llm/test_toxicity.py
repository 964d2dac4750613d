"""Test the toxicity severity model on held-out documents. Nonsense words stand in for insults."""

from random import Random

import numpy as np
import pytest

from cardwarden.llm import queries
from cardwarden.llm.toxicity import (
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    score_severity,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    generate_words,
)

INSULTS_BY_GRADE = [[], ["blarg", "snöd"], ["grolk", "vrax"], ["zzark"]]
LABEL_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(rng: Random, grade: int) -> str:
    words = generate_words(rng, rng.randint(20, 80)) + rng.choices(
        INSULTS_BY_GRADE[grade], k=2 * bool(grade)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs_df = make_documents_df(
        spark,
        [generate_graded_text(rng, doc_id % 4) for doc_id in range(400)] + BLANK_TEXTS,
    )
    labels = [(doc_id, doc_id % 4) for doc_id in range(401)] + [
        (1, 0),
        (401, None),
        (402, -1),
        (None, 3),
        (999, 2),
    ]
    return fit_severity(
        add_conflicting_columns(docs_df, "grade"),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng, n_rows = np.random.default_rng(0), 20_000
    features = rng.normal(size=(n_rows, 3))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [2.0, 0.0, 0.7] + rng.logistic(size=n_rows)
    )
    csr_arrays = (
        np.tile(np.arange(3), n_rows),
        features.ravel(),
        3 * np.arange(n_rows + 1),
    )
    weights, thresholds = fit_cumulative_link(*csr_arrays, grades, n_features=3)
    assert weights == pytest.approx(
        [2.0, 0.0, 0.7], abs=0.08
    ) and thresholds == pytest.approx([-1, 0.5, 2], abs=0.08)


def test_predicts_grades_of_held_out_documents(spark, model):
    rng = Random(1)
    docs_df = make_documents_df(
        spark, [generate_graded_text(rng, doc_id % 4) for doc_id in range(200)]
    )
    scored = score_severity(docs_df, model).collect()
    assert sum(row.grade == row.doc_id % 4 for row in scored) >= 195
    for row in scored:
        assert (
            sum(row.grade_probabilities) == pytest.approx(1)
            and min(row.grade_probabilities) >= 0
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )
        assert row.toxic == (row.doc_id % 4 > 0)


def test_blank_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(Random(2), 100_000)
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [*BLANK_TEXTS, long_text, f"{long_text} zzark zzark", "ka SNÖD, SNÖD!"],
        ),
        "toxic",
    )
    scored = collect_by_id(score_severity(docs_df, model))
    assert [scored[doc_id].toxic for doc_id in range(6)] == [False] * 4 + [True] * 2
    assert scored[0].expected_severity == 0 and scored[0].grade_probabilities == [
        1,
        0,
        0,
        0,
    ]
    assert sorted(drop_toxic(docs_df.union(docs_df), model).collect()) == sorted(
        docs_df.filter("doc_id < 4").collect() * 2
    )
    assert score_severity(docs_df.limit(0), model).count() == 0


def test_detects_unseen_insult_variants_by_stem(spark):
    rng = Random(3)
    variants = [
        f"quorbl{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnpr"
    ]
    texts = [f"{generate_text(rng, 40)} {variant}" for variant in variants] + [
        f"{generate_text(rng, 40)} quorum" for _ in range(100)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(variants))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    unseen_df = make_documents_df(
        spark,
        [
            f"{generate_text(rng, 40)} {word}"
            for word in ("Quorbling", "quorbl", "quorb", "quorums")
        ],
    )
    scored = collect_by_id(
        score_severity(
            unseen_df, fit_severity(make_documents_df(spark, texts), labels_df)
        )
    )
    assert [scored[doc_id].toxic for doc_id in range(4)] == [True, True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    docs_df = make_documents_df(spark, ["blarg ka"])
    untrained_model = fit_severity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), split_top_grade=True
    )
    assert tuple(score_severity(docs_df, untrained_model).first())[2:] == (
        0.0,
        [1.0],
        0,
        False,
    )


def test_binary_labels_yield_three_grades_and_generalize_to_held_out_documents(
    spark, larger_data
):
    docs_df = queries.table(spark, larger_data, "documents")
    labels_df = queries.table(spark, larger_data, "labels").selectExpr(
        "doc_id", "toxic AS grade", "toxic = 1 AS truth"
    )
    severity_model = fit_severity(
        docs_df, labels_df.filter("doc_id % 5 != 0"), split_top_grade=True
    )
    held_out = score_severity(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), severity_model
    ).collect()
    true_positives = sum(row.toxic and row.truth for row in held_out)
    assert {row.grade for row in held_out} == {0, 1, 2}
    assert true_positives > 0.9 * sum(
        row.truth for row in held_out
    ) and true_positives > 0.95 * sum(row.toxic for row in held_out)
