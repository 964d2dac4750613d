"""Test the corpus pipeline with injected bad documents. The toxic word and the credential are fake."""

from random import Random

import pytest

import corpus_pipeline
from cardwarden.plans.scratch import materialize
from tests.llm.corpus import BLANK_TEXTS, generate_text, add_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = "toxic", "component_id", "spans", "n_hit", "size", "copies", "doc"
TOXIC = set(range(100, 130))
COPY = 200
NEAR_COPY = 201
LEAK = 202
SECRET = 203


def write_tables(spark, data_dir: str, keep: str) -> str:
    rng = Random(0)
    question = generate_text(rng, 15)
    long_text = generate_text(rng, 3_000) + "o" * 1_000_000
    texts = dict(
        enumerate(
            [*BLANK_TEXTS, long_text, *(generate_text(rng, 80) for _ in range(96))]
        )
    )
    texts |= {
        doc_id: f"{generate_text(rng, 30)} blarg {generate_text(rng, 30)} blarg"
        for doc_id in TOXIC
    }
    texts |= {
        COPY: texts[10],
        NEAR_COPY: f"{texts[11]} ka lo",
        LEAK: f"{generate_text(rng, 40)} {question}",
    }
    texts[SECRET] = "ka lo password=hunter2hunter2 mi"
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC)) for doc_id in range(0, 130, 2)] + [
        (1, None, None)
    ]
    tables = {
        "documents": add_conflicting_columns(
            spark.createDataFrame([*rows, rows[20]], DOCUMENT_SCHEMA),
            *CONFLICTING_COLUMNS,
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, question), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.filter(keep).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def after_stage(spark, tmp_path_factory):
    data_dir = write_tables(spark, str(tmp_path_factory.mktemp("corpus")), keep="true")
    results = {
        "start": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return {name: df.collect() for name, df in results.items()}


def test_each_filter_drops_expected_documents_and_leaves_others_unchanged(after_stage):
    previous_rows = after_stage["start"]
    for name, dropped_ids in (
        ("toxicity", TOXIC),
        ("near_duplicates", {COPY, NEAR_COPY}),
        ("decontamination", {LEAK}),
    ):
        assert set(after_stage[name]) == {
            row for row in previous_rows if row.doc_id not in dropped_ids
        }
        assert list(after_stage[name][0].asDict()) == list(previous_rows[0].asDict())
        previous_rows = after_stage[name]
    assert len(previous_rows) == len(set(previous_rows))


def test_redacts_secrets_and_leaves_other_text_unchanged(after_stage):
    (changed_row,) = set(after_stage["secrets"]) - set(after_stage["decontamination"])
    assert (changed_row.doc_id, changed_row.text, changed_row.n_chars) == (
        SECRET,
        "ka lo password=[SECRET] mi",
        26,
    )
    assert len(after_stage["secrets"]) == len(after_stage["decontamination"])


def test_mixing_upsamples_and_downsamples_cleaned_documents(after_stage):
    sampled_rows = {tuple(row)[:-1] for row in after_stage["mixing"]}
    assert set() < sampled_rows < set(after_stage["secrets"])
    assert {row.epoch for row in after_stage["mixing"]} == {1, 2}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, str(tmp_path), keep="false")
        ).count()
        == 0
    )
