"""Test decontamination against a brute-force comparison of word lists."""

import re
from random import Random

import numpy as np
import pytest

from cardwarden.llm import decontamination, plain_sql, queries
from cardwarden.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from cardwarden.llm.frames import BROADCAST_BYTES_SETTING
from tests.builders import settings
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        width = min(10, len(tokenize(item)))
        windows = {
            tuple(tokenize(item)[i : i + width])
            for i in range(len(tokenize(item)) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def collect_overlaps(df) -> list[tuple]:
    return [
        (row.n_words, row.n_hit, row.item_ids)
        for row in sorted(df.collect(), key=lambda row: row.doc_id)
    ]


@pytest.fixture(scope="module")
def leaky():
    rng = Random(0)
    long_item_words = generate_text(rng, 30).split()
    other_item = generate_text(rng, 12)
    items = [
        (10, " ".join(long_item_words)),
        (9, " ".join(long_item_words[5:17])),
        (9, other_item),
        (2, "Zip, zap!"),
        (None, "x1 y2 z3"),
    ]
    items += [(3, None), (4, "?!"), (5, "zip zap"), (6, "ÉÉ")]
    texts = [
        *BLANK_TEXTS,
        " ".join(long_item_words[:9]),
        " ".join(long_item_words[9:]),
        "zip",
        "zap ZIP_zap",
        "x1-y2\nz3",
        "éé",
    ]
    texts += [other_item, other_item]
    texts += [
        f"{generate_text(rng, 50_000)} {', '.join(long_item_words[3:19])} ka {other_item}"
    ]
    return texts, items


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES_SETTING: "600"}], ids=["one part", "several parts"]
)
def test_overlaps_match_brute_force(spark, leaky, limits):
    texts, items = leaky
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "spans", "N_HIT", "item_ids"
    )
    with settings(spark, limits):
        overlaps_df = find_contamination(
            docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
        )
    assert collect_overlaps(overlaps_df) == [
        brute_force_overlap(text, items) for text in texts
    ]


def test_hash_collisions_cause_no_false_positives(spark, leaky, monkeypatch):
    texts, items = leaky[0][:-1], leaky[1]
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: np.zeros_like(original_window_hashes(*args)),
    )
    overlaps_df = find_contamination(
        make_documents_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert collect_overlaps(overlaps_df) == [
        brute_force_overlap(text, items) for text in texts
    ]


def test_redacts_spans_or_drops_contaminated_documents(spark):
    benchmark_df = spark.createDataFrame([(1, "zip zap")], ITEM_SCHEMA)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, ["é😀 Zip, zap! ka zip zap", "zip ka zap", None]),
        "n_hit",
        "spans",
    )
    redacted_df = redact_contamination(docs_df, benchmark_df, replacement="_")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "é😀 _! ka _",
        "zip ka zap",
        None,
    ]
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df).collect())
        == sorted(docs_df.collect())[1:]
    )
    assert drop_contaminated(docs_df, benchmark_df, max_hit_share=0.7).count() == 3


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, ["zip zap"])
    benchmark_df = spark.createDataFrame([(1, "zip")], ITEM_SCHEMA)
    assert collect_overlaps(find_contamination(docs_df, benchmark_df.limit(0))) == [
        (2, 0, [])
    ]
    assert collect_overlaps(find_contamination(docs_df.limit(0), benchmark_df)) == []


def test_benchmark_overlap_matches_plain_sql_without_shuffle(
    spark, sample_data, capsys
):
    result_df = queries.benchmark_overlap(spark, sample_data)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_sql(result_df, sample_data, plain_sql.BENCHMARK_OVERLAP)
