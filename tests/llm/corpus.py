"""Helpers for building small test corpora. All texts are synthetic."""

import os
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm.frames import BROADCAST_BYTES_SETTING
from cardwarden.plans.hot_keys import MIN_PARTITION_ROWS_SETTING
from tests.compare import assert_same_rows, normalize_rows

# Disable broadcast joins and treat every key as a hot key.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    MIN_PARTITION_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

BLANK_TEXTS = [None, "", " \t\r\n"]

_SYLLABLES = "ka lo mi ne ru sa ti vo é ñu".split()


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to test name collisions with an operator's columns. Each holds its own name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_dir, name)}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert len(expected) and actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))
