"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.llm.arrays import lengths_to_offsets, run_offsets
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.cardwarden.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20

# Text is processed in chunks of about this size to bound a task's arrays and keep them in the CPU cache.
CHUNK_BYTES = 1 << 20

# Each bucket of packed entries must fit in memory. Using many buckets per task balances the load across tasks.
BUCKET_ENTRIES = 1_500_000
MIN_BUCKETS = 128

_ROW_OVERHEAD_BYTES = 16
_PYTHON_ROW_BYTES = 256
_SLICE_ROWS = 500


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``. The row that fills a chunk is included in it whole."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        chunk_offsets = run_offsets(byte_offsets // chunk_bytes)
        yield from map(batch.slice, chunk_offsets[:-1], np.diff(chunk_offsets))


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    added_schema: str,
    func: Callable[..., Sequence],
    chunk_bytes: int = CHUNK_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns declared in the DDL string ``added_schema``, without a shuffle.

    ``func`` receives a chunk of each of ``input_cols`` and returns one array per new column. The first input is a text
    column, in which invalid UTF-8 is replaced. Columns are referenced by position to avoid name collisions.

    Columns in ``drop`` are not sent back from Python. Spark cannot prune that transfer if they are dropped later.
    """
    new_fields = StructType.fromDDL(added_schema)
    new_names = new_fields.names
    new_types = to_arrow_schema(new_fields).types
    names = [name.lower() for name in df.columns]
    input_positions = [names.index(name) for name in input_cols]
    passthrough_positions = [
        position
        for position, name in enumerate(names)
        if name not in (*new_names, *drop)
    ]

    renamed = df.toDF(*(f"_{position}" for position in range(len(names))))
    renamed = renamed.withColumn(
        f"_{input_positions[0]}",
        make_valid_utf8(col(f"_{input_positions[0]}").cast("string")),
    )
    schema = StructType(
        [*(renamed.schema[position] for position in passthrough_positions), *new_fields]
    )
    output_names = schema.names

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, input_positions[0], chunk_bytes):
            new_columns = map(
                pa.array, func(*map(chunk.column, input_positions)), new_types
            )
            yield pa.record_batch(
                [*map(chunk.column, passthrough_positions), *new_columns],
                names=output_names,
            )

    return renamed.mapInArrow(add_columns, schema).toDF(
        *(df.columns[position] for position in passthrough_positions), *new_names
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    payload_col: str | None = None,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, for work that cannot be vectorised, such as file I/O.

    Output batches are bounded by row count and by the byte size of ``payload_col``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _SLICE_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _SLICE_ROWS)
        )
        pending, n_bytes = [], 0
        for row in transform(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            pending.append(row)
            n_bytes += _PYTHON_ROW_BYTES + len(row.get(payload_col) or "")
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, n_bytes = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialized lookup table with one row per join key.

    The lookup table is broadcast if its estimated size is within the limit, which avoids shuffling wide rows.
    Otherwise both sides are shuffled, and hot keys are salted using ``spread_by``.
    """
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(name, dtype) for name, dtype in lookup.dtypes
    )
    n_bytes = lookup.selectExpr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_bytes_sql}), 0)"
    ).first()[0]
    if n_bytes <= max_broadcast_bytes(df):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_lookup_join(df, lookup, keys, spread_by, how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which must not contain duplicates."""
    return join_lookup(
        wrap_in_struct(docs, "doc_id"), ids.select("doc_id"), ["doc_id"], "doc.text"
    ).select("doc.*")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``, which must not contain duplicates."""
    excluded_ids = ids.selectExpr("doc_id", "true AS listed")
    joined = join_lookup(
        wrap_in_struct(docs, "doc_id"), excluded_ids, ["doc_id"], "doc.text", "left"
    )
    return joined.where("listed IS NULL").select("doc.*")


def sample_distinct_rows(
    df: DataFrame, column: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct, non-empty texts by smallest seeded hash and materialize one row for each.

    Only hashes are shuffled to select the sample, and duplicate texts count once.
    """
    hashed = df.where(f"{column} != ''").selectExpr(
        "struct(*) AS row", f"xxhash64({seed}, {column}) AS draw"
    )
    hash_threshold = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled = (
        hashed.where(col("draw") <= lit(hash_threshold))
        .groupBy("draw")
        .agg(F.max("row").alias("row"))
    )
    return materialize(sampled.select("row.*"), "drawn")


def wrap_in_struct(docs: DataFrame, *exprs: str) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid collisions with temporary columns, and select ``exprs`` with it."""
    return docs.selectExpr("struct(*) AS doc", *exprs)


def max_broadcast_bytes(df: DataFrame) -> int:
    """Return the session's size limit for a single broadcast, in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def bucket_count(n_entries: int) -> int:
    """Return the number of hash buckets to use for ``n_entries`` packed entries."""
    return max(MIN_BUCKETS, math.ceil(n_entries / BUCKET_ENTRIES))


def _estimated_bytes_sql(name: str, dtype: str) -> str:
    """Build a SQL expression that estimates the size of a column value in bytes."""
    if dtype in ("string", "binary"):
        return f"8 + nvl(octet_length({name}), 0)"
    if dtype == "array<bigint>":
        return f"8 + 8L * nvl(array_size({name}), 0)"
    return f"8 + 4L * nvl(octet_length(to_json({name})), 0)" if "<" in dtype else "8"
