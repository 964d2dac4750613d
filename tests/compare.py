"""Compare query results with plain SQL, as multisets of rows."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.sources.dataset import TABLE_SCHEMAS


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a dataset folder."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return database.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, folder: str, statement: str, may_be_empty: bool = False
) -> None:
    actual = result.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert _normalize_type(got.type) == _normalize_type(
            wanted.type
        ), f"{got.name} is {got.type}, expected {wanted.type}"
    assert (
        len(expected) or may_be_empty
    ), "the statement gives no rows, so nothing would be compared"
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Rows as tuples, with timestamps as epoch microseconds so that time zones play no part."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected) -> None:
    """Doubles may differ in their last digits; everything else must be equal."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_type(column_type: pa.DataType) -> str:
    """A type without what the two engines choose differently: DuckDB sums integers in 128 bits, for instance."""
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    if pa.types.is_integer(column_type) or pa.types.is_decimal(column_type):
        return f"exact to {getattr(column_type, 'scale', 0)} places"
    return (
        "instant"
        if pa.types.is_timestamp(column_type) and column_type.tz
        else str(column_type)
    )


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """The last digits of doubles only break ties, so that rounding cannot reorder rows that differ otherwise."""
    rough = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else str(value)
        for value in row
    ]
    return rough, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
