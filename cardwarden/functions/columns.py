"""Helpers for building named columns from SQL expressions.

The library builds expressions as SQL strings. This takes one JVM call per column instead of several per operator,
which matters for streaming jobs that rebuild their query plans for every micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def extend(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def struct_of(**expressions: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in expressions.items())
        + ")"
    )


def first_match(cases: dict[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the first label in ``cases`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def all_matches(cases: dict[str, str]) -> str:
    """Build an array expression containing every label in ``cases`` whose condition is true."""
    elements = ", ".join(
        f"IF({condition}, '{label}', '')" for label, condition in cases.items()
    )
    return f"array_remove(array({elements}), '')"
