"""Validate transactions before scoring.

A transaction is valid if its seven fields are non-null, finite and fit the history table's column types. Nothing else
is checked: unusual amounts, locations and times are left to the detection rules.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, first_match
from cardwarden.functions.numbers import fits_decimal, is_finite
from cardwarden.schemas import EVENT_SCHEMA, STORED_DECIMALS


class InvalidInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def is_sound(field: str) -> str:
    """Return a SQL predicate that checks whether a transaction field can be scored and stored."""
    return (
        fits_decimal(field, *STORED_DECIMALS[field])
        if field in STORED_DECIMALS
        else f"({field} IS NOT NULL)"
    )


def valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the valid transactions without deduplicating them."""
    return transactions.filter(" AND ".join(map(is_sound, EVENT_SCHEMA)))


def check_transactions(transactions: DataFrame) -> DataFrame:
    """Add the first invalid ``field`` and its ``reason`` (missing, not_finite or too_large), both null if valid."""
    error_exprs = {}
    for field in EVENT_SCHEMA:
        cases = {"missing": f"{field} IS NULL"}
        if field in STORED_DECIMALS:
            cases |= {
                "not_finite": f"NOT {is_finite(field)}",
                "too_large": f"NOT {is_sound(field)}",
            }
        error_exprs[field] = first_match(cases)
    invalid_field = first_match(
        {field: f"{expr} IS NOT NULL" for field, expr in error_exprs.items()}
    )
    return extend(
        transactions,
        field=invalid_field,
        reason=f"coalesce({', '.join(error_exprs.values())})",
    )


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows or messages that passed validation, without the error columns."""
    return checked_df.filter("reason IS NULL").drop("field", "reason")


def refused(checked_df: DataFrame) -> DataFrame:
    """Return the rows or messages that failed validation."""
    return checked_df.filter("reason IS NOT NULL")


def reject_where(
    checked_df: DataFrame, condition: str, field: str, reason: str
) -> DataFrame:
    """Mark rows matching a SQL condition as invalid, preserving any existing validation error."""
    return extend(
        checked_df,
        field=f"IF(reason IS NULL AND ({condition}), '{field}', field)",
        reason=f"coalesce(reason, IF({condition}, '{reason}', NULL))",
    )


def raise_if_invalid(checked_df: DataFrame) -> None:
    """Raise ``InvalidInputError`` if any row failed validation."""
    bad_row = refused(checked_df).select("seq", "field", "reason").first()
    if bad_row:
        raise InvalidInputError(
            f"row {bad_row.seq}: {bad_row.field or 'payload'} is {bad_row.reason}"
        )
