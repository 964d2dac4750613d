"""Range checks, exact means and deterministic pseudorandom numbers. Public functions take and return SQL expressions."""

import math
from decimal import Decimal


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN, relying on Spark ordering NaN above infinity."""
    return f"abs({value}) < double('inf')"


def fits_decimal(value: str, precision: int, scale: int) -> str:
    """Check that a double fits a decimal type after rounding, using a simple range to allow predicate pushdown."""
    bound = _decimal_overflow_bound(precision, scale)
    return f"({value} > -{bound!r}D AND {value} < {bound!r}D)"


def _decimal_overflow_bound(precision: int, scale: int) -> float:
    """Return the smallest positive double whose shortest decimal representation, rounded half up, overflows the type."""
    exact_bound = Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    nearest_double = float(exact_bound)
    return (
        nearest_double
        if Decimal(repr(nearest_double)) >= exact_bound
        else math.nextafter(nearest_double, math.inf)
    )


def fits_after_truncation(value: str, min_value: int, max_value: int) -> str:
    """Check that a double, truncated toward zero, lies between a negative ``min_value`` and a positive ``max_value``."""
    return f"({value} > {min_value - 1}D AND {value} < {max_value + 1}D)"


def to_unscaled_decimal(value: str, precision: int, scale: int) -> str:
    """Return the unscaled integer value of a double cast to a decimal type. The value must fit that type.

    The cast is slow because it converts through a string. Fast paths skip it when the result is unambiguous: for
    small values that are not near a rounding tie, and for values that round-trip exactly at a lower scale.
    """
    scaled = f"({value} * {10**scale}D)"
    at_lower_scale = f"rint({value} * {10 ** (scale - 1)}D)"
    return (
        f"CASE WHEN abs({scaled}) < 1e13 AND abs({scaled} - rint({scaled})) < 0.49D THEN bigint(rint({scaled}))"
        f" WHEN abs({at_lower_scale}) < 4e15 AND {at_lower_scale} / {10 ** (scale - 1)}D = {value} THEN bigint({at_lower_scale}) * 10"
        f" ELSE bigint(CAST({value} AS DECIMAL({precision},{scale})) * {10**scale}) END"
    )


def exact_mean(total: str, count: str, scale: int) -> str:
    """Divide a decimal total by a count and return the nearest double, or null if the count is 0.

    Spark's decimal ``avg`` adds only four digits of scale. Dividing two integer values rounds only once.
    """
    return (
        f"try_divide(CAST(({total}) * {10**scale} AS DOUBLE), ({count}) * {10**scale}D)"
    )


def uniform(seed: int, *values: str) -> str:
    """Hash the seed and values to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(values)}), 11) / {2**53}D)"
    )
