"""UTC time arithmetic, independent of the session time zone. All functions return SQL expressions."""

from datetime import date

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 86_400

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_MILLISECOND = -62_135_596_800_000
LAST_MILLISECOND = 253_402_300_799_999


def floor_to(value: str, step: int) -> str:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def interval_start(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned interval of length ``seconds`` containing the timestamp."""
    return f"timestamp_micros({floor_to(f'unix_micros({timestamp})', seconds * MICROS_PER_SECOND)})"


def interval_end_micros(timestamp: str, seconds: int) -> str:
    """Return the exclusive end of the epoch-aligned interval containing the timestamp, in epoch microseconds."""
    return f"({floor_to(f'unix_micros({timestamp})', seconds * MICROS_PER_SECOND)} + {seconds * MICROS_PER_SECOND})"


def interval_number(timestamp: str, seconds: int) -> str:
    """Return the index, counted from the epoch, of the interval of length ``seconds`` containing the timestamp."""
    return f"({floor_to(f'unix_micros({timestamp})', seconds * MICROS_PER_SECOND)} DIV {seconds * MICROS_PER_SECOND})"


def utc_day_start(day: date) -> str:
    """Return a timestamp literal for midnight UTC at the start of the given day."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({interval_number(timestamp, DAY)} AS INT))"


def floor_to_timestamp(epoch_ms: str) -> str:
    """Convert fractional epoch milliseconds to a timestamp, rounding down to the millisecond."""
    return f"timestamp_millis(CAST(floor({epoch_ms}) AS BIGINT))"


def truncate_to_timestamp(epoch_ms: str) -> str:
    """Convert fractional epoch milliseconds to a timestamp, truncating toward zero."""
    return f"timestamp_millis(CAST({epoch_ms} AS BIGINT))"


ARRIVAL_DAY = utc_day("arrived_at")
EVENT_TIMESTAMP = floor_to_timestamp("transaction_time")
EVENT_DAY = utc_day(EVENT_TIMESTAMP)
EVENT_DAY_OR_UNKNOWN = f"coalesce(CAST({EVENT_DAY} AS STRING), 'unknown')"
