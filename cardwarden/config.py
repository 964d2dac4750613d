"""Detector configuration: rule thresholds and windowing."""

import math
from dataclasses import dataclass

TIME_COLUMNS = ("arrived_at", "transaction_time")

# How far a terminal's event time may lag behind the maximum seen so far before the row is considered late.
WATERMARK_SECONDS = 5


@dataclass(frozen=True)
class Thresholds:
    """Thresholds and options for the ten detection rules.

    Attributes:
        raised_limit_share: fraction of a raised limit above which a payment is suspicious.
        near_limit_share: fraction of the limit above which a payment counts as near the limit.
        quick_run_rows: minimum number of rows in a run of payments.
        quick_gap_share: a run is quick if its mean interval is below this fraction of the card's usual interval.
        freq_rows: minimum number of rows to flag a window as high-frequency.
        micro_amount: maximum amount of a micro-transaction.
        micro_rows: minimum number of micro-transactions to flag a window.
        jump_degrees: maximum allowed change in a coordinate between consecutive rows.
        round_amount: multiples of this value count as round amounts.
        rounded_rows: minimum number of round amounts to flag a window.
        identical_rows: minimum number of identical amounts considered suspicious.
        geo_degrees: maximum allowed deviation of a coordinate from the card's mean.
        value_multiple: maximum allowed multiple of the card's mean amount.
        sticky: whether a rule match also flags subsequent rows in the same window.
        jumps_any_direction: whether moves south and west count as jumps, in addition to north and east.
    """

    raised_limit_share: float = 0.85
    near_limit_share: float = 0.95
    quick_run_rows: int = 3
    quick_gap_share: float = 1 / 3
    freq_rows: int = 10
    micro_amount: float = 1.0
    micro_rows: int = 3
    jump_degrees: float = 3.0
    round_amount: float = 100.0
    rounded_rows: int = 3
    identical_rows: int = 3
    geo_degrees: float = 2.0
    value_multiple: float = 5.0
    sticky: bool = True
    jumps_any_direction: bool = False

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not isinstance(value, int | float) or not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value!r}")
        if self.round_amount <= 0:
            raise ValueError("round_amount must be positive")
        if self.quick_run_rows < 2:
            raise ValueError(
                "quick_run_rows must be at least 2, since one row has no gap"
            )

    def fill(self, template: str, **extra_params: str) -> str:
        """Render a SQL template with the thresholds as double literals, so that rules never use decimal arithmetic."""
        return template.format(
            **{name: f"{float(value)!r}D" for name, value in vars(self).items()},
            **extra_params,
        )


@dataclass(frozen=True)
class Windowing:
    """Configuration for per-card tumbling windows, which are epoch-aligned and half-open.

    Attributes:
        seconds: window length.
        clock: time column used to assign rows to windows, ``arrived_at`` or ``transaction_time``.
        order: sort columns within a window; together they must form a unique, non-null key.
    """

    seconds: int = 10
    clock: str = "arrived_at"
    order: tuple[str, ...] = ("seq",)

    def __post_init__(self) -> None:
        if not isinstance(self.seconds, int) or self.seconds < 1:
            raise ValueError("seconds must be a positive whole number")
        if self.clock not in TIME_COLUMNS:
            raise ValueError(f"clock must be one of {TIME_COLUMNS}, not {self.clock!r}")
        if not self.order:
            raise ValueError("order must name at least one column")


DEFAULT_THRESHOLDS = Thresholds()
BY_ARRIVAL = Windowing()
BY_EVENT_TIME = Windowing(clock="transaction_time", order=("transaction_time", "seq"))
