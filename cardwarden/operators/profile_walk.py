"""The sequential step of ``feedback``, which runs inside Spark tasks: update each card's profile window by window.

A window's profile depends on which earlier rows were normal, which in turn depends on their own windows' profiles.
Each Arrow batch is solved by vectorized fixed-point iteration: prefix sums over the rows currently assumed normal give
every profile, those give new verdicts, and the cards whose verdicts changed are recomputed. Each iteration finalizes at
least one more window per card, and usually all but a few, so the result exactly matches a row-by-row replay.

``_Steps.flags`` must stay in sync with the four rules in ``rules`` that read the profile.
"""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa

from cardwarden.config import Thresholds
from cardwarden.operators.profiles import AVERAGED_COLUMNS
from cardwarden.schemas import PROFILE_SCHEMA, STORED_DECIMALS, Schema

# Sums are fixed-point integers at the history's scale. They can exceed 64 bits, so each has a high and a low part.
LOW_BITS = 40
SCALE_FACTORS = {column: 10**scale for column, (_, scale) in STORED_DECIMALS.items()}

_UNSET_SENTINEL = 2**62
_COUNT_COLUMNS = ("n_normal", "n_time", *(f"n_{alias}" for alias in AVERAGED_COLUMNS))
_SUM_COLUMNS = tuple(
    f"{part}_{alias}" for alias in AVERAGED_COLUMNS for part in ("high", "low")
)
COLD_START_STATE = {
    **dict.fromkeys(_COUNT_COLUMNS + _SUM_COLUMNS, 0),
    "first_time": _UNSET_SENTINEL,
    "last_time": -_UNSET_SENTINEL,
    "last_limit": -_UNSET_SENTINEL,
}

PROFILE_RULES = ("limit_change", "close_to_limit", "geo", "value")
# The columns that the replay adds to each row, followed by the input columns that it drops after use.
REPLAY_OUTPUT_SCHEMA: Schema = {
    "n_added": "bigint",
    "n_normal": "bigint",
    **PROFILE_SCHEMA,
    **{f"{rule}_flag": "boolean" for rule in PROFILE_RULES},
}
CONSUMED_COLUMNS = (
    "opening",
    "window_micros",
    "is_flagged",
    *(f"stored_{column}" for column in STORED_DECIMALS),
)
_INPUT_COLUMNS = (
    "card_id",
    "n_rows",
    "avg_diffs",
    "amount",
    "location_1",
    "location_2",
    "card_limit",
    *CONSUMED_COLUMNS[1:],
)

Columns = dict[str, np.ndarray]


def walk(
    limits: Thresholds, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``REPLAY_OUTPUT_SCHEMA`` columns to rows sorted by card, window and position.

    Each input row holds its card's initial state in ``opening``.
    """
    previous_card_id, previous_state = None, {}
    for batch in _align_batches_to_windows(batches):
        steps = _Steps.of(batch, limits)
        for name, value in previous_state.items():
            steps.rows[name] = np.where(
                steps.rows["card_id"] == previous_card_id, value, steps.rows[name]
            )

        is_normal = _resolve_normal_mask(steps)
        profile = _state_to_profile(steps.states(is_normal, steps.window_start))
        n_normal_before = _prefix_sums(is_normal)
        n_added = (
            n_normal_before[steps.window_end] - n_normal_before[steps.window_start]
        )
        output_columns = {"n_added": n_added, **profile, **steps.flags(profile)}
        passthrough = batch.drop_columns(list(CONSUMED_COLUMNS))
        yield pa.record_batch(
            [*passthrough.columns, *map(output_columns.get, REPLAY_OUTPUT_SCHEMA)],
            names=[*passthrough.column_names, *REPLAY_OUTPUT_SCHEMA],
        )

        previous_card_id = steps.rows["card_id"][-1]
        previous_state = {
            name: values[-1]
            for name, values in steps.states(is_normal, steps.window_end).items()
        }


class _Steps:
    """Complete windows as NumPy columns. A row's ``rank`` is its index in ``by_time``, sorted within each card."""

    def __init__(self, rows: Columns, by_time: Columns, limits: Thresholds) -> None:
        self.rows = rows
        self._by_time = by_time
        self._limits = limits
        self.card_start, self.card_end = _find_run_bounds(rows["card_id"])
        self.window_start, self.window_end = _find_run_bounds(
            rows["card_id"], rows["window_micros"]
        )

    @classmethod
    def of(cls, batch: pa.RecordBatch, limits: Thresholds) -> Self:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in _INPUT_COLUMNS
        }
        for name, values in zip(COLD_START_STATE, batch["opening"].flatten()):
            rows[name] = values.fill_null(COLD_START_STATE[name]).to_numpy()
        for alias, column in AVERAGED_COLUMNS.items():
            rows[f"own_high_{alias}"], rows[f"own_low_{alias}"] = np.divmod(
                rows.pop(f"stored_{column}"), 1 << LOW_BITS
            )

        time = rows.pop("stored_transaction_time")
        sort_order, (start, end) = np.lexsort(
            (rows["card_limit"], time, rows["card_id"])
        ), _find_run_bounds(rows["card_id"])
        reversed_indices = start + end - 1 - np.arange(len(batch))
        rows["rank"] = np.argsort(sort_order)
        rows["reverse_rank"] = reversed_indices[rows["rank"]]
        by_time = {
            "time": time[sort_order],
            "limit": rows["card_limit"][sort_order],
            "reversed": time[sort_order][reversed_indices],
        }
        return cls(rows, by_time, limits)

    def take(self, indices: np.ndarray) -> "_Steps":
        return _Steps(
            {name: values[indices] for name, values in self.rows.items()},
            self._by_time,
            self._limits,
        )

    def states(self, is_normal: np.ndarray, end_indices: np.ndarray) -> Columns:
        """Return, for each row, its card's initial state updated with the normal rows before ``end_indices``."""
        rows = self.rows

        def running_sum(values: np.ndarray) -> np.ndarray:
            prefix_sums = _prefix_sums(values)
            return prefix_sums[end_indices] - prefix_sums[self.card_start]

        def max_normal_rank(ranks: np.ndarray) -> np.ndarray:
            return np.maximum.accumulate(ranks * is_normal)[end_indices - 1]

        n_new = running_sum(is_normal)
        state = {name: rows[name] + n_new for name in _COUNT_COLUMNS}
        state |= {
            name: rows[name] + running_sum(rows[f"own_{name}"] * is_normal)
            for name in _SUM_COLUMNS
        }
        first_time = np.where(
            n_new > 0,
            self._by_time["reversed"][max_normal_rank(rows["reverse_rank"])],
            _UNSET_SENTINEL,
        )
        latest_rank = max_normal_rank(rows["rank"])
        time = self._by_time["time"][latest_rank]
        limit = self._by_time["limit"][latest_rank]
        is_later = (time > rows["last_time"]) | (time == rows["last_time"]) & (
            limit > rows["last_limit"]
        )
        is_later &= n_new > 0
        return state | {
            "first_time": np.minimum(rows["first_time"], first_time),
            "last_time": np.where(is_later, time, rows["last_time"]),
            "last_limit": np.where(is_later, limit, rows["last_limit"]),
        }

    def flags(self, profile: Columns) -> Columns:
        """Return a mask of flagged rows for each of the ``PROFILE_RULES``, given the profile of each row's window."""
        rows, limits = self.rows, self._limits
        amount = rows["amount"]
        card_limit = rows["card_limit"]
        last_limit = profile["last_limit"]
        is_limit_raised = (last_limit != 0) & (last_limit < card_limit)
        has_min_rows = rows["n_rows"] >= limits.quick_run_rows
        is_burst = has_min_rows & (
            rows["avg_diffs"] < limits.quick_gap_share * profile["avg_time"]
        )
        distance = np.maximum(
            *(
                np.abs(rows[f"location_{axis}"] - profile[f"avg_loc{axis}"])
                for axis in (1, 2)
            )
        )

        def is_just_under_limit(fraction: float) -> np.ndarray:
            return (float(fraction) * card_limit < amount) & (amount < card_limit)

        hits = {
            "limit_change": is_limit_raised
            & is_just_under_limit(limits.raised_limit_share),
            "close_to_limit": is_burst & is_just_under_limit(limits.near_limit_share),
            "geo": (profile["avg_loc1"] != 0)
            & (profile["avg_loc2"] != 0)
            & (distance > limits.geo_degrees),
            "value": (profile["avg_amount"] > 0)
            & (amount > limits.value_multiple * profile["avg_amount"]),
        }
        return {
            f"{rule}_flag": self._sticking(hit) if limits.sticky else hit
            for rule, hit in hits.items()
        }

    def _sticking(self, hit: np.ndarray) -> np.ndarray:
        n_hits_before = _prefix_sums(hit)
        return n_hits_before[1:] > n_hits_before[self.window_start]


def _resolve_normal_mask(steps: _Steps) -> np.ndarray:
    """Return a boolean mask of the normal rows, iterating until every card's verdicts converge."""
    is_normal = np.zeros(len(steps.card_start), bool)
    pending_indices = np.arange(len(is_normal))
    while len(pending_indices):
        previous_mask = is_normal[pending_indices]
        flags = steps.flags(
            _state_to_profile(steps.states(previous_mask, steps.window_start))
        )
        is_normal[pending_indices] = ~np.logical_or.reduce(
            [steps.rows["is_flagged"], *flags.values()]
        )
        n_changed = _prefix_sums(is_normal[pending_indices] != previous_mask)
        recompute_indices = np.flatnonzero(
            n_changed[steps.card_end] > n_changed[steps.card_start]
        )
        if len(recompute_indices) < len(pending_indices):
            pending_indices = pending_indices[recompute_indices]
            steps = steps.take(recompute_indices)
    return is_normal


def _state_to_profile(state: Columns) -> Columns:
    profile = {"n_normal": state["n_normal"]}
    for alias, column in AVERAGED_COLUMNS.items():
        high = state[f"high_{alias}"]
        low = state[f"low_{alias}"]
        total = (high + (low >> LOW_BITS)) * 2.0**LOW_BITS + (low & (1 << LOW_BITS) - 1)
        profile[f"avg_{alias}"] = _mean(
            total, state[f"n_{alias}"], SCALE_FACTORS[column]
        )
    time_span = state["last_time"] - state["first_time"]
    profile["avg_time"] = _mean(
        time_span, state["n_time"] - 1, SCALE_FACTORS["transaction_time"]
    )
    return profile | {
        "last_limit": np.where(
            state["last_limit"] == -_UNSET_SENTINEL, 0.0, state["last_limit"]
        )
    }


def _mean(total: np.ndarray, count: np.ndarray, scale_factor: int) -> np.ndarray:
    """Compute the mean with the same two roundings as ``functions.numbers.exact_mean``, so the doubles match."""
    return np.divide(
        total, count * float(scale_factor), out=np.zeros(len(total)), where=count > 0
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the overall total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def _find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start and exclusive end index of its run of equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    bounds = np.flatnonzero(is_boundary)
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
        bounds[1:], np.diff(bounds)
    )


def _align_batches_to_windows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each batch's last window, which may be incomplete, and prepend it to the next batch."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        last_window_start = _find_run_bounds(
            batch["card_id"].to_numpy(), batch["window_micros"].to_numpy()
        )[0][-1]
        if last_window_start:
            yield batch.slice(0, last_window_start)
        buffered = [batch.slice(last_window_start)]
    yield from buffered
