"""Group transactions into per-card time windows for rule evaluation.

Regular windows need one shuffle, shared with the profile join, and get their features from window functions. A skewed
("crowded") window is too large for one task, so it is never shuffled to a single partition: its totals are
pre-aggregated and broadcast back to its rows. ``HotKeys`` bounds the number of skewed windows in proportion to the
number of shuffle partitions.
"""

import math
from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cardwarden.config import BY_ARRIVAL, Windowing
from cardwarden.functions.clock import (
    EVENT_TIMESTAMP,
    MICROS_PER_SECOND,
    interval_start,
)
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.profiles import with_cold_start_defaults
from cardwarden.operators.rules import RuleBook
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences, sort_key_expr
from cardwarden.plans.sizes import get_task_count

CARD_WINDOW_KEYS = ("card_id", "window_start")
_LAG_COLUMNS = ("location_1", "location_2", "transaction_time")


def with_window(
    transactions: DataFrame, windowing: Windowing = BY_ARRIVAL
) -> DataFrame:
    """Add ``window_start`` and ``position``, the sort key within a window."""
    time_expr = "arrived_at" if windowing.clock == "arrived_at" else EVENT_TIMESTAMP
    start_expr = interval_start(time_expr, windowing.seconds)
    return extend(
        transactions, window_start=start_expr, position=sort_key_expr(windowing.order)
    )


class CardWindows:
    """Valid transactions grouped into per-card windows.

    The constructor samples the transactions, or ``like`` if given, to detect hot cards and skewed windows.

    The SQL passed to ``per_row`` and ``per_window`` comes from a ``RuleBook``. It can reference ``n_rows`` (the
    window's row count), ``n_same`` (the window's row count for the same amount) and ``previous`` (the preceding row).

    Skewed windows and their profiles are read several times, so ``materialize_fn`` writes them to scratch tables.
    """

    keys: tuple[str, ...] = CARD_WINDOW_KEYS
    _gathered_by: tuple[str, ...] = CARD_WINDOW_KEYS

    def __init__(
        self,
        transactions: DataFrame,
        windowing: Windowing = BY_ARRIVAL,
        materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
        like: DataFrame | None = None,
    ) -> None:
        self._rows = df = with_window(transactions, windowing)
        self._order = windowing.order
        self._store = materialize_fn
        sample_source_df = df if like is None else with_window(like, windowing)
        self._hot_cards, self._hot_windows = HotKeys.find_each(
            sample_source_df, ["card_id"], CARD_WINDOW_KEYS
        )
        self._ordinary, self._crowded = df, None
        if self._hot_windows:
            is_skewed = f"{self._hot_cards.is_hot} AND {self._hot_windows.is_hot}"
            skewed_df = self._subdivide(materialize_fn(df.filter(is_skewed), "crowded"))
            self._ordinary = df.filter(f"NOT ({is_skewed})")
            self._crowded = materialize_fn(self._measure_crowded(skewed_df), "measured")

    @staticmethod
    def of_valid_rows(
        transactions: DataFrame, windowing: Windowing = BY_ARRIVAL
    ) -> "CardWindows":
        """Build windows from the valid rows. Where possible, sample before validation to read only two columns."""
        like = transactions if windowing.clock == "arrived_at" else None
        return CardWindows(valid_transactions(transactions), windowing, like=like)

    def split_by_card(self) -> tuple["CardWindows", "CardWindows | None"]:
        """Return the windows of regular cards, partitioned by card, and those of hot cards (``None`` if absent)."""
        is_hot = self._hot_cards.is_hot
        regular, hot = copy(self), copy(self)
        regular._ordinary, regular._crowded = self._rows.filter(f"NOT {is_hot}"), None
        regular._gathered_by, hot._ordinary = ("card_id",), self._ordinary.filter(
            is_hot
        )
        return regular, hot if self._hot_cards else None

    def per_row(
        self,
        rules: RuleBook,
        keep_columns: Sequence[str],
        columns: dict[str, str],
        profiles: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per transaction. ``profiles`` must have one row per card, or per card and ``window_start``."""
        if self._crowded is not None and profiles is not None:
            profiles = self._store(profiles, "profiles")
        output_columns = [*keep_columns, *aliased_columns(**columns)]
        df = self._measure_ordinary(profiles)
        window_exprs = {
            name: f"{aggregate} OVER ({self._partition})"
            for aggregate, name in rules.totals.items()
        }
        regular_df = extend(df, **window_exprs).select(output_columns)
        if self._crowded is None:
            return regular_df

        df = self._crowded
        if profiles is not None:
            hot = self._hot_keys_of(profiles)
            df = with_cold_start_defaults(
                df.join(
                    broadcast(profiles.filter(hot.is_hot)), list(hot.key_types), "left"
                )
            )
        summary_df = _aggregate(df, self.keys, rules).drop("n_rows")
        return regular_df.unionByName(
            df.join(broadcast(summary_df), list(self.keys)).select(output_columns)
        )

    def per_window(self, rules: RuleBook, columns: dict[str, str]) -> DataFrame:
        """Return one row per non-empty window, including its key columns and ``n_rows``."""
        summary_df = _aggregate(self._measure_ordinary(None), self.keys, rules)
        if self._crowded is not None:
            summary_df = summary_df.unionByName(
                _aggregate(self._crowded, self.keys, rules)
            )
        return summary_df.select(*self.keys, "n_rows", *aliased_columns(**columns))

    def _subdivide(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to split windows further and add the extra columns listed in ``keys``."""
        return df

    @property
    def _partition(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)}, salt"

    def _hot_keys_of(self, profiles: DataFrame) -> HotKeys:
        return (
            self._hot_windows if "window_start" in profiles.columns else self._hot_cards
        )

    def _gather_ordinary(self, profiles: DataFrame | None) -> DataFrame:
        """Co-locate each window's rows. The profile join spreads a hot card's windows across ``salt`` values."""
        if profiles is None:
            return extend(self._ordinary.repartition(*self._gathered_by), salt="0")
        hot = self._hot_keys_of(profiles)
        return with_cold_start_defaults(
            hot.join(self._ordinary, profiles, spread_by="window_start", how="left")
        )

    def _measure_ordinary(self, profiles: DataFrame | None) -> DataFrame:
        """Add ``n_rows``, ``previous`` and ``n_same`` using window functions."""
        window_spec = f"{self._partition} ORDER BY {', '.join(self._order)}"
        df = extend(
            self._subdivide(self._gather_ordinary(profiles)),
            n_rows=f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
            previous=f"lag(struct({', '.join(_LAG_COLUMNS)})) OVER ({window_spec})",
        )
        return extend(df, n_same=f"count(*) OVER ({self._partition}, amount)")

    def _measure_crowded(self, df: DataFrame) -> DataFrame:
        """Add ``n_rows``, ``previous`` and ``n_same`` using partial aggregates, salted joins and range slices."""
        amount_keys = [*self.keys, "amount"]
        amount_counts_df = df.groupBy(*amount_keys).agg(
            *aliased_columns(n_same="count(*)")
        )
        window_counts_df = df.groupBy(*self.keys).agg(
            *aliased_columns(n_rows="count(*)")
        )
        features_df = (
            Sequences.per_key(df, self.keys, self._order)
            .with_previous(*_LAG_COLUMNS)
            .rows
        )
        features_df = HotKeys.find(df, amount_keys).join(
            features_df, amount_counts_df, spread_by="position", how="left"
        )
        return features_df.join(broadcast(window_counts_df), list(self.keys), "left")


class NestedWindows(CardWindows):
    """Valid transactions grouped into windows of several durations, identified by ``window_seconds``.

    Rows are shuffled by a window spanning the least common multiple of the durations, and only then exploded per
    duration. The task count scales with the exploded row count, so the per-task sort does not grow with the input.
    """

    keys = (*CARD_WINDOW_KEYS, "window_seconds", "part_no")

    def __init__(self, transactions: DataFrame, durations: Sequence[int]) -> None:
        self._lengths = ", ".join(map(str, durations))
        self._n_tasks = get_task_count(
            transactions.sparkSession, transactions.count() * len(durations)
        )
        super().__init__(
            valid_transactions(transactions),
            Windowing(math.lcm(*durations)),
            like=transactions,
        )

    def _gather_ordinary(self, profiles: DataFrame | None) -> DataFrame:
        return (
            super()
            ._gather_ordinary(profiles)
            .repartition(self._n_tasks, *CARD_WINDOW_KEYS)
        )

    def _subdivide(self, df: DataFrame) -> DataFrame:
        df = extend(df, window_seconds=f"explode(array({self._lengths}))")
        offset = "unix_micros(arrived_at) - unix_micros(window_start)"
        return extend(
            df, part_no=f"({offset}) DIV (window_seconds * {MICROS_PER_SECOND}L)"
        )


def _aggregate(df: DataFrame, keys: Sequence[str], rules: RuleBook) -> DataFrame:
    agg_exprs = {name: aggregate for aggregate, name in rules.totals.items()}
    return df.groupBy(*keys).agg(*aliased_columns(n_rows="count(*)", **agg_exprs))
