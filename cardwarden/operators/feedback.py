"""Scoring with feedback: a window's unflagged rows update the profile used to score the card's later windows.

Each profile depends on earlier verdicts, so every card needs one sequential step, ``profile_walk``. A regular card's
rows are shuffled once, then evaluated once, replayed and labelled in a single stage. A hot card's rows stay
distributed: only those that may still be normal are replayed, fewer than ``freq_rows`` per window, and the window
profiles are joined back. Its sequential work is thus bounded by the number of windows, not by transaction volume.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.columns import extend, first_match, struct_of
from cardwarden.functions.numbers import to_unscaled_decimal
from cardwarden.operators import profile_walk
from cardwarden.operators.profiles import AVERAGED_COLUMNS
from cardwarden.operators.rules import NORMAL_LABEL, RULES, RuleBook
from cardwarden.operators.scoring import to_verdicts, score, window_evidence_exprs
from cardwarden.operators.windows import CARD_WINDOW_KEYS, CardWindows
from cardwarden.schemas import (
    EVENT_SCHEMA,
    PROFILE_SCHEMA,
    STORED_DECIMALS,
    TRANSACTION_SCHEMA,
    to_ddl,
)

_REPLAY_COLUMNS = (*EVENT_SCHEMA, "window_start", "position", "n_rows")


def compute_window_profiles(
    windows: CardWindows,
    states: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the profile as of the start of each window, with the window's count of normal rows in ``n_added``.

    ``states`` holds each card's initial profile state. If it is omitted, all cards use the cold-start state.
    """
    rule_book = RuleBook(thresholds)
    exprs = {
        "avg_diffs": rule_book.statistic("avg_diffs"),
        "is_flagged": " OR ".join(_non_profile_flag_exprs(rule_book).values()),
        "is_first": "previous IS NULL",
    }
    candidates = windows.per_row(rule_book, _REPLAY_COLUMNS, exprs).filter(
        "is_first OR NOT is_flagged"
    )
    first_rows = _replay_profiles(candidates, states, thresholds).filter("is_first")
    return first_rows.select(
        *CARD_WINDOW_KEYS, "n_rows", "n_added", "n_normal", *PROFILE_SCHEMA
    )


def score_with_feedback(
    windows: CardWindows,
    states: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_columns: Sequence[str] = tuple(TRANSACTION_SCHEMA),
    with_profile: bool = False,
) -> DataFrame:
    """Return verdicts as in ``scoring.score``, scoring each window against the profile built from earlier windows."""
    regular_windows, hot_windows = windows.split_by_card()
    rule_book = RuleBook(thresholds)
    flags = _non_profile_flag_exprs(rule_book)
    evaluated = regular_windows.per_row(
        rule_book,
        list(dict.fromkeys([*keep_columns, *_REPLAY_COLUMNS])),
        flags | window_evidence_exprs(rule_book),
    )
    replayed = _replay_profiles(
        extend(evaluated, is_flagged=" OR ".join(flags)), states, thresholds
    )
    label = first_match(
        {rule.label: f"{rule.name}_flag" for rule in RULES},
        otherwise=f"'{NORMAL_LABEL}'",
    )
    verdicts = to_verdicts(
        extend(replayed, anomaly_name=label), keep_columns, with_profile
    )
    if hot_windows is None:
        return verdicts
    profiles = compute_window_profiles(hot_windows, states, thresholds).drop(
        "n_rows", "n_added"
    )
    return verdicts.unionByName(
        score(hot_windows, profiles, thresholds, keep_columns, with_profile)
    )


def _non_profile_flag_exprs(rule_book: RuleBook) -> dict[str, str]:
    return {
        f"{rule.name}_flag": rule_book.flag(rule.name)
        for rule in RULES
        if not rule.uses_profile
    }


def _replay_profiles(
    df: DataFrame, states: DataFrame | None, thresholds: Thresholds
) -> DataFrame:
    """Add the profile replay's output columns. Rules use raw values; profiles use the history's stored precision."""
    df = df.repartition("card_id")
    if states is None:
        fields = ", ".join(f"{name}: bigint" for name in profile_walk.COLD_START_STATE)
        df = extend(df, opening=f"CAST(NULL AS struct<{fields}>)")
    else:
        df = df.join(
            states.selectExpr("card_id", f"{_opening()} AS opening"), "card_id", "left"
        )
    stored_exprs = {
        f"stored_{name}": to_unscaled_decimal(name, *digits)
        for name, digits in STORED_DECIMALS.items()
    }
    sorted_df = df.sortWithinPartitions(*CARD_WINDOW_KEYS, "position")
    replay_input = extend(
        sorted_df, window_micros="unix_micros(window_start)", **stored_exprs
    )
    passthrough_schema = replay_input.drop(
        *profile_walk.CONSUMED_COLUMNS
    ).schema.toNullable()
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(to_ddl(profile_walk.REPLAY_OUTPUT_SCHEMA)),
        ]
    )
    return replay_input.mapInArrow(partial(profile_walk.walk, thresholds), schema)


def _opening() -> str:
    """Build SQL that encodes an initial profile state as the fixed-point integers used by the replay."""

    def to_fixed_point(expr: str, column: str) -> str:
        return f"CAST({expr} * {profile_walk.SCALE_FACTORS[column]} AS DECIMAL(36,0))"

    field_exprs = {
        "first_time": to_fixed_point("first_time", "transaction_time"),
        "last_time": to_fixed_point("latest.transaction_time", "transaction_time"),
        "last_limit": "latest.card_limit",
    }
    for suffix, column in AVERAGED_COLUMNS.items():
        total = to_fixed_point(f"sum_{suffix}", column)
        base = 1 << profile_walk.LOW_BITS
        field_exprs |= {
            f"high_{suffix}": f"{total} DIV {base}",
            f"low_{suffix}": f"{total} % {base}",
        }
    return struct_of(
        **{
            name: f"bigint({field_exprs.get(name, name)})"
            for name in profile_walk.COLD_START_STATE
        }
    )
