"""Diagnostics for card baselines: profile history, drift, lockouts and outliers."""

from functools import reduce

from pyspark.sql import DataFrame

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.clock import DAY, EVENT_DAY, HOUR
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.functions.geo import HAS_COORDINATES, chebyshev_degrees
from cardwarden.functions.numbers import exact_mean
from cardwarden.operators.profiles import (
    AVERAGED_COLUMNS,
    IS_ALERT,
    IS_NORMAL,
    STATE_MERGE_EXPRS,
    build_card_profiles,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.rules import NORMAL_LABEL, RuleBook
from cardwarden.operators.validation import valid_transactions
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.hot_keys import HotKeys, salted_lookup_join
from cardwarden.plans.reshape import repeat_rows
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences
from cardwarden.schemas import PROFILE_SCHEMA


def compute_transaction_gaps(history: DataFrame) -> DataFrame:
    """Compute the exact time between each card's consecutive normal transactions. Duplicate timestamps give 0."""
    timestamped = history.filter(f"{IS_NORMAL} AND transaction_time IS NOT NULL")
    times = timestamped.groupBy("card_id", "transaction_time").agg(
        *aliased_columns(n_repeats="count(*) - 1")
    )
    lagged = Sequences.per_key(
        times, ["card_id"], ["transaction_time"], like=timestamped
    ).with_previous("transaction_time")
    gaps = extend(
        lagged.rows.filter("previous IS NOT NULL"),
        gap_ms="transaction_time - previous.transaction_time",
    )
    zero_gaps = extend(
        repeat_rows(times, "n_repeats"), gap_ms="CAST(0 AS DECIMAL(18,4))"
    )
    return gaps.select(zero_gaps.columns).union(zero_gaps)


def profiles_by_day(history: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of each card's profile for every UTC day on which the card was used.

    The cumulative merge reads one state per card and day, so window partition size is bounded by the number of days.
    """
    dated = extend(history.filter("transaction_time IS NOT NULL"), event_day=EVENT_DAY)
    key_columns = ["card_id", "event_day"]
    daily = (
        dated.select(key_columns)
        .distinct()
        .join(aggregate_profile_states(dated, key_columns), key_columns, "left")
    )
    running_window = "PARTITION BY card_id ORDER BY event_day ROWS UNBOUNDED PRECEDING"
    merged = extend(
        daily,
        **{
            name: f"{expr} OVER ({running_window})"
            for name, expr in STATE_MERGE_EXPRS.items()
        },
    )
    return states_to_profiles(merged.fillna(0, "n_normal"))


def profile_drift(
    history: DataFrame,
    recent_days: int = 7,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each card's recent transactions, flagged or not, with its earlier normal history.

    A card ``has_moved`` if its mean position shifted by more than the geo threshold. The shift is computed over a
    common denominator, so that rounding error cannot flag a shift exactly at the threshold.
    """
    complete = history.filter(
        f"transaction_time IS NOT NULL AND amount IS NOT NULL AND {HAS_COORDINATES}"
    )
    cutoff = complete.selectExpr(
        f"max(transaction_time) - {recent_days * DAY * 1000}"
    ).scalar()
    periods = {
        "baseline": f"transaction_time <= cut AND {IS_NORMAL}",
        "recent": "transaction_time > cut",
    }
    agg_exprs = {
        f"n_{period}": f"count_if({condition})" for period, condition in periods.items()
    }
    for period, condition in periods.items():
        agg_exprs |= {
            f"{period}_{alias}_sum": f"sum({name}) FILTER (WHERE {condition})"
            for alias, name in AVERAGED_COLUMNS.items()
        }
    cards = (
        complete.withColumn("cut", cutoff)
        .groupBy("card_id")
        .agg(*aliased_columns(**agg_exprs))
    )

    def shift_sql(axis: str) -> str:
        baseline, recent = (
            f"CAST({period}_{axis}_sum * 1000000 AS DECIMAL(38,0))"
            for period in periods
        )
        return f"double(abs({recent} * n_baseline - {baseline} * n_recent)) / (1000000D * n_baseline * n_recent)"

    drift = cards.filter("n_baseline > 0 AND n_recent > 0").select(
        "card_id",
        "n_baseline",
        "n_recent",
        *aliased_columns(
            baseline_amount=exact_mean("baseline_amount_sum", "n_baseline", 2),
            recent_amount=exact_mean("recent_amount_sum", "n_recent", 2),
            shift_degrees=f"greatest({shift_sql('loc1')}, {shift_sql('loc2')})",
        ),
    )
    return extend(drift, has_moved=thresholds.fill("shift_degrees > {geo_degrees}"))


def locked_out_cards(
    history: DataFrame, min_alerts: int = 5, min_hours: int = 24
) -> DataFrame:
    """Find cards with a long streak of alerts since their last normal transaction.

    Only normal rows update a profile, so a card that has permanently relocated stays flagged until it is reset.
    """
    timestamped = history.filter("transaction_time IS NOT NULL")
    last_normal = (
        timestamped.filter(IS_NORMAL)
        .groupBy("card_id")
        .agg(*aliased_columns(last_normal_time="max(transaction_time)"))
    )
    alerts = (
        timestamped.filter(IS_ALERT)
        .groupBy("card_id", "transaction_time", "location_1", "location_2")
        .count()
    )
    hot_keys = HotKeys.find(timestamped.filter(IS_ALERT), ["card_id"])
    streak = hot_keys.join(
        alerts, last_normal, spread_by="transaction_time, location_1, location_2"
    )

    def mean_sql(axis: str) -> str:
        return exact_mean(
            f"sum({axis} * count)", f"sum(count) FILTER (WHERE {axis} IS NOT NULL)", 6
        )

    return (
        streak.filter("transaction_time > last_normal_time")
        .groupBy("card_id", "last_normal_time")
        .agg(
            *aliased_columns(
                first_alert_time="min(transaction_time)",
                last_alert_time="max(transaction_time)",
                n_alerts="sum(count)",
                streak_loc1=mean_sql("location_1"),
                streak_loc2=mean_sql("location_2"),
            )
        )
        .filter(
            f"n_alerts >= {min_alerts} AND last_alert_time - first_alert_time >= {min_hours * HOUR * 1000}"
        )
    )


def simulate_profile_reset(
    transactions: DataFrame,
    history: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare alert counts on new transactions before and after resetting locked-out cards that have relocated.

    A reset replaces the profile's position with the mean position of the alert streak. Cards with no new transactions
    are omitted.
    """
    streaks = locked_out_cards(history).selectExpr(
        "card_id", "streak_loc1 AS location_1", "streak_loc2 AS location_2"
    )
    has_moved = f"{HAS_COORDINATES} AND {chebyshev_degrees('avg_loc1', 'avg_loc2')} > {{geo_degrees}}"
    moved_cards = (
        build_card_profiles(history)
        .join(streaks, "card_id")
        .filter(thresholds.fill(has_moved))
    )
    reset_exprs = {f"reset_{name}": name for name in PROFILE_SCHEMA}
    reset_exprs |= {"reset_avg_loc1": "location_1", "reset_avg_loc2": "location_2"}
    profiles = materialize(
        extend(moved_cards, **reset_exprs).drop("location_1", "location_2"), "moved"
    )

    rules = RuleBook(thresholds)
    location_exprs = {
        "old_loc1": "avg_loc1",
        "old_loc2": "avg_loc2",
        "new_loc1": "reset_avg_loc1",
        "new_loc2": "reset_avg_loc2",
    }
    label_exprs = {"before": rules.label(), "after": rules.against("reset_").label()}
    moved_transactions = salted_lookup_join(
        transactions, profiles.select("card_id"), ["card_id"], spread_by="seq"
    )
    windows = CardWindows(valid_transactions(moved_transactions), like=transactions)
    agg_exprs = {
        f"n_alerts_{scenario}": f"count_if({scenario} != '{NORMAL_LABEL}')"
        for scenario in label_exprs
    }
    labelled = windows.per_row(
        rules, ["card_id"], location_exprs | label_exprs, profiles
    )
    return labelled.groupBy("card_id", *location_exprs).agg(
        *aliased_columns(n_rows="count(*)", **agg_exprs)
    )


def robust_profiles(history: DataFrame, multiplier: int = 5) -> DataFrame:
    """Compute each card's mean normal amount after iteratively trimming amounts above ``multiplier`` times the mean."""
    # Only positive amounts are removed, so count and total both decrease with every pass.
    agg_columns = aliased_columns(
        n_rows="max(n_kept)",
        n_kept="min(n_kept)",
        n_rounds="max(n_rounds)",
        avg_amount="double(max(total)) / (100D * max(n_kept))",
        robust_amount="double(min(total)) / (100D * min(n_kept))",
    )
    return (
        _compute_trimming_passes(history, multiplier)
        .groupBy("card_id")
        .agg(*agg_columns)
    )


def find_history_outliers(history: DataFrame, multiplier: int = 5) -> DataFrame:
    """Return the normal rows that ``robust_profiles`` trims as outliers."""
    trimmed = _compute_trimming_passes(history, multiplier).filter("n_rounds > 0")
    upper_bounds = trimmed.groupBy("card_id").agg(
        *aliased_columns(largest_kept="min(largest)")
    )
    joined = salted_lookup_join(
        history.filter(IS_NORMAL),
        upper_bounds,
        ["card_id"],
        spread_by="transaction_time",
    )
    return joined.filter("amount * 100 > largest_kept").select(history.columns)


def _compute_trimming_passes(history: DataFrame, multiplier: int) -> DataFrame:
    """Return each card's count, total and maximum amount before trimming and after each pass that removes outliers.

    Operates on counts per distinct amount, in exact cents. Each pass processes only the cards that have not converged.
    """
    if multiplier < 1:
        raise ValueError("a multiple below 1 would remove every amount")
    normal = history.filter(f"{IS_NORMAL} AND amount IS NOT NULL")
    cents = normal.selectExpr("card_id", "CAST(amount * 100 AS DECIMAL(15,0)) AS cents")
    amount_counts = materialize(cents.groupBy("card_id", "cents").count(), "amounts")
    hot_keys = HotKeys.find(amount_counts, ["card_id"])

    def summarise_pass(df: DataFrame, n_rounds: int) -> DataFrame:
        agg_columns = aliased_columns(
            n_kept="sum(count)",
            total="sum(cents * count)",
            largest="max(cents)",
            n_rounds=str(n_rounds),
        )
        return materialize(df.groupBy("card_id").agg(*agg_columns), "trimmed")

    passes = [summarise_pass(amount_counts, 0)]
    while not (
        unconverged := passes[-1].filter(
            f"total > 0 AND largest * n_kept > {multiplier} * total"
        )
    ).isEmpty():
        inliers = hot_keys.join(amount_counts, unconverged, spread_by="cents").filter(
            f"cents * n_kept <= {multiplier} * total"
        )
        passes.append(summarise_pass(inliers, len(passes)))
    return reduce(DataFrame.union, passes)
