"""Sensitivity analyses for tuning the detector's configuration."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds, Windowing
from cardwarden.functions.columns import extend, aliased_columns, struct_of
from cardwarden.operators.feedback import compute_window_profiles
from cardwarden.operators.profiles import states_to_profiles
from cardwarden.operators.reviews import with_outcomes
from cardwarden.operators.rules import NORMAL_LABEL, RULE_BY_NAME, RuleBook
from cardwarden.operators.scoring import score
from cardwarden.operators.windows import CardWindows, NestedWindows
from cardwarden.schemas import PROFILE_SCHEMA

# Maps each rule to the Thresholds field that controls its sensitivity.
MAIN_THRESHOLD = {
    "value": "value_multiple",
    "geo": "geo_degrees",
    "card_copy": "jump_degrees",
    "freq": "freq_rows",
    "micro": "micro_rows",
    "rounded": "rounded_rows",
    "identical": "identical_rows",
}
THRESHOLD_GRID = {
    "value": (3, 4, 5, 7, 10),
    "geo": (1, 2, 3, 5, 10),
    "card_copy": (1, 2, 3, 5, 10),
    "freq": (5, 8, 10, 12, 20),
    "micro": (2, 3, 4, 5, 6),
    "rounded": (2, 3, 4, 5, 6),
    "identical": (2, 3, 4, 5, 6),
}
WINDOW_LENGTHS = (5, 10, 30, 60, 300)


def grid_flag_expressions(
    rule_book: RuleBook, grid: Mapping[str, Sequence[float]]
) -> dict[tuple[str, float], str]:
    """Return the SQL flag expression for each (rule, main threshold value) pair in the grid."""
    return {
        (rule_name, value): rule_book.under(**{MAIN_THRESHOLD[rule_name]: value}).flag(
            rule_name
        )
        for rule_name, values in grid.items()
        for value in values
    }


def threshold_sweep(
    windows: CardWindows,
    profiles: DataFrame,
    grid: Mapping[str, Sequence[float]] = THRESHOLD_GRID,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the rows and cards each rule flags independently at every grid threshold, in a single pass."""
    rule_book = RuleBook(thresholds)
    trials = grid_flag_expressions(rule_book, grid)
    flag_exprs = {
        f"trial_{index}": flag_expr for index, flag_expr in enumerate(trials.values())
    }
    flags_df = windows.per_row(rule_book, ["card_id"], flag_exprs, profiles)
    card_counts_df = flags_df.groupBy("card_id").agg(
        *aliased_columns(**{column: f"count_if({column})" for column in flag_exprs})
    )
    result_structs = [
        struct_of(
            rule_name=repr(rule_name),
            threshold=str(value),
            n_flagged=f"coalesce(sum({column}), 0)",
            n_cards=f"count_if({column} > 0)",
        )
        for (rule_name, value), column in zip(trials, flag_exprs)
    ]
    return card_counts_df.selectExpr(
        f"array({', '.join(result_structs)}) AS results"
    ).selectExpr("inline(results)")


def window_size_sweep(
    transactions: DataFrame,
    profiles: DataFrame,
    window_lengths: Sequence[int] = WINDOW_LENGTHS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count valid rows and windows per label for each window length (in seconds)."""
    windows = NestedWindows(transactions, window_lengths)
    rule_book = RuleBook(thresholds)
    labelled_df = windows.per_row(
        rule_book, windows.keys, {"anomaly_name": rule_book.label()}, profiles
    )
    window_counts_df = labelled_df.groupBy(*windows.keys, "anomaly_name").count()
    return window_counts_df.groupBy("window_seconds", "anomaly_name").agg(
        *aliased_columns(n_rows="sum(count)", n_windows="count(*)")
    )


def changed_labels(
    windows: CardWindows,
    profiles: DataFrame,
    candidate: Thresholds,
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the transactions whose label differs between the baseline and candidate thresholds."""
    rule_book = RuleBook(baseline)
    label_exprs = {
        "default_name": rule_book.label(),
        "option_name": rule_book.under(**vars(candidate)).label(),
    }
    labelled_df = windows.per_row(rule_book, ["seq", "card_id"], label_exprs, profiles)
    return labelled_df.filter("default_name != option_name")


def feedback_effect(
    windows: CardWindows, states: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cross-tabulate labels from the profile snapshot in ``states`` against labels from feedback-updated profiles."""
    rule_book = RuleBook(thresholds)
    snapshot_df = states_to_profiles(states).selectExpr(
        "card_id", *(f"{name} AS frozen_{name}" for name in PROFILE_SCHEMA)
    )
    feedback_df = compute_window_profiles(windows, states, thresholds).drop(
        "n_rows", "n_added"
    )
    joined_df = feedback_df.join(snapshot_df, "card_id", "left").fillna(
        0, snapshot_df.columns[1:]
    )
    label_exprs = {
        "snapshot_name": rule_book.against("frozen_").label(),
        "feedback_name": rule_book.label(),
    }
    labelled_df = windows.per_row(rule_book, ["card_id"], label_exprs, joined_df)
    return labelled_df.groupBy(*label_exprs).agg(
        *aliased_columns(n_rows="count(*)", n_cards="count(DISTINCT card_id)")
    )


def rule_overlap(flags: DataFrame) -> DataFrame:
    """Compute flagged row counts and Jaccard overlap for each pair of rules from ``scoring.compute_all_flags`` output."""
    flag_counts_df = flags.groupBy(*(f"{name}_flag" for name in RULE_BY_NAME)).count()

    def build_count_expr(*rule_names: str) -> str:
        return f"coalesce(sum(IF({' AND '.join(f'{name}_flag' for name in rule_names)}, count, 0)), 0)"

    pair_structs = [
        struct_of(
            rule_a=repr(a),
            rule_b=repr(b),
            n_a=build_count_expr(a),
            n_b=build_count_expr(b),
            n_both=build_count_expr(a, b),
        )
        for a, b in combinations(RULE_BY_NAME, 2)
    ]
    pair_counts_df = flag_counts_df.selectExpr(
        f"array({', '.join(pair_structs)}) AS pairs"
    ).selectExpr("inline(pairs)")
    return extend(pair_counts_df, overlap="try_divide(n_both, n_a + n_b - n_both)")


def label_precision(verdicts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each label's fraud rate among reviewed rows and its share of all confirmed fraud."""
    outcomes_by_label = with_outcomes(verdicts, reviews).groupBy("anomaly_name")
    label_counts_df = outcomes_by_label.agg(
        *aliased_columns(
            n_rows="count(*)",
            n_reviewed="count(is_fraud)",
            n_fraud="count_if(is_fraud)",
        )
    )
    # collect_list is safe here because there are at most eleven labels.
    summary_df = label_counts_df.selectExpr(
        "collect_list(struct(*)) AS labels", "sum(n_fraud) AS all_fraud"
    )
    return summary_df.selectExpr("inline(labels)", "all_fraud").selectExpr(
        *label_counts_df.columns,
        "try_divide(n_fraud, n_reviewed) AS fraud_rate",
        "try_divide(n_fraud, all_fraud) AS fraud_share",
    )


def injection_recall(
    injected_transactions: DataFrame,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score the output of ``injection.plant`` and return the label distribution for each injected fraud type."""
    verdicts_df = score(
        CardWindows(injected_transactions, Windowing(order=("seq", "copy_no"))),
        profiles,
        thresholds,
        keep=["kind"],
    )
    return (
        verdicts_df.groupBy("kind", "anomaly_name")
        .count()
        .selectExpr(
            "coalesce(kind, 'unplanted') AS planted_kind",
            "anomaly_name",
            "count AS n_rows",
            "count / sum(count) OVER (PARTITION BY kind) AS share",
            f"anomaly_name = coalesce(kind || '_anomaly_flag', '{NORMAL_LABEL}') AS is_match",
        )
    )
