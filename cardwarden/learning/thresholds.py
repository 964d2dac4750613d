"""Tune rule thresholds using analysts' reviews as labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cardwarden.analytics.tuning import MAIN_THRESHOLD, grid_flag_expressions
from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.columns import aliased_columns, struct_of
from cardwarden.operators.reviews import with_outcomes
from cardwarden.operators.rules import RuleBook
from cardwarden.operators.windows import CardWindows

SEARCH_GRID = dict.fromkeys(("value", "geo", "freq"), range(2, 21))


def fit_thresholds(
    windows: CardWindows,
    profiles: DataFrame,
    reviews: DataFrame,
    grid: Mapping[str, Sequence[int]] = SEARCH_GRID,
    current: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Select each rule's threshold with the best F1 on the training cards. Ties go to the largest threshold.

    ``test_f1`` is its F1 on the held-out cards, and ``default_test_f1`` is that of the current threshold, if it is in
    the grid. All thresholds are evaluated in one pass over the windows.
    """
    rule_book = RuleBook(current)
    trials = grid_flag_expressions(rule_book, grid)
    flags = {f"trial_{i}": flag for i, flag in enumerate(trials.values())}
    reviewed = with_outcomes(
        windows.per_row(rule_book, ["seq", "card_id"], flags, profiles), reviews
    )
    counts = (
        reviewed.filter("is_fraud IS NOT NULL")
        .groupBy("held_out", "is_fraud")
        .agg(
            *aliased_columns(
                n_rows="count(*)", **{column: f"count_if({column})" for column in flags}
            )
        )
    )
    # A zero-count placeholder row keeps every trial in the result when there are no reviews.
    counts = counts.unionByName(
        counts.sparkSession.range(1).selectExpr("0L AS n_rows"),
        allowMissingColumns=True,
    )
    trial_structs = [
        struct_of(
            rule_name=repr(name),
            threshold=str(value),
            is_current=str(value == getattr(current, MAIN_THRESHOLD[name])),
            n_flagged=column,
        )
        for (name, value), column in zip(trials, flags)
    ]
    f1_scores = (
        counts.selectExpr(
            "held_out",
            "is_fraud",
            "n_rows",
            f"inline(array({', '.join(trial_structs)}))",
        )
        .groupBy("rule_name", "threshold", "is_current")
        .agg(*aliased_columns(train_f1=_f1("NOT held_out"), test_f1=_f1("held_out")))
    )
    best = f1_scores.groupBy("rule_name").agg(
        *aliased_columns(
            best="max(struct(train_f1, threshold, test_f1))",
            default_test_f1="max(IF(is_current, test_f1, NULL))",
        )
    )
    return best.select(
        "rule_name",
        "best.threshold",
        "best.train_f1",
        "best.test_f1",
        "default_test_f1",
    )


def _f1(condition: str) -> str:
    true_positives = f"sum(IF({condition} AND is_fraud, n_flagged, 0))"
    flagged_plus_fraud = f"sum(IF({condition}, n_flagged + IF(is_fraud, n_rows, 0), 0))"
    return f"coalesce(try_divide(2 * {true_positives}, {flagged_plus_fraud}), 0)"
