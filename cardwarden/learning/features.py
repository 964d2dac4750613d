"""Build model features from a transaction, its window and its card's profile. IDs and reviews are never features."""

from pyspark.sql import DataFrame

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.geo import chebyshev_degrees
from cardwarden.operators.rules import RULE_BY_NAME, RuleBook
from cardwarden.operators.windows import CardWindows

# Identifier columns, excluded from model inputs.
ROW_KEYS = ("seq", "card_id")


def numeric_feature_expressions(rule_book: RuleBook) -> dict[str, str]:
    """Return SQL expressions for non-negative, log-scaled features, where higher values are more anomalous.

    Valid transactions have bounded fields, so feature values are finite and below 100 even for extreme outliers.
    """
    raw_exprs = {
        "amount_to_mean": "IF(avg_amount > 0, amount / avg_amount, 1)",
        "amount_to_limit": "amount / greatest(card_limit, 1)",
        "smallness": "10 / greatest(amount, 0.01D)",
        "limit_raise": "IF(last_limit > 0, card_limit / last_limit - 1, 0)",
        "degrees_from_usual": f"IF(avg_loc1 != 0 AND avg_loc2 != 0, {chebyshev_degrees('avg_loc1', 'avg_loc2')}, 0)",
        "other_rows": "n_rows - 1",
        "equal_amounts": "n_same - 1",
        "round_amounts": rule_book.statistic("n_rounded"),
        "longest_step": rule_book.under(jumps_any_direction=True).statistic("max_diff"),
    }
    return {name: f"log1p(greatest({expr}, 0))" for name, expr in raw_exprs.items()}


def build_numeric_features(windows: CardWindows, profiles: DataFrame) -> DataFrame:
    """Return each transaction's ``ROW_KEYS`` and one column per numeric feature."""
    rule_book = RuleBook()
    return windows.per_row(
        rule_book, ROW_KEYS, numeric_feature_expressions(rule_book), profiles
    )


def build_transaction_features(
    windows: CardWindows,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each transaction's ``ROW_KEYS``, numeric features, and boolean features such as rule hits."""
    rule_book = RuleBook(thresholds)
    boolean_exprs = {
        **{f"hits_{name}": rule_book.hit(name) for name in RULE_BY_NAME},
        "jumps_any_way": rule_book.under(jumps_any_direction=True).hit("card_copy"),
        "is_cold": "n_normal = 0",
        "near_limit_in_run": f"n_rows > 1 AND {thresholds.fill(RULE_BY_NAME['close_to_limit'].row_test)}",
        "is_refund_or_zero": "amount <= 0",
    }
    return windows.per_row(
        rule_book,
        ROW_KEYS,
        numeric_feature_expressions(rule_book) | boolean_exprs,
        profiles,
    )


def feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names, excluding ``ROW_KEYS``."""
    return [name for name in features.columns if name not in ROW_KEYS]
