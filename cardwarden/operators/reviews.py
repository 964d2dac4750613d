"""Analyst reviews of transactions. The outcome is the latest conclusive review, ordered by time and then id."""

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns

# A struct that sorts by review time and then id. It is null for an inconclusive review.
DECISION_EXPR = (
    "IF(is_fraud IS NULL, NULL, struct(reviewed_at, review_id, is_fraud, fraud_kind))"
)

# The holdout set is split by card, so that a model is evaluated on cards it was not trained on.
IS_HELD_OUT = "pmod(card_id, 4) = 1"


def get_review_outcomes(reviews: DataFrame) -> DataFrame:
    """Return ``is_fraud`` and ``fraud_kind`` from the latest conclusive review of each ``seq`` that has one."""
    latest_decisions = (
        reviews.filter("is_fraud IS NOT NULL")
        .groupBy("seq")
        .agg(*aliased_columns(decision=f"max({DECISION_EXPR})"))
    )
    return latest_decisions.select("seq", "decision.is_fraud", "decision.fraud_kind")


def with_outcomes(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each transaction's review outcome (null if it has none) and whether its card is ``held_out``."""
    return extend(
        df.join(get_review_outcomes(reviews), "seq", "left"), held_out=IS_HELD_OUT
    )
