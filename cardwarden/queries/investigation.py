"""Queries for fraud patterns across windows, cards and locations, and for analyst case review."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import casework, networks, patterns
from cardwarden.queries import inputs


def sliding_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of ten transactions in a sliding ten-second window, including those that span tumbling windows."""
    return patterns.sliding_bursts(inputs.archive(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive transactions on a card that imply an impossible travel speed."""
    return patterns.impossible_travel(inputs.archive(spark, folder))


def cross_card_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cards with the same holder that were used at distant locations within a minute."""
    return patterns.cross_card_conflicts(inputs.archive(spark, folder))


def daily_limit_overrun(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a card's total spend exceeds its limit."""
    return patterns.daily_limit_overruns(inputs.archive(spark, folder))


def limit_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's limit history, with the maximum transaction amount in each period."""
    return patterns.limit_periods(inputs.archive(spark, folder))


def registry_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose cardholder, limit or location does not match the reference data."""
    cards_df = inputs.table(spark, folder, "cards")
    holders_df = inputs.table(spark, folder, "card_holders")
    return patterns.registry_mismatches(
        inputs.archive(spark, folder), cards_df, holders_df
    )


def alert_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of cards connected by alerts at identical locations."""
    return networks.alert_rings(inputs.history(spark, folder))


def alert_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find regions of adjacent grid cells with alerts from multiple cards."""
    return networks.alert_hotspots(inputs.history(spark, folder))


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each card by propagating risk from cards with confirmed fraud through shared locations."""
    return networks.propagate_risk(
        inputs.archive(spark, folder), inputs.reviews(spark, folder)
    )


def compromised_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations where multiple cards were used before their first confirmed fraud."""
    return networks.find_compromised_locations(
        inputs.archive(spark, folder), inputs.reviews(spark, folder)
    )


def detection_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time elapsed and amount spent per defrauded card before confirmed fraud was first flagged."""
    return casework.detection_lag(
        inputs.scored_transactions(spark, folder), inputs.reviews(spark, folder)
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 unresolved alerts per day by expected loss."""
    return casework.review_queue(
        inputs.scored_transactions(spark, folder), inputs.reviews(spark, folder)
    )
