"""Queries for alert dashboards and feed health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import alerts, feed_health, sketches
from cardwarden.operators.messages import read_counter_messages
from cardwarden.operators.validation import accepted
from cardwarden.queries import inputs

SEED = 42


def label_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each verdict's time and amount with the name, colour and marker size of its plot series."""
    return alerts.add_plot_series(
        inputs.verdicts(spark, folder), inputs.table(spark, folder, "anomaly_labels")
    )


def plot_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample up to 500 points per label for the monitor's plot."""
    return alerts.sample_per_label(inputs.verdicts(spark, folder), SEED)


def running_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running alert counts in arrival order, overall and per label."""
    return alerts.number_alerts(inputs.verdicts(spark, folder))


def alert_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up verdict counts, card counts and alert rates by day and label, with subtotals."""
    return alerts.alert_rollup(inputs.verdicts(spark, folder))


def top_alerted_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten cards by alert count for each label."""
    return alerts.top_alerted_cards(inputs.alerts(spark, folder))


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's alerts into cases so that analysts review each burst only once."""
    return alerts.sessionize_alerts(inputs.alerts(spark, folder))


def holder_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alert counts and flagged amounts per cardholder."""
    cards_df = inputs.table(spark, folder, "cards")
    holders_df = inputs.table(spark, folder, "card_holders")
    return alerts.holder_exposure(inputs.history(spark, folder), cards_df, holders_df)


def alert_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute alert rates on a one-degree latitude/longitude grid."""
    return alerts.alert_grid(inputs.history(spark, folder))


def approx_alerted_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cards with alerts, per day and over the trailing week."""
    return sketches.approx_alerted_card_counts(inputs.history(spark, folder))


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's heavy-hitter cards, counting both valid and invalid rows."""
    return sketches.find_heavy_hitters(inputs.archive(spark, folder))


def approx_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly percentiles of terminal-to-broker latency."""
    return sketches.delivery_delays(inputs.transactions(spark, folder))


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions that arrive behind the five-second watermark, with their lateness."""
    return feed_health.late_transactions(inputs.archive(spark, folder))


def counter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing and duplicate messages in the counter probe feed."""
    return feed_health.counter_gaps(
        accepted(read_counter_messages(inputs.table(spark, folder, "counter_messages")))
    )


def verdict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find published verdicts whose label, flag or evidence violates the message format."""
    return feed_health.audit_verdicts(
        inputs.verdicts(spark, folder, with_evidence=True)
    )


def alert_grounds(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each published alert's event and evidence support its label."""
    return feed_health.verify_alert_evidence(
        inputs.alerts(spark, folder, with_evidence=True)
    )
