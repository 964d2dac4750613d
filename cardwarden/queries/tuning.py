"""Queries that evaluate the detection rules and compare alternative settings."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import blocking, tuning
from cardwarden.config import Thresholds
from cardwarden.jobs.outcomes import OutcomeTable
from cardwarden.operators import injection, scoring
from cardwarden.operators.profiles import aggregate_profile_states
from cardwarden.plans.scratch import materialize, create_scratch_folder
from cardwarden.queries import inputs
from cardwarden.streaming.replay import split_into_time_chunks

SEED = 42


def inject_select(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly select transactions and anomaly types for injection, using a fixed seed."""
    assignments_df = injection.assign_random_anomalies(
        inputs.archive(spark, folder), SEED
    )
    return assignments_df.select("seq", "card_id", "eligible", "kind")


def inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Inject labelled synthetic fraud into the valid transactions and materialize the result."""
    archive_df = inputs.archive(spark, folder)
    cards_df = inputs.table(spark, folder, "cards")
    return materialize(
        injection.plant(
            injection.assign_cyclic_anomalies(archive_df), cards_df, like=archive_df
        ),
        "planted",
    )


def injection_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Report the labels assigned to each type of injected fraud."""
    return tuning.injection_recall(
        inject_anomalies(spark, folder), inputs.profiles(spark, folder)
    )


def rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each label's precision and recall against analyst-confirmed fraud."""
    return tuning.label_precision(
        inputs.scored_transactions(spark, folder), inputs.reviews(spark, folder)
    )


def block_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per label, the fraudulent and legitimate transactions a one-hour card block after an alert would stop."""
    return blocking.block_backtest(
        inputs.scored_transactions(spark, folder), inputs.reviews(spark, folder)
    )


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find rules that flag the same transactions and therefore mask each other."""
    return tuning.rule_overlap(
        scoring.compute_all_flags(
            inputs.windows(spark, folder), inputs.profiles(spark, folder)
        )
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transactions and cards each rule would flag at alternative thresholds."""
    return tuning.threshold_sweep(
        inputs.windows(spark, folder), inputs.profiles(spark, folder)
    )


def window_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the label distribution across window sizes."""
    return tuning.window_size_sweep(
        inputs.archive(spark, folder), inputs.profiles(spark, folder)
    )


def score_options(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose label changes with sticky flags disabled and location jumps counted in any direction."""
    thresholds = Thresholds(sticky=False, jumps_any_direction=True)
    return tuning.changed_labels(
        inputs.windows(spark, folder), inputs.profiles(spark, folder), thresholds
    )


def feedback_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare labels from static profiles with labels from continuously updated profiles."""
    return tuning.feedback_effect(
        inputs.windows(spark, folder),
        aggregate_profile_states(inputs.history(spark, folder)),
    )


def review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert reviews in three batches, newest first, then replay the middle batch and return the outcome table."""
    table = OutcomeTable(spark, create_scratch_folder(spark, "outcomes"))
    oldest_df, middle_df, newest_df = split_into_time_chunks(
        inputs.reviews(spark, folder), 3, clock="reviewed_at"
    )
    for index, batch_df in enumerate([newest_df, middle_df, oldest_df, middle_df]):
        table.merge(batch_df, f"delivery-{index}")
    return table.read(inputs.archive(spark, folder))
