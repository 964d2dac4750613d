"""Queries that score archived transactions and evaluate individual rules."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.config import BY_EVENT_TIME
from cardwarden.jobs.backfill import Backfill, ReviewFeedback, arrival_days
from cardwarden.jobs.scoring import run_replay, run_snapshot
from cardwarden.operators import feedback, messages, scoring
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.scratch import create_scratch_folder
from cardwarden.queries import inputs
from cardwarden.schemas import EVIDENCE_SCHEMA

_WINDOWED_LABEL_COLUMNS = ("seq", "card_id", "window_start", "anomaly_name", "anomaly")


def score_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Label each valid transaction by evaluating the ten rules against the stored history."""
    archive = inputs.archive(spark, folder)
    verdicts = run_snapshot(
        archive, inputs.history(spark, folder), create_scratch_folder(spark, "snapshot")
    )
    return verdicts.select("seq", "card_id", "amount", "anomaly_name", "anomaly")


def score_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive from a cold start and return the labels the live detector would have assigned."""
    archive = inputs.archive(spark, folder)
    return run_replay(archive, None, create_scratch_folder(spark, "replay")).select(
        *_WINDOWED_LABEL_COLUMNS
    )


def score_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive day by day and return the profile table. The last day is rerun, which is idempotent."""
    archive = inputs.archive(spark, folder)
    backfill = Backfill(spark, create_scratch_folder(spark, "backfill"))
    backfill.start(inputs.history(spark, folder))
    if days := backfill.run_all(archive):
        backfill.run_day(archive, days[-1])
    return backfill.profiles()


def review_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return labels, the profiles used for scoring and final flags, with analyst decisions to date applied nightly."""
    archive = inputs.archive(spark, folder)
    reviews = inputs.reviews(spark, folder)
    job = ReviewFeedback(spark, create_scratch_folder(spark, "review-feedback"))
    job.start(inputs.history(spark, folder))
    for day in arrival_days(archive):
        job.run_day(archive, reviews, day)
    job.apply_decisions(reviews)
    final_flags = job.history().selectExpr("seq", "anomaly_flag AS final_flag")
    return (
        job.verdicts()
        .select("seq", "card_id", "anomaly_name", "profile.*")
        .join(final_flags, "seq")
    )


def score_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Label transactions using event-time windows, so late-arriving rows are scored with their original burst."""
    windows = CardWindows.of_valid_rows(inputs.archive(spark, folder), BY_EVENT_TIME)
    return scoring.score(windows, inputs.profiles(spark, folder)).select(
        *_WINDOWED_LABEL_COLUMNS
    )


def encode_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's label and evidence, along with their serialized JSON ``message``."""
    encoded_df = messages.encode_verdicts(inputs.scored_transactions(spark, folder))
    return encoded_df.selectExpr(
        "seq", "anomaly_name", *EVIDENCE_SCHEMA, "payload AS message"
    )


def profile_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile used for each window in a cold-start replay and the number of rows the window added."""
    return feedback.compute_window_profiles(inputs.windows(spark, folder))


def window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the features used by the rules for each card and window."""
    return scoring.compute_window_features(inputs.windows(spark, folder))


def sticky_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ten flags for each transaction, before rule priority is applied."""
    return scoring.compute_all_flags(
        inputs.windows(spark, folder), inputs.profiles(spark, folder)
    )


def rule_limit_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return large payments just under an increased limit, plus the remaining rows in their windows."""
    return _apply_profile_rule(
        spark, folder, "limit_change", "amount", "card_limit", "last_limit"
    )


def rule_close_to_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return unusually frequent payments just under the limit, plus the remaining rows in their windows."""
    return _apply_profile_rule(
        spark, folder, "close_to_limit", "amount", "card_limit", "avg_time"
    )


def rule_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Return windows in which a card was used at least ten times."""
    return scoring.get_high_frequency_windows(inputs.transactions(spark, folder))


def rule_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments above the card limit, plus the remaining rows in their windows."""
    return scoring.get_flagged_rows(
        inputs.windows(spark, folder), "limit", ["amount", "card_limit"]
    )


def rule_micro(spark: SparkSession, folder: str) -> DataFrame:
    """Return windows with three or more micropayments, a sign of card testing."""
    return scoring.get_flagged_amounts(inputs.windows(spark, folder), "micro")


def rule_card_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Return windows in which the location jumps north or east by more than three degrees, a sign of card cloning."""
    return scoring.get_location_jump_windows(inputs.windows(spark, folder))


def rule_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Return windows with three or more payments whose amounts are multiples of 100."""
    return scoring.get_flagged_amounts(inputs.windows(spark, folder), "rounded")


def rule_identical(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose amount occurs three or more times in a window, plus the remaining rows in that window."""
    return scoring.get_flagged_rows(
        inputs.windows(spark, folder), "identical", ["amount", "n_same", "n_rows"]
    )


def rule_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments far from the card's average location, plus the remaining rows in their windows."""
    return _apply_profile_rule(
        spark, folder, "geo", "location_1", "location_2", "avg_loc1", "avg_loc2"
    )


def rule_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments above five times the card's mean amount, plus the remaining rows in their windows."""
    return _apply_profile_rule(spark, folder, "value", "amount", "avg_amount")


def _apply_profile_rule(
    spark: SparkSession, folder: str, rule_name: str, *keep: str
) -> DataFrame:
    return scoring.get_flagged_rows(
        inputs.windows(spark, folder), rule_name, keep, inputs.profiles(spark, folder)
    )
