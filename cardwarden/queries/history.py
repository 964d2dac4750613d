"""Queries on the history table and the card profiles derived from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import baselines, sketches
from cardwarden.jobs import history
from cardwarden.jobs.retention import RetainedHistory
from cardwarden.operators.profiles import attach_profiles
from cardwarden.plans.scratch import create_scratch_folder
from cardwarden.queries import inputs
from cardwarden.schemas import HISTORY_SCHEMA, PROFILE_SCHEMA, REJECTED_MESSAGE_SCHEMA
from cardwarden.sources.tables import FolderTable


def card_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each card's baseline profile from its normal transactions."""
    return inputs.profiles(spark, folder)


def join_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid transaction to its card's profile, marking cards without one as cold starts."""
    enriched_df = attach_profiles(
        inputs.archive(spark, folder), inputs.profiles(spark, folder)
    )
    return enriched_df.select("seq", "card_id", "amount", "is_cold", *PROFILE_SCHEMA)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time since each card's previous normal payment."""
    return baselines.compute_transaction_gaps(inputs.history(spark, folder))


def profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day snapshots of each card's profile, for explaining past decisions."""
    return baselines.profiles_by_day(inputs.history(spark, folder))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each card's last seven days with its earlier baseline."""
    return baselines.profile_drift(inputs.history(spark, folder))


def robust_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's mean amount, excluding outliers that were stored as normal."""
    return baselines.robust_profiles(inputs.history(spark, folder))


def locked_out_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards that have had every payment flagged for at least a day."""
    return baselines.locked_out_cards(inputs.history(spark, folder))


def relocation_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts each permanently relocated card would avoid if its profile were reset to the new location."""
    return baselines.simulate_profile_reset(
        inputs.archive(spark, folder), inputs.history(spark, folder)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of each card's normal transaction amounts."""
    return sketches.amount_percentiles(inputs.history(spark, folder))


def sink_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the verdict feed with the history table, reporting matched and unmatched rows per day."""
    return history.reconcile(
        inputs.table(spark, folder, "verdict_messages"), inputs.history(spark, folder)
    )


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merge missing published verdicts into a copy of the history table and return the result."""
    scratch_path = create_scratch_folder(spark, "repair")
    table = FolderTable(spark, f"{scratch_path}/history", HISTORY_SCHEMA)
    table.append(inputs.history(spark, folder), "opening")
    quarantine = FolderTable(
        spark, f"{scratch_path}/quarantine", REJECTED_MESSAGE_SCHEMA
    )
    history.repair(
        inputs.table(spark, folder, "verdict_messages"), table, quarantine, "repair"
    )
    return table.read()


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history into a table partitioned by day and return its manifest."""
    return history.compact(
        inputs.history(spark, folder),
        f"{create_scratch_folder(spark, 'compaction')}/history",
    )


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report each card's live and archived rows and unchanged profile after two weekly retention runs and a rerun."""
    table = RetainedHistory(spark, create_scratch_folder(spark, "retention"))
    table.append(inputs.history(spark, folder), "opening")
    for day in (10, 17, 17):
        table.retire(datetime(2025, 2, day, tzinfo=UTC))
    return table.profiles()
