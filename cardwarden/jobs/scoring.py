"""Score a transaction archive in a single batch run, writing the results to new tables under ``output``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds, Windowing
from cardwarden.jobs.intake import quarantine_invalid
from cardwarden.operators.feedback import score_with_feedback
from cardwarden.operators.profiles import (
    build_card_profiles,
    to_history_rows,
    aggregate_profile_states,
)
from cardwarden.operators.scoring import score
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.actions import run_concurrently
from cardwarden.plans.scratch import save
from cardwarden.schemas import HISTORY_SCHEMA


def run_snapshot(
    transactions: DataFrame,
    history: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    windowing: Windowing = BY_ARRIVAL,
) -> DataFrame:
    """Score against a static history snapshot, write ``quarantine`` and ``verdicts``, and return the verdicts."""

    def write_verdicts() -> DataFrame:
        windows = CardWindows.of_valid_rows(transactions, windowing)
        return save(
            score(windows, build_card_profiles(history), thresholds),
            f"{output}/verdicts",
        )

    return _write_with_quarantine(write_verdicts, transactions, output)


def run_replay(
    transactions: DataFrame,
    history: DataFrame | None,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    windowing: Windowing = BY_ARRIVAL,
) -> DataFrame:
    """Reproduce streaming scoring, where each window's normal rows update the profiles used by later windows.

    Writes ``quarantine``, ``verdicts`` and ``history`` (the input history, if any, plus every scored row).
    Returns the verdicts.
    """

    def write_verdicts_and_history() -> DataFrame:
        windows = CardWindows.of_valid_rows(transactions, windowing)
        states = None if history is None else aggregate_profile_states(history)
        verdicts = save(
            score_with_feedback(windows, states, thresholds), f"{output}/verdicts"
        )
        new_rows = to_history_rows(verdicts)
        save(
            (
                new_rows
                if history is None
                else history.select(*HISTORY_SCHEMA).unionByName(new_rows)
            ),
            f"{output}/history",
        )
        return verdicts

    return _write_with_quarantine(write_verdicts_and_history, transactions, output)


def _write_with_quarantine(
    write_results: Callable[[], DataFrame], transactions: DataFrame, output: str
) -> DataFrame:
    verdicts, _ = run_concurrently(
        transactions.sparkSession,
        write_results,
        lambda: quarantine_invalid(transactions, f"{output}/quarantine"),
    )
    return verdicts
