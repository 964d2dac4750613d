"""Score an archive incrementally by day, with each run resuming from the state persisted by earlier runs."""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds, Windowing
from cardwarden.functions.clock import ARRIVAL_DAY, DAY, utc_day_start
from cardwarden.functions.columns import extend
from cardwarden.operators.feedback import score_with_feedback
from cardwarden.operators.profiles import (
    PROFILE_STATE_SCHEMA,
    to_history_rows,
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.reviews import get_review_outcomes
from cardwarden.operators.validation import (
    check_transactions,
    refused,
    valid_transactions,
)
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.actions import cached, run_concurrently
from cardwarden.plans.scratch import BatchScratch
from cardwarden.schemas import (
    HISTORY_SCHEMA,
    PROFILE_SCHEMA,
    REJECTED_TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
    Schema,
    cast_exprs,
    to_ddl,
)
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import DailyTable

_STORED_STATE: Schema = {**PROFILE_STATE_SCHEMA, "n_added": "bigint"}


class DailyScoring(ABC):
    """Base class for daily scoring with feedback. State is persisted under ``folder``, so days can run separately.

    ``opening`` holds the initial profile states, built from the history. ``verdicts`` and ``quarantine`` are
    partitioned by the UTC ``day`` of arrival.
    """

    verdict_schema: Schema = VERDICT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        windowing: Windowing = BY_ARRIVAL,
    ) -> None:
        if windowing.clock != "arrived_at" or DAY % windowing.seconds:
            raise ValueError(
                "a daily run needs windows on arrived_at that end at midnight"
            )
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.thresholds = thresholds
        self.windowing = windowing
        self._verdicts = DailyTable(spark, f"{folder}/verdicts", self.verdict_schema)
        self._quarantine = DailyTable(
            spark, f"{folder}/quarantine", REJECTED_TRANSACTION_SCHEMA
        )
        self._states = DailyTable(spark, f"{folder}/profiles", _STORED_STATE)

    def start(self, history: DataFrame) -> None:
        """Write the initial profile states if they do not exist yet."""
        if not self.folder.has("opening"):
            states = extend(aggregate_profile_states(history), n_added="0")
            self.folder.publish(
                "opening", states.selectExpr(*cast_exprs(_STORED_STATE))
            )

    def verdicts(self) -> DataFrame:
        """Return the verdicts for all processed days."""
        return self._verdicts.read()

    @abstractmethod
    def _states_before(self, day: date) -> DataFrame:
        """Return the profile states as of the start of ``day``."""

    def _opening(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_STORED_STATE)).parquet(
            f"{self.folder.path}/opening"
        )

    def _score(self, transactions: DataFrame, day: date) -> None:
        arrivals = transactions.filter(
            f"arrived_at >= {utc_day_start(day)} AND arrived_at < {utc_day_start(day + timedelta(1))}"
        )
        self._quarantine.replace(day, refused(check_transactions(arrivals)))
        with BatchScratch() as scratch:
            windows = CardWindows(
                valid_transactions(arrivals),
                self.windowing,
                scratch.materialize,
                like=arrivals,
            )
            verdicts = score_with_feedback(
                windows, self._states_before(day), self.thresholds, with_profile=True
            )
            self._verdicts.replace(day, verdicts)


class Backfill(DailyScoring):
    """Backfill verdicts from an archive. Each ``profiles`` partition is a full end-of-day snapshot.

    Rerunning a day overwrites all of its partitions. If its input has changed, all later days must be rerun
    as well.
    """

    def run_day(self, transactions: DataFrame, day: date) -> None:
        """Score the transactions that arrived on ``day`` and merge their normal rows into the profile table."""
        self._score(transactions, day)
        new_states = extend(
            aggregate_profile_states(to_history_rows(self._verdicts.read(day))),
            n_added="n_normal",
        )
        self._states.replace(
            day,
            merge_states(
                self._states_before(day).unionByName(new_states), n_added="sum(n_added)"
            ),
        )

    def run_all(self, transactions: DataFrame) -> list[date]:
        """Process every arrival date in ascending order and return those dates."""
        days = arrival_days(transactions)
        for day in days:
            self.run_day(transactions, day)
        return days

    def profiles(self) -> DataFrame:
        """Return the current profiles. ``n_added`` counts the normal rows contributed by the daily runs."""
        return states_to_profiles(self._states_before(date.max)).select(
            "card_id", "n_normal", "n_added", *PROFILE_SCHEMA
        )

    def _states_before(self, day: date) -> DataFrame:
        prior_days = [
            partition_day
            for partition_day in self._states.days()
            if partition_day < day
        ]
        return self._states.read(prior_days[-1]) if prior_days else self._opening()


class ReviewFeedback(DailyScoring):
    """Nightly scoring with analyst overrides: profiles include cleared alerts and exclude confirmed fraud.

    ``history`` holds the scored rows, partitioned by day, with their ``seq`` and current flags. Each ``profiles``
    partition aggregates only that day's normal rows, so a decision rewrites only its transaction's partitions.
    Verdict labels never change.
    """

    verdict_schema = {
        **VERDICT_SCHEMA,
        "profile": f"struct<{to_ddl({'n_normal': 'bigint', **PROFILE_SCHEMA})}>",
    }

    def run_day(self, transactions: DataFrame, reviews: DataFrame, day: date) -> None:
        """Apply the review decisions made before ``day``, then score that day. Days already processed are skipped."""
        if day not in self._verdicts.days():
            self.apply_decisions(reviews.filter(f"reviewed_at < {utc_day_start(day)}"))
            self._score(transactions, day)
        if day not in self._history.days():
            self._store_history(day, get_review_outcomes(reviews.limit(0)))

    def apply_decisions(self, reviews: DataFrame) -> None:
        """Set each scored row's flag from its outcome across all reviews to date. Unreviewed rows keep their flags."""
        with cached(get_review_outcomes(reviews)) as outcomes:
            mismatched = (
                self.history()
                .join(outcomes, "seq")
                .filter("is_fraud != (anomaly_flag = 'Y')")
            )
            affected_days = {
                day for (day,) in mismatched.select("day").distinct().collect()
            }
            affected_days |= set(self._verdicts.days()) - set(self._history.days())
            run_concurrently(
                self.spark,
                *(partial(self._store_history, day, outcomes) for day in affected_days),
            )

    def history(self) -> DataFrame:
        """Return the history rows added by the daily runs, with their ``seq`` and ``day``."""
        return self._history.read()

    @cached_property
    def _history(self) -> DailyTable:
        return DailyTable(
            self.spark,
            f"{self.folder.path}/history",
            {"seq": "bigint", **HISTORY_SCHEMA},
        )

    def _store_history(self, day: date, outcomes: DataFrame) -> None:
        """Overwrite the profile state and history partitions for ``day``, applying review outcomes.

        States are written first: if the history write fails, the stale flags make the next run retry both writes.
        """
        joined = self._verdicts.read(day).join(outcomes, "seq", "left")
        flagged = extend(
            joined,
            anomaly_flag="CASE is_fraud WHEN true THEN 'Y' WHEN false THEN 'N' ELSE anomaly END",
        )
        with cached(
            flagged.selectExpr("seq", *cast_exprs(HISTORY_SCHEMA))
        ) as history_rows:
            self._states.replace(
                day, extend(aggregate_profile_states(history_rows), n_added="n_normal")
            )
            self._history.replace(day, history_rows)

    def _states_before(self, day: date) -> DataFrame:
        prior_states = (
            self._states.read().filter(f"day < DATE '{day.isoformat()}'").drop("day")
        )
        return merge_states(self._opening().unionByName(prior_states))


def arrival_days(transactions: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates in ascending order."""
    return sorted(
        day for (day,) in transactions.selectExpr(ARRIVAL_DAY).distinct().collect()
    )
