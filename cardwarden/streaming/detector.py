"""The streaming detector: reads card messages and writes verdicts and history rows.

Spark's keyed state would hold a card's open window in a single task, and a corporate card's window can grow without
bound. Buffered rows and profile states are therefore stored as tables in the job's folder, and each batch scores the
windows it closes using the batch operators. Every write is tagged with the batch key and every read sees the state from
before that batch, so a batch retried after any failure produces the same verdicts and stores them once.
"""

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds, Windowing
from cardwarden.functions.clock import MICROS_PER_SECOND, interval_end_micros
from cardwarden.functions.columns import extend
from cardwarden.jobs.corrections import CorrectableHistory
from cardwarden.operators.feedback import score_with_feedback
from cardwarden.operators.messages import (
    echo_verdicts,
    encode_verdicts,
    read_card_messages,
)
from cardwarden.operators.profiles import (
    PROFILE_STATE_SCHEMA,
    to_history_rows,
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.windows import CardWindows
from cardwarden.plans.actions import fan_out
from cardwarden.plans.scratch import BatchScratch
from cardwarden.schemas import PROFILE_SCHEMA, TRANSACTION_SCHEMA
from cardwarden.sources.tables import Sink, StateTable
from cardwarden.sources.topics import StreamSource
from cardwarden.streaming.frontier import BEGINNING, WatermarkBufferedJob
from cardwarden.streaming.job import stop_between_batches

# A verdict's label plus the full profile that its window was scored against.
AUDITED_VERDICT_SCHEMA = {
    "seq": "bigint",
    "card_id": "bigint",
    "anomaly_name": "string",
    "n_normal": "bigint",
    **PROFILE_SCHEMA,
}

_POLL_SECONDS = 0.05


class Detector(WatermarkBufferedJob):
    """Score each card's messages window by window, against a profile updated from its normal transactions.

    A window closes when the source's watermark, based on broker timestamps, passes its end, so verdicts do not depend
    on reruns or batch boundaries. With ``wall_clock``, messages are timestamped on read and windows close on processing
    time, even while the source is idle. With ``echo``, a verdict's event is the full original JSON object rather than
    just its seven fields. ``audit`` receives one ``AUDITED_VERDICT_SCHEMA`` row per verdict.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        verdicts: Sink,
        history: Sink,
        quarantine: Sink | None,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        window_seconds: int = BY_ARRIVAL.seconds,
        grace_seconds: int = 0,
        wall_clock: bool = False,
        echo: bool = False,
        audit: Sink | None = None,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self.verdicts = verdicts
        self.history = history
        self.thresholds = thresholds
        self.windowing = Windowing(window_seconds, order=source.order)
        self.grace_seconds = grace_seconds
        self.wall_clock = wall_clock
        self.echo = echo
        self.audit = audit
        self.held_schema = TRANSACTION_SCHEMA | ({"as_sent": "string"} if echo else {})
        self._states = StateTable(
            spark, f"{folder}/profiles", PROFILE_STATE_SCHEMA, merge_states
        )
        self._last_tick = self._last_arrival = BEGINNING

    def learn_from(self, history: DataFrame) -> None:
        """Bootstrap the profiles from existing history. Does nothing if the job already has profile state."""
        if not self._states.is_started():
            self._states.upsert(aggregate_profile_states(history), "opening")

    def correct_history(
        self, added_df: DataFrame, reflagged_df: DataFrame, correction_id: str
    ) -> None:
        """Apply ``CorrectableHistory.correct`` between runs and rebuild the profiles of the affected cards.

        Profiles are rebuilt from the history table, so it must also contain the bootstrap history. Open windows stay
        open and are scored against the new profiles. Repeating a ``correction_id`` is a no-op.
        """
        if not isinstance(self.history, CorrectableHistory):
            raise TypeError("the detector's history must be a CorrectableHistory")
        if not self.is_between_batches():
            raise RuntimeError(
                "a batch is running or has failed; let the detector catch up first"
            )
        affected_cards = self.history.correct(added_df, reflagged_df, correction_id)
        rebuilt_states = aggregate_profile_states(self.history.read()).join(
            affected_cards, "card_id", "left_semi"
        )
        unchanged_states = self._states.read().join(
            affected_cards, "card_id", "left_anti"
        )
        self._states.replace(
            unchanged_states.unionByName(rebuilt_states), f"correction.{correction_id}"
        )

    def profiles(self) -> DataFrame:
        """Return the profiles that the next windows will be scored against."""
        return states_to_profiles(self._states.read())

    def run_until_idle(
        self,
        publishers: Iterable[Callable[[], None]] = (),
        trigger_interval: str = "1 second",
    ) -> None:
        """Run in wall-clock mode until the source is idle and its last window has closed.

        Each callback in ``publishers`` writes to the source and is called once the previous one's window has ended.
        """
        if not self.wall_clock:
            raise ValueError(
                "only the wall clock closes windows while the feed is idle; use finish"
            )
        self._last_arrival = BEGINNING if self.open_rows().isEmpty() else _now_micros()
        query = self.start(trigger_interval)
        window_micros = self.windowing.seconds * MICROS_PER_SECOND
        try:
            for publish in publishers:
                _wait_until(
                    query,
                    lambda: _now_micros() // window_micros
                    > self._last_arrival // window_micros,
                )
                publish()
                self._await_backlog(query)
            self._await_backlog(query)
            _wait_until(
                query,
                lambda: self._last_tick // window_micros
                > self._last_arrival // window_micros,
            )
        finally:
            stop_between_batches(query)
        if error := query.exception():
            raise error

    @property
    def closes_at(self) -> str:
        """The SQL expression for the end of a payment's window, in microseconds."""
        return interval_end_micros("arrived_at", self.windowing.seconds)

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode card messages, keeping the raw payload in ``as_sent`` if ``echo`` is enabled."""
        decoded_df = read_card_messages(messages)
        return extend(decoded_df, as_sent="payload") if self.echo else decoded_df

    def stream(self) -> DataFrame:
        """Return the stream of messages and the end-of-input signal, plus one tick per second in wall-clock mode."""
        if not self.wall_clock:
            return super().stream()
        ticks = self.spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        stream_df = (
            super()
            .stream()
            .unionByName(ticks.selectExpr("'tick' AS signal"), allowMissingColumns=True)
        )
        return extend(stream_df, arrived_at="current_timestamp()")

    def writes(self, df: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Return the write action that scores the windows closed by this batch."""
        return [lambda: self._score(df, batch_key)]

    def _frontier(
        self, batch_df: DataFrame, buffered_df: DataFrame, batch_stats: Row
    ) -> int:
        if not self.wall_clock or batch_stats.clock is None:
            return super()._frontier(batch_df, buffered_df, batch_stats)
        if batch_stats.oldest is not None:
            self._last_arrival = batch_stats.clock
        self._last_tick = batch_stats.clock
        return batch_stats.clock

    def _await_backlog(self, query: StreamingQuery) -> None:
        """Wait until the current backlog has been read.

        A batch lists its files before it reads the clock, so only the second batch from now is guaranteed to see them all.
        """
        for _ in range(2):
            start_micros = _now_micros()
            _wait_until(
                query, lambda: self._last_tick > max(start_micros, self._last_arrival)
            )

    def _score(self, transactions: DataFrame, batch_key: str) -> None:
        states = self._states.read(
            before=batch_key, keys=transactions.select("card_id")
        )
        encode = echo_verdicts if self.echo else encode_verdicts
        writes = [
            lambda verdicts: self.history.append(to_history_rows(verdicts), batch_key),
            lambda verdicts: self.verdicts.append(encode(verdicts), batch_key),
            lambda verdicts: self._states.upsert(
                aggregate_profile_states(to_history_rows(verdicts)), batch_key
            ),
        ]
        if self.audit:
            audit_cols = "seq", "card_id", "anomaly_name", "profile.*"
            writes.append(
                lambda verdicts: self.audit.append(
                    verdicts.select(*audit_cols), batch_key
                )
            )
        with BatchScratch() as scratch:
            windows = CardWindows(transactions, self.windowing, scratch.materialize)
            passthrough_cols = tuple(self.held_schema)
            fan_out(
                score_with_feedback(
                    windows, states, self.thresholds, passthrough_cols, bool(self.audit)
                ),
                *writes,
            )


def _now_micros() -> int:
    return time.time_ns() // 1000


def _wait_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Poll until ``condition`` is true or the query terminates. Raises the query's exception if it failed."""
    while not (condition() or query.awaitTermination(_POLL_SECONDS)):
        pass
