"""Buffer rows until the watermark passes them, so that results do not depend on micro-batch boundaries.

A job's *watermark* is the arrival time before which its input is considered complete. It never exceeds

- the earliest time that unread files or lagging partitions can still deliver, so a backlog may be out of order;
- the time reached by two distinct cards, so one terminal's clock skew cannot close another card's window;
- the latest time in the batch itself, minus a grace period for messages that have not been published yet.

A row is *late* if it arrives after later data has been emitted. It is neither dropped nor treated as on time:
it is processed together with other equally late rows and recorded in the job's ``late_rows``.
"""

import uuid
from abc import abstractmethod
from collections.abc import Callable
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from cardwarden.functions.clock import MICROS_PER_SECOND
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.validation import accepted
from cardwarden.plans.actions import run_concurrently
from cardwarden.schemas import ARRIVAL_SCHEMA, Schema
from cardwarden.sources.folders import Folder
from cardwarden.sources.merging import MERGE_EVERY
from cardwarden.sources.tables import FolderTable, StateTable
from cardwarden.streaming.job import MessageJob

LATE_ROW_SCHEMA: Schema = {**ARRIVAL_SCHEMA, "card_id": "bigint"}

# Sentinel lower and upper bounds for all timestamps, in epoch microseconds.
BEGINNING, END_OF_TIME = -(2**62), 2**62

_ARRIVAL_MICROS_EXPR = "unix_micros(arrived_at)"
# ``signal`` is the row type: a source "message", a wall-clock "tick", or an "end" of input marker.
_BATCH_STATS_EXPRS = {
    "has_ended": "bool_or(signal = 'end')",
    "clock": f"max({_ARRIVAL_MICROS_EXPR})",
    "oldest": f"min({_ARRIVAL_MICROS_EXPR}) FILTER (WHERE signal = 'message' AND reason IS NULL)",
}


class WatermarkState(NamedTuple):
    """A batch's watermark (``frontier``), and the time up to which rows had been emitted before and after it."""

    frontier: int
    released_before: int
    released_until: int


class WatermarkStore:
    """Persist a job's latest watermark state before the batch's other writes, so a retry emits the same rows."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def for_batch(
        self, batch_key: str, compute_bounds: Callable[[], tuple[int, int]]
    ) -> WatermarkState:
        """Get or create the batch's state. ``compute_bounds`` returns the watermark and the latest close time due."""
        filenames = self._folder.names()
        version = 0
        last_state = WatermarkState(BEGINNING, BEGINNING, BEGINNING)
        if filenames:
            version, *values, last_key = filenames[-1].split("_", 4)
            last_state = WatermarkState(*map(int, values))
            if last_key == batch_key:
                return last_state
        watermark, released_until = compute_bounds()
        state = WatermarkState(
            watermark,
            last_state.released_until,
            max(released_until, last_state.released_until),
        )
        self._folder.publish_text(
            "_".join([f"{int(version) + 1:012d}", *map(str, state), batch_key]),
            repr(state),
        )
        for filename in filenames:
            self._folder.withdraw(filename)
        return state


class WatermarkBufferedJob(MessageJob):
    """Base class for jobs that buffer rows in a state table until the watermark passes them.

    ``held_schema`` is the buffer's schema and must include ``card_id``. ``writes`` receives the rows a batch emits.
    """

    held_schema: Schema
    grace_seconds: int = 0

    @property
    @abstractmethod
    def closes_at(self) -> str:
        """SQL expression for the watermark, in microseconds, at which a buffered row's window closes."""

    def hold(self, incoming_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Combine the batch's valid rows with the rows already buffered."""
        return incoming_df.select(*self.held_schema).union(buffered_df)

    def open_rows(self) -> DataFrame:
        """Return the buffered rows that the watermark has not passed yet."""
        return self._waiting.read()

    @cached_property
    def late_rows(self) -> FolderTable:
        """Table of rows that arrived after later data had been emitted."""
        return FolderTable(
            self.spark, f"{self.folder.path}/late_rows", LATE_ROW_SCHEMA, MERGE_EVERY
        )

    def finish(self) -> None:
        """Process all available data, then signal end of input to flush the buffer."""
        if self.source.is_paced:
            self.catch_up()
        self._end_notes.publish_text(uuid.uuid4().hex, "end of input")
        self.catch_up()

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages and add a ``signal`` column to distinguish them from control rows that only advance time."""
        return extend(super().decode(messages), signal="'message'")

    def stream(self) -> DataFrame:
        """Union the messages with one end marker per ``finish`` call. Markers are input, so a retry replays them."""
        end_markers = self.spark.readStream.text(self._end_notes.path).selectExpr(
            "'end' AS signal"
        )
        return super().stream().unionByName(end_markers, allowMissingColumns=True)

    def _steps(self, batch_df: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        return [lambda: self._advance(batch_df, batch_key)]

    def _advance(self, batch_df: DataFrame, batch_key: str) -> None:
        stats = batch_df.agg(*aliased_columns(**_BATCH_STATS_EXPRS)).first()
        buffered_df = self._waiting.read(before=batch_key)
        incoming_df = accepted(batch_df).filter("signal = 'message'")
        pending_df = self.hold(incoming_df, buffered_df)

        @cache
        def get_latest_due_time(watermark: int) -> int | None:
            return (
                pending_df.filter(f"{self.closes_at} <= {watermark}")
                .selectExpr(f"max({self.closes_at})")
                .first()[0]
            )

        def compute_bounds() -> tuple[int, int]:
            watermark = (
                END_OF_TIME
                if stats.has_ended
                else self._frontier(batch_df, buffered_df, stats)
            )
            return watermark, (
                BEGINNING
                if get_latest_due_time(watermark) is None
                else get_latest_due_time(watermark)
            )

        state = self._marks.for_batch(batch_key, compute_bounds)
        steps = []
        is_due = f"{self.closes_at} <= {state.frontier}"
        if get_latest_due_time(state.frontier) is not None:
            steps += self.writes(pending_df.filter(is_due), batch_key)
        if steps or stats.oldest is not None:
            steps.append(
                lambda: self._waiting.replace(
                    pending_df.filter(f"NOT {is_due}"), batch_key
                )
            )
        if stats.oldest is not None and stats.oldest < state.released_before:
            late_df = incoming_df.filter(
                f"{_ARRIVAL_MICROS_EXPR} < {state.released_before}"
            )
            steps.append(lambda: self.late_rows.append(late_df, batch_key))
        run_concurrently(self.spark, *steps)

    def _frontier(self, batch_df: DataFrame, buffered_df: DataFrame, stats: Row) -> int:
        if stats.clock is None:
            return BEGINNING
        messages = batch_df.filter("signal = 'message'")
        arrivals = messages.select("card_id", "arrived_at").union(
            buffered_df.select("card_id", "arrived_at")
        )
        latest_per_card = (
            arrivals.filter("card_id IS NOT NULL")
            .groupBy("card_id")
            .agg(*aliased_columns(reached=f"max({_ARRIVAL_MICROS_EXPR})"))
        )
        stream_time = min(
            [
                stats.clock,
                *(
                    card.reached
                    for card in latest_per_card.orderBy(
                        "reached", ascending=False
                    ).take(2)
                ),
            ]
        )
        unread_from = self.source.unread_from(messages, "arrived_at")
        return min(
            stream_time - self.grace_seconds * MICROS_PER_SECOND,
            END_OF_TIME if unread_from is None else unread_from,
        )

    @cached_property
    def _waiting(self) -> StateTable:
        return StateTable(self.spark, f"{self.folder.path}/open_rows", self.held_schema)

    @cached_property
    def _marks(self) -> WatermarkStore:
        return WatermarkStore(self.folder.subfolder("frontier"))

    @cached_property
    def _end_notes(self) -> Folder:
        marker_folder = self.position.subfolder("end_of_input")
        marker_folder.create()
        return marker_folder
