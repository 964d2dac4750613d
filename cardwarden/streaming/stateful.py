"""Stateful streaming jobs. Each appends to the folder table ``output`` with exactly-once semantics.

Rejected messages and invalid transactions go to ``quarantine`` in the job's folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.clock import (
    MICROS_PER_SECOND,
    interval_end_micros,
    interval_start,
)
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.messages import read_card_messages
from cardwarden.operators.rules import WINDOW_STATISTIC_EXPRS
from cardwarden.operators.validation import check_transactions
from cardwarden.schemas import (
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
    Schema,
)
from cardwarden.sources.merging import MERGE_EVERY
from cardwarden.sources.tables import FolderTable, get_new_records
from cardwarden.sources.topics import StreamSource
from cardwarden.streaming.frontier import WatermarkBufferedJob
from cardwarden.streaming.job import MessageJob

_SESSION_TOTALS_SCHEMA: Schema = {
    "n_rows": "bigint",
    "n_micro": "bigint",
    "max_amount": "double",
}


class AppendJob(MessageJob):
    """Base class for append-only jobs with the output schema ``written``. Reads card messages by default."""

    written: Schema
    refused: Schema = REJECTED_MESSAGE_SCHEMA

    def __init__(
        self, spark: SparkSession, source: StreamSource, output: str, folder: str
    ) -> None:
        super().__init__(
            spark,
            source,
            FolderTable(spark, f"{folder}/quarantine", self.refused, MERGE_EVERY),
            folder,
        )
        self.output = FolderTable(spark, output, self.written)

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode card messages."""
        return read_card_messages(messages)

    def read(self) -> DataFrame:
        """Read the output written so far."""
        return self.output.read()


class WindowJob(AppendJob, WatermarkBufferedJob):
    """Base class for jobs that window each card's rows by arrival time, with a window length or gap of ``seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        output: str,
        folder: str,
        seconds: int = BY_ARRIVAL.seconds,
        grace_seconds: int = 0,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, source, output, folder)
        self.seconds = seconds
        self.grace_seconds = grace_seconds
        self.thresholds = thresholds


class WindowBuffer(WindowJob):
    """Buffer messages per card and tumbling window, and emit each window complete and in order when it closes."""

    held_schema = {
        name: TRANSACTION_SCHEMA[name]
        for name in ("seq", "arrived_at", "card_id", "amount")
    }
    written = {
        "card_id": "bigint",
        "window_start": "timestamp",
        **dict.fromkeys(("n_rows", "first_seq", "last_seq"), "bigint"),
        "amounts_window": "array<double>",
    }

    @property
    def closes_at(self) -> str:
        """SQL expression for the end of a message's window."""
        return interval_end_micros("arrived_at", self.seconds)

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append one row per closed window."""
        agg_exprs = aliased_columns(
            n_rows="count(*)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            amounts_window=f"sort_array(collect_list(struct({', '.join(self.source.order)}, amount))).amount",
        )
        windows = rows.groupBy(
            "card_id",
            *aliased_columns(window_start=interval_start("arrived_at", self.seconds)),
        ).agg(*agg_exprs)
        return [lambda: self.output.append(windows, batch_key)]


class CardSessionizer(WindowJob):
    """Sessionize typed transactions per card. A session ends after an inactivity gap longer than ``seconds``.

    An open session is stored as one aggregate row whose ``arrived_at`` is its latest arrival. New rows are
    pre-aggregated into time buckets as long as the gap, which cannot span a session boundary, so the per-card sort
    is bounded by elapsed time rather than row count.
    """

    refused = REJECTED_TRANSACTION_SCHEMA
    held_schema = {
        "card_id": "bigint",
        "first_at": "timestamp",
        "arrived_at": "timestamp",
        **_SESSION_TOTALS_SCHEMA,
    }
    written = {
        "card_id": "bigint",
        **dict.fromkeys(("first_at", "last_at"), "timestamp"),
        **_SESSION_TOTALS_SCHEMA,
        "is_burst": "boolean",
    }

    @property
    def closes_at(self) -> str:
        """SQL expression for the earliest arrival time that no longer extends a session."""
        return f"(unix_micros(arrived_at) + {self.seconds * MICROS_PER_SECOND + 1})"

    def check(self, messages: DataFrame) -> DataFrame:
        """Validate typed transactions, which have no payload."""
        return extend(check_transactions(messages), payload="string(NULL)")

    def hold(self, incoming_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Merge open sessions and new rows that fall within the inactivity gap of each other."""
        buckets = incoming_df.groupBy(
            "card_id", *aliased_columns(slot=interval_start("arrived_at", self.seconds))
        ).agg(
            *aliased_columns(
                first_at="min(arrived_at)",
                arrived_at="max(arrived_at)",
                n_rows="count(*)",
            ),
            *aliased_columns(
                n_micro=self.thresholds.fill(WINDOW_STATISTIC_EXPRS["n_micro"]),
                max_amount="max(amount)",
            ),
        )
        window_spec = "PARTITION BY card_id ORDER BY first_at, arrived_at"
        prev_end = f"max({self.closes_at}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        intervals = extend(
            buckets.drop("slot").unionByName(buffered_df),
            opens=f"unix_micros(first_at) >= {prev_end}",
        )
        sessions = extend(
            intervals, session_no=f"count_if(opens) OVER ({window_spec})"
        ).groupBy("card_id", "session_no")
        return sessions.agg(
            *aliased_columns(
                first_at="min(first_at)",
                arrived_at="max(arrived_at)",
                n_rows="sum(n_rows)",
            ),
            *aliased_columns(n_micro="sum(n_micro)", max_amount="max(max_amount)"),
        ).drop("session_no")

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append one row per closed session."""
        sessions = extend(
            rows,
            last_at="arrived_at",
            is_burst=self.thresholds.fill("n_rows >= {freq_rows}"),
        )
        return [lambda: self.output.append(sessions, batch_key)]


class MessageDeduplicator(AppendJob):
    """Deduplicate redelivered card messages by ``seq``. Identical payments with different ``seq`` values are kept.

    The output table serves as the state, so keys never expire. Each batch reads only its own ``seq`` range from it.
    """

    written = TRANSACTION_SCHEMA

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append the messages that are not stored yet."""
        return [
            lambda: self.output.append(
                get_new_records(self.read(), rows.select(*TRANSACTION_SCHEMA), "seq"),
                batch_key,
            )
        ]
