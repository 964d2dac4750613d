"""Streaming jobs that ingest raw or typed messages into a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwarden.config import WATERMARK_SECONDS
from cardwarden.functions.columns import extend
from cardwarden.operators.messages import (
    read_counter_messages,
    read_ingested_transactions,
    read_storable_verdicts,
)
from cardwarden.operators.profiles import to_history_rows
from cardwarden.sources.tables import Sink
from cardwarden.sources.topics import StreamSource
from cardwarden.streaming.job import MessageJob, StreamJob


class Relay(StreamJob):
    """Append every raw message to ``target``, adding a column for each SQL expression in ``tags``."""

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        target: Sink,
        folder: str,
        **tags: str,
    ) -> None:
        super().__init__(spark, source, folder)
        self.target = target
        self.tags = tags

    def stream(self) -> DataFrame:
        """Read messages, resuming from the stored position of the source's consumer group."""
        return extend(self.source.subscribe(self.position), **self.tags)

    def process(self, batch_df: DataFrame, batch_key: str) -> None:
        """Append the batch."""
        self.target.append(batch_df, batch_key)


class CopyJob(MessageJob):
    """Append every valid message to ``target`` without a shuffle. Duplicates and late rows are kept."""

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        target: Sink,
        quarantine: Sink | None,
        folder: str,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self.target = target

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append the batch."""
        return [lambda: self.target.append(rows, batch_key)]


class WatermarkedCopyJob(CopyJob):
    """A copy job that also exposes its typed stream as the temp view ``view_name``, watermarked on ``event_time``.

    Other queries in the session can window over the view. Rejected messages have a non-null ``reason`` in it.
    """

    view_name: str
    event_time: str

    def stream(self) -> DataFrame:
        """Register the temp view and read from it."""
        typed_df = (
            super()
            .stream()
            .withWatermark(self.event_time, f"{WATERMARK_SECONDS} seconds")
        )
        typed_df.createOrReplaceTempView(self.view_name)
        return self.spark.table(self.view_name)


class TransactionIngest(WatermarkedCopyJob):
    """Ingest card messages into a table with ``schemas.INGESTED_TRANSACTION_SCHEMA``."""

    view_name = "card_events"
    event_time = "transaction_time"

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode card messages into the target schema."""
        return read_ingested_transactions(messages)


class CounterIngest(WatermarkedCopyJob):
    """Ingest the counter probe's messages into a table with ``schemas.PROCESSED_EVENT_SCHEMA``."""

    view_name = "counter_events"
    event_time = "event_timestamp"

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode counter messages into the target schema."""
        return read_counter_messages(messages)


class HistoryIngest(CopyJob):
    """Ingest published verdicts, both alerts and normal ones, into a table with ``schemas.HISTORY_SCHEMA``."""

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode verdicts and validate that the history table can store them."""
        return read_storable_verdicts(messages)

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append the batch as history rows."""
        return super().writes(to_history_rows(rows), batch_key)
