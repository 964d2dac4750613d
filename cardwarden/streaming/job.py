"""Base classes for streaming jobs: checkpoint and state location, query lifecycle, and micro-batch processing."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwarden.functions.columns import extend
from cardwarden.operators.validation import accepted, raise_if_invalid, refused
from cardwarden.plans.actions import cached, run_concurrently
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import Sink
from cardwarden.sources.topics import StreamSource

LIVE_TRIGGER_INTERVAL = "10 seconds"

_POLL_SECONDS = 0.01


class StreamJob(ABC):
    """A resumable streaming query over ``source`` that stores its checkpoint and state in ``folder``.

    Each micro-batch is processed by batch operators and written under a key that is stable across retries. State is
    stored in tables, so it uses no executor heap and no key's state has to fit in one task.
    """

    def __init__(self, spark: SparkSession, source: StreamSource, folder: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = Folder(spark, folder)
        self.position = (
            self.folder.subfolder(f"groups/{source.group}")
            if source.group
            else self.folder
        )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process in micro-batches."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_key: str) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_key``."""

    def start(self, interval: str = LIVE_TRIGGER_INTERVAL) -> StreamingQuery:
        """Run one micro-batch and checkpoint per trigger interval until the returned query is stopped."""
        return self._launch(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data, then stop. Open windows stay open for the next run."""
        self._launch(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Process all available data, treating it as the end of input."""
        self.catch_up()

    def is_between_batches(self) -> bool:
        """Return whether every started batch has been committed."""
        offsets, commits = (
            self.position.subfolder(f"checkpoint/{log}").names()
            for log in ("offsets", "commits")
        )
        return not offsets or max(filter(str.isdigit, offsets), key=int) in commits

    def batch_key(self, batch_id: int) -> str:
        """Build the idempotency key. It includes the checkpoint name because batch IDs start at 0 per checkpoint."""
        return f"{self._checkpoint_name}.{batch_id:010d}"

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.stream().writeStream.foreachBatch(
            lambda df, batch_id: self.process(df, self.batch_key(batch_id))
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.position.path}/checkpoint"
        )

    @cached_property
    def _checkpoint_name(self) -> str:
        name_folder = self.position.subfolder("checkpoint/name")
        if not name_folder.names():
            name_folder.publish_text(uuid.uuid4().hex[:12], type(self).__name__)
        return name_folder.names()[0]


class MessageJob(StreamJob):
    """A job that decodes JSON messages once per batch, quarantines the rejected ones and fans out the rest.

    Without a ``quarantine``, a rejected message fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        quarantine: Sink | None,
        folder: str,
    ) -> None:
        super().__init__(spark, source, folder)
        self.quarantine = quarantine

    @abstractmethod
    def check(self, messages: DataFrame) -> DataFrame:
        """Decode and validate messages, like the ``read_*`` functions in ``operators.messages``."""

    @abstractmethod
    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Return the independent write actions for a batch of valid rows."""

    def stream(self) -> DataFrame:
        """Return the stream of decoded messages. Only rejected messages keep their payload."""
        return self.decode(self.source.subscribe(self.position))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages into the format that ``process`` expects."""
        return extend(self.check(messages), payload="IF(reason IS NULL, NULL, payload)")

    def process(self, batch_df: DataFrame, batch_key: str) -> None:
        """Write one batch to the quarantine and all outputs concurrently."""
        with cached(batch_df):
            quarantine_writes = []
            if refused(batch_df).count():
                if self.quarantine is None:
                    raise_if_invalid(batch_df)
                quarantine_writes.append(
                    lambda: self.quarantine.append(refused(batch_df), batch_key)
                )
            run_concurrently(
                self.spark, *quarantine_writes, *self._steps(batch_df, batch_key)
            )

    def _steps(self, batch_df: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        return self.writes(accepted(batch_df), batch_key)


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query gracefully once its current batch completes, so that no write is interrupted."""
    last_batch_id = query.lastProgress and query.lastProgress.batchId
    while query.status["isTriggerActive"] and last_batch_id == (
        query.lastProgress and query.lastProgress.batchId
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
