"""Message topics backed by a folder or a Kafka broker. Both support publishing and subscribing."""

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_micros

from cardwarden.plans.sizes import ensure_parallelism
from cardwarden.schemas import MESSAGE_SCHEMA, Schema, to_ddl
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import FolderTable

START_POSITIONS = ("earliest", "latest")
MAX_KAFKA_PARTITIONS = 1 << 16

_FILE_ORIGIN_EXPR = "struct(unix_micros(_metadata.file_modification_time) AS written, _metadata.file_path AS path) AS origin"


class StreamSource(Protocol):
    """The input of a streaming job.

    Attributes:
        order: the columns that sort its rows in arrival order.
        is_paced: whether reads are rate-limited, splitting a backlog across several batches.
        group: the consumer group that reads it. Each of a job's groups tracks its own position.
    """

    order: tuple[str, ...]
    is_paced: bool
    group: str | None

    def subscribe(self, state_folder: Folder) -> DataFrame:
        """Return a streaming DataFrame. Subscription state that must survive restarts is stored in ``state_folder``."""

    def unread_from(self, batch_df: DataFrame, time_col: str) -> int | None:
        """Return a lower bound on ``time_col``, in microseconds, for the backlog after a batch, or None if there is none."""


class FolderTopic(FolderTable):
    """A topic backed by Parquet files, by default with the columns ``seq``, ``arrived_at`` and ``payload``.

    ``start`` sets where a consumer without a stored position begins: at the ``earliest`` message, or after the
    ``latest``. ``files_per_batch`` rate-limits reading a backlog, whose files may be out of order.
    """

    order = ("seq",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = MESSAGE_SCHEMA,
        start: str = "earliest",
        files_per_batch: int | None = None,
        group: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, merge_every=0)
        _validate_consumer_options(start, group)
        self.start = start
        self.files_per_batch = files_per_batch
        self.group = group
        self.is_paced = files_per_batch is not None
        self._least_in_file: dict[tuple[int, str], int] = {}

    def subscribe(self, state_folder: Folder) -> DataFrame:
        """Stream the folder's existing and new files. When rate-limited, rows include their source file as ``origin``."""
        reader = self.spark.readStream.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", True
        )
        if self.is_paced:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        df = reader.parquet(self._watched_path()).selectExpr("*", _FILE_ORIGIN_EXPR)
        if self.start == "latest" and not (
            state_folder.has("skipped_files") or state_folder.has("checkpoint/metadata")
        ):
            state_folder.publish(
                "skipped_files",
                self.read().selectExpr("_metadata.file_path AS skipped").distinct(),
            )
        if state_folder.has("skipped_files"):
            skipped_df = self.spark.read.parquet(f"{state_folder.path}/skipped_files")
            df = df.join(
                skipped_df, df["origin.path"] == skipped_df["skipped"], "left_anti"
            )
        df = df if self.is_paced else df.drop("origin")
        return (
            ensure_parallelism(df, like=self.read()) if "payload" in self.schema else df
        )

    def unread_from(self, batch_df: DataFrame, time_col: str) -> int | None:
        """Return the minimum ``time_col`` across unread files, in microseconds.

        Spark reads files in modification-time order. Each later file is scanned once, for that column only.
        """
        if not self.is_paced:
            return None
        batch_files = set(
            map(
                tuple,
                batch_df.filter("origin IS NOT NULL")
                .select("origin.*")
                .distinct()
                .collect(),
            )
        )
        read_mtime, _ = max(batch_files, default=(0, ""))
        scan_mtime, _ = max(self._least_in_file, default=(0, ""))
        newer_df = (
            self.read()
            .selectExpr(_FILE_ORIGIN_EXPR, time_col)
            .filter(f"origin.written >= {max(read_mtime, scan_mtime)}")
        )
        for origin, min_time in (
            newer_df.groupBy("origin")
            .agg(F.min(unix_micros(time_col)))
            .dropna()
            .collect()
        ):
            self._least_in_file[tuple(origin)] = min_time
        for file in [
            file
            for file in self._least_in_file
            if file[0] < read_mtime or file in batch_files
        ]:
            del self._least_in_file[file]
        return min(self._least_in_file.values(), default=None)

    def _watched_path(self) -> str:
        """Return the path to stream from. A single file becomes a glob, as file streams require a folder or a glob."""
        if self.folder.is_file():
            parent, slash, name = self.folder.path.rpartition("/")
            return f"{parent}{slash}{{{name}}}"
        if not self.exists():
            self.folder.create()
        return self.folder.path


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of unkeyed UTF-8 messages. Requires Spark's Kafka connector; ``options`` are passed to it unchanged.

    Delivery is at-least-once: a retried batch is sent again.
    """

    spark: SparkSession
    servers: str
    topic: str
    start: str = "latest"
    messages_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)
    group: str | None = None

    # Offsets are ordered only within a partition, so sort by the broker timestamp first.
    order = ("arrived_at", "seq")

    def __post_init__(self) -> None:
        _validate_consumer_options(self.start, self.group)

    @property
    def is_paced(self) -> bool:
        """Whether reads are rate-limited, splitting a backlog across several batches."""
        return self.messages_per_batch is not None

    @property
    def read_options(self) -> dict[str, str]:
        """The Kafka connector options used when a job subscribes."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.is_paced
            else {}
        )
        connection = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic}
        group = {"kafka.group.id": self.group} if self.group else {}
        return {
            **connection,
            "startingOffsets": self.start,
            **rate_limit,
            **self.options,
            **group,
        }

    def subscribe(self, state_folder: Folder) -> DataFrame:
        """Return the topic as a stream of messages. The connector stores its offsets in the Spark checkpoint."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def unread_from(self, batch_df: DataFrame, time_col: str) -> int | None:
        """Return the ``time_col`` value reached by the slowest partition, in microseconds.

        A rate-limited batch reads from every partition with a backlog, so the slowest one sets the lower bound.
        """
        if not self.is_paced:
            return None
        partitions = batch_df.groupBy(col("seq") % MAX_KAFKA_PARTITIONS)
        return (
            partitions.agg(max_by(unix_micros(time_col), "seq").alias("reached"))
            .agg(F.min("reached"))
            .first()[0]
        )

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Publish each row's ``payload``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_records(df).write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose ``seq`` is unique and increases within each partition."""
    return records.selectExpr(
        f"`offset` * {MAX_KAFKA_PARTITIONS} + `partition` AS seq",
        "`timestamp` AS arrived_at",
        "CAST(value AS STRING) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records."""
    return messages.selectExpr("CAST(payload AS BINARY) AS value")


def _validate_consumer_options(start: str, group: str | None) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    if group is not None and not re.fullmatch(r"[A-Za-z0-9][\w.-]*", group):
        raise ValueError(
            f"a group's name has letters, digits, dots, dashes and underscores, unlike {group!r}"
        )
