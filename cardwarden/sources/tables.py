"""Parquet tables with idempotent batch writes."""

import math
from collections.abc import Callable
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from cardwarden.schemas import Schema, cast_exprs, to_ddl
from cardwarden.sources.folders import Folder
from cardwarden.sources.merging import (
    MERGE_EVERY_SETTING,
    MERGED_FOLDER_GLOB,
    BatchCompactor,
    get_active_folders,
)

BUCKET_BYTES = 4 << 20
# A state table is fully rewritten once its deltas reach this fraction of the snapshot size.
REWRITE_RATIO = 0.25


class Sink(Protocol):
    """A destination for batch writes: a folder, a topic or a database table."""

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append a batch. A repeated ``batch_key`` indicates a retry with the same rows."""


class Table(Sink, Protocol):
    """A sink that can be read back: a folder or a database table."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with no rows that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
        )
        .limit(0)
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, rows_per_file: int = 0
) -> None:
    """Write ``df`` partitioned by ``partition_col``, overwriting only the partitions it has rows for."""
    writer = df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    )
    writer.partitionBy(partition_col).parquet(path, mode="overwrite")


def filter_by_key_range(table_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to the min/max range of an integer key in ``keys_df``, so the scan can skip the rest."""
    min_key, max_key = keys_df.selectExpr(f"min({key})", f"max({key})").first()
    return table_df.filter(table_df[key].between(min_key, max_key))


def get_new_records(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``batch_df`` on an integer key and return the rows whose key is not in the stored table."""
    return batch_df.dropDuplicates([key]).join(
        filter_by_key_range(table_df, batch_df, key).select(key), key, "left_anti"
    )


class FolderTable:
    """An append-only table with one subfolder per batch, which Parquet readers treat as a partition.

    Streaming batch folders are compacted ``merge_every`` at a time. The default comes from the session config, and 0
    disables compaction. Do not compact a table that another job streams from: it would read compacted files as new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge_every: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        if merge_every is None:
            merge_every = int(spark.conf.get(MERGE_EVERY_SETTING, "0"))
        self._merger = (
            BatchCompactor(self.folder, schema, merge_every) if merge_every else None
        )

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append ``df``, cast to the table schema, unless the batch has already been written."""
        name = f"batch={batch_key}"
        if self.folder.has(name) or self._merger and self._merger.has_merged(name):
            return
        self.folder.publish(name, df.selectExpr(*cast_exprs(self.schema)))
        if self._merger:
            self._merger.note_added(name)

    def batch(self, batch_key: str) -> DataFrame | None:
        """Return the rows of one batch, or None if it has not been written or has been compacted."""
        batch_table = FolderTable(
            self.spark, f"{self.folder.path}/batch={batch_key}", self.schema
        )
        return batch_table.read() if batch_table.exists() else None

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        paths = [self.folder.path]
        if self._merger or self.folder.names(MERGED_FOLDER_GLOB):
            paths = [
                f"{self.folder.path}/{name}"
                for name in get_active_folders(self.folder.names("*"))
            ] or paths
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )


class DailyTable:
    """A table partitioned by ``day``, written or overwritten one partition at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def replace(self, day: date, df: DataFrame) -> None:
        """Overwrite the ``day`` partition with ``df``, cast to the table schema, even if ``df`` is empty."""
        self.folder.supersede(
            f"day={day.isoformat()}", df.selectExpr(*cast_exprs(self.schema))
        )

    def days(self) -> list[date]:
        """Return the dates of the existing partitions, oldest first."""
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in self.folder.names()
        ]

    def read(self, day: date | None = None) -> DataFrame:
        """Read one day's partition or, by default, the whole table including its ``day`` column."""
        schema, name = (
            (self.schema, f"day={day.isoformat()}")
            if day
            else ({**self.schema, "day": "date"}, "")
        )
        if not self.folder.has(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder.path}/{name}"
        )


class _Version(NamedTuple):
    """A snapshot (``whole``), a batch's delta (``changes``), or the compacted deltas since the last snapshot (``folded``)."""

    number: int
    kind: str
    n_buckets: int
    batch_key: str

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, layout, batch_key = name.split("-", 2)
        kind, _, n_buckets = layout.partition("_")
        return cls(int(number), kind, int(n_buckets or 1), batch_key)

    @property
    def name(self) -> str:
        layout = self.kind if self.n_buckets == 1 else f"{self.kind}_{self.n_buckets}"
        return f"{self.number:012d}-{layout}-{self.batch_key}"


class StateTable:
    """A versioned, single-writer table that lets a retried batch read the state from before that batch.

    ``merge_fn`` reduces the rows of each key to one row and must be commutative and associative. An upsert therefore
    writes only a delta, which is merged on read. Deltas are compacted every ``compact_every`` batches, and the snapshot
    is rewritten only once they reach a significant fraction of its size. A large table is hash-bucketed on its first
    column, so a batch reads only the buckets containing its keys. Versions written by this instance are deleted once no
    retry can need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 16,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._merge = merge_fn
        self._compact_every = compact_every
        self._bucket_bytes = bucket_bytes

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to the batch ``before``, optionally filtered to ``keys``."""
        versions = self._versions()
        batch_keys = [version.batch_key for version in versions]
        live = _live(
            versions[: batch_keys.index(before)] if before in batch_keys else versions
        )
        df = self._scan(live, keys)
        if keys is not None:
            df = df.join(keys.distinct(), keys.columns, "left_semi")
        return self._merged(df) if len(live) > 1 else df

    def upsert(self, changes_df: DataFrame, batch_key: str) -> None:
        """Upsert a batch of changes with one row per key, unless the batch has already been committed."""
        live = _live(self._versions())
        changes_df = changes_df.selectExpr(*cast_exprs(self.schema))
        if not live:
            self._commit(changes_df, "whole", batch_key)
            return
        snapshot_bytes, *delta_sizes = (
            self.folder.size_of(version.name) for version in live
        )
        n_buckets = math.ceil((snapshot_bytes + sum(delta_sizes)) / self._bucket_bytes)
        needs_rebucketing = n_buckets > 2 * live[0].n_buckets
        if len(live) < self._compact_every and not needs_rebucketing:
            self._commit(changes_df, "changes", batch_key)
        elif (
            n_buckets > 1
            and sum(delta_sizes) < REWRITE_RATIO * snapshot_bytes
            and not needs_rebucketing
        ):
            self._commit(
                self._merged(self._scan(live[1:]).unionByName(changes_df)),
                "folded",
                batch_key,
            )
        else:
            self._commit(
                self._merged(self._scan(live).unionByName(changes_df)),
                "whole",
                batch_key,
                n_buckets,
            )

    def replace(self, df: DataFrame, batch_key: str) -> None:
        """Overwrite the table with ``df``, unless the batch has already been committed."""
        self._commit(df.selectExpr(*cast_exprs(self.schema)), "whole", batch_key)

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._versions())

    def _commit(
        self, df: DataFrame, kind: str, batch_key: str, n_buckets: int = 1
    ) -> None:
        versions = self._versions()
        if any(version.batch_key == batch_key for version in versions):
            return
        name = _Version(
            versions[-1].number + 1 if versions else 0, kind, n_buckets, batch_key
        ).name
        if n_buckets > 1:
            bucketed_df = df.selectExpr("*", self._bucket_of(n_buckets)).repartition(
                "bucket"
            )
            self.folder.publish(name, bucketed_df, partition_by=["bucket"])
        else:
            self.folder.publish(name, df)
        for stale_version in set(versions) - set(_live(versions)):
            self.folder.withdraw(stale_version.name)

    def _versions(self) -> list[_Version]:
        return [_Version.parse(name) for name in self.folder.names()]

    def _scan(
        self, versions: list[_Version], keys: DataFrame | None = None
    ) -> DataFrame:
        paths = [f"{self.folder.path}/{version.name}" for version in versions]
        if keys is not None and versions and versions[0].n_buckets > 1:
            buckets_df = keys.selectExpr(
                self._bucket_of(versions[0].n_buckets)
            ).distinct()
            bucket_names = {f"bucket={row.bucket}" for row in buckets_df.collect()}
            paths[:1] = [
                f"{paths[0]}/{name}"
                for name in Folder(self.spark, paths[0]).names()
                if name in bucket_names
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _bucket_of(self, n_buckets: int) -> str:
        key, dtype = next(iter(self.schema.items()))
        return f"pmod(xxhash64(CAST({key} AS {dtype})), {n_buckets}) AS bucket"

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).selectExpr(*cast_exprs(self.schema))


def _live(versions: list[_Version]) -> list[_Version]:
    """Return the versions needed to reconstruct the table: the latest snapshot and its active deltas."""
    live: list[_Version] = []
    for version in versions:
        live = [
            *{"whole": [], "folded": live[:1], "changes": live}[version.kind],
            version,
        ]
    return live
