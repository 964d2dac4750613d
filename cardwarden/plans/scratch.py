"""Scratch storage in the cluster's shared checkpoint folder."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardwarden.session import get_shared_folder
from cardwarden.sources.folders import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access for the lifetime of the Spark application."""
    return _create_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table. This truncates its lineage and survives executor loss."""
    return save(rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows")


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BatchScratch:
    """Context manager that deletes its scratch tables on exit, so they do not accumulate in a streaming job."""

    def __init__(self) -> None:
        self._folders: list[Folder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._folders:
            self._folders.pop().remove_temporary()

    def materialize(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame as a scratch table that is readable until the context exits."""
        self._folders.append(folder := _create_folder(rows.sparkSession, purpose))
        return save(rows, f"{folder.path}/rows")


class RollingScratch:
    """A scratch table that is replaced on each iteration, so at most two versions are stored at a time."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._latest: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, which may depend on the previous version, then delete the previous version."""
        previous_folder, self._latest = self._latest, _create_folder(
            rows.sparkSession, self._purpose
        )
        materialized_df = save(rows, f"{self._latest.path}/rows")
        if previous_folder:
            previous_folder.remove_temporary()
        return materialized_df


def _create_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(
        spark, f"{get_shared_folder(spark)}/cardwarden-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder
