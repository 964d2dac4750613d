"""Run multiple Spark actions on the same DataFrame."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results. Any error is raised after all have finished."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def fan_out(
    rows: DataFrame,
    first_writer: Callable[[DataFrame], None],
    *writers: Callable[[DataFrame], None]
) -> None:
    """Compute a DataFrame once for multiple writers. The first populates the cache, then the rest run concurrently."""
    with cached(rows):
        first_writer(rows)
        run_concurrently(
            rows.sparkSession, *(partial(writer, rows) for writer in writers)
        )
