"""Estimate input sizes and choose the level of parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 10_000

TASK_ROWS_SETTING = "spark.cardwarden.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Below this on-disk size, the cost of a shuffle outweighs the extra parallelism.
MIN_REPARTITION_BYTES = 2 << 20
# Typical Parquet row group size. An input with one row group per core is already fully parallel.
ROW_GROUP_BYTES = 128 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it to ``repartition`` explicitly stops Spark from coalescing small but expensive partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and limits each task to about ``spark.cardwarden.taskRows`` rows.

    Spark sizes tasks by compressed shuffle bytes, a poor estimate of memory use once rows are exploded or sorted.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses to plan broadcast joins. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` rows. Runs a count and assumes narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition an input with too few row groups by ``seq``, ahead of expensive per-row work.

    Each row group is read by a single task, which can leave most cores idle. Other inputs are not shuffled. For a
    stream, the decision is based on ``like``, a batch DataFrame of its backlog.
    """
    source_df = df if like is None else like
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        source_df.isStreaming
        or not MIN_REPARTITION_BYTES
        <= estimate_size_bytes(source_df)
        < cores * ROW_GROUP_BYTES
    ):
        return df
    min_partitions = cores / 2
    partition_ids_df = source_df.selectExpr("spark_partition_id()").distinct()
    if (
        len(source_df.inputFiles()) >= min_partitions
        or partition_ids_df.count() >= min_partitions
    ):
        return df
    return df.repartition(cores, "seq")
