"""Skew-resistant helpers to expand counts into rows and select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend
from cardwarden.plans.hot_keys import get_max_partitions
from cardwarden.plans.sizes import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Large counts are split into chunks and repartitioned before being exploded. The partition count is explicit because
    the chunk rows are so small that Spark would otherwise coalesce them back into one task.
    """
    chunks_df = extend(
        df.filter(f"{count_column} > 0"),
        _done=f"explode(sequence(0L, {count_column} - 1, {chunk}))",
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    exploded_df = extend(
        repartitioned_df,
        _copy=f"explode(sequence(1L, least({count_column} - _done, {chunk})))",
    )
    return exploded_df.drop(count_column, "_done", "_copy")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, spread_by: str
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ordering ``order_by``, with a 1-based ``rank_no``.

    Rows are first ranked and filtered within buckets salted by ``spread_by``, so the task that computes a group's final
    ranking receives at most ``n`` rows per bucket.
    """
    group_keys = ", ".join(keys)
    salted_df = extend(
        df, _lane=f"pmod(xxhash64({spread_by}), {get_max_partitions(df.sparkSession)})"
    )
    preranked_df = extend(
        salted_df,
        rank_no=f"row_number() OVER (PARTITION BY {group_keys}, _lane ORDER BY {order_by})",
    )
    candidates_df = preranked_df.filter(f"rank_no <= {n}").drop("_lane")
    ranked_df = extend(
        candidates_df,
        rank_no=f"row_number() OVER (PARTITION BY {group_keys} ORDER BY {order_by})",
    )
    return ranked_df.filter(f"rank_no <= {n}")
