"""Detect hot keys, which have too many rows for one task, and salt their joins to mitigate skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from cardwarden.functions.columns import extend
from cardwarden.plans.sizes import estimate_size_bytes, get_shuffle_partitions

MIN_PARTITION_ROWS_SETTING = "spark.cardwarden.minPartRows"
DEFAULT_MIN_PARTITION_ROWS = 25_000
PARTITIONS_PER_TASK = 4
SAMPLED_ROWS_PER_PARTITION = 32

# Salts are hashed to tasks, so use several per partition to even out hash collisions.
SALTS_PER_PARTITION = 4

# Assumed row size. An input that fits in one partition at this size is not worth a sampling job.
_CONSERVATIVE_ROW_BYTES = 256


def get_max_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for a table. It scales with cluster size, not data size."""
    return PARTITIONS_PER_TASK * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that are skewed enough to split. Falsy if there are none.

    The target partition size is the row count divided by ``get_max_partitions``, with a minimum of
    ``spark.cardwarden.minPartRows`` rows. A key is hot if it fills more than two partitions, so the number of hot keys
    stays below half the maximum partition count at any data size. Keys are identified by hash and detected by
    sampling. Collisions and sampling error only affect how work is distributed, never the result.
    """

    key_types: dict[str, str]
    parts: dict[int, int]
    part_rows: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. Runs one Spark job unless the input is small."""
        return cls.find_each(df, keys)[0]

    @classmethod
    def find_each(cls, df: DataFrame, *groupings: Sequence[str]) -> list["HotKeys"]:
        """Detect the hot keys for each grouping from one shared sample."""
        spark, dtypes = df.sparkSession, dict(df.dtypes)
        key_types = [{key: dtypes[key] for key in keys} for keys in groupings]
        min_rows = int(
            spark.conf.get(MIN_PARTITION_ROWS_SETTING, str(DEFAULT_MIN_PARTITION_ROWS))
        )
        if estimate_size_bytes(df) <= min_rows * _CONSERVATIVE_ROW_BYTES:
            return [cls(keys, {}, min_rows) for keys in key_types]

        *key_counts, table_counts = _estimate_hot_key_counts(
            df, [*map(_key_hash_expr, key_types), "0L"], min_rows
        )
        target_rows = max(
            min_rows, math.ceil(table_counts.get(0, 0) / get_max_partitions(spark))
        )
        return [
            cls(
                keys,
                {
                    key: math.ceil(n / target_rows)
                    for key, n in counts.items()
                    if n > 2 * target_rows
                },
                target_rows,
            )
            for keys, counts in zip(key_types, key_counts)
        ]

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def fingerprint(self) -> str:
        """SQL expression that hashes a row's key."""
        return _key_hash_expr(self.key_types)

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return (
            f"{self.fingerprint} IN ({', '.join(f'{key}L' for key in self.parts)})"
            if self
            else "false"
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to a lookup table with one row per key, replicating hot keys' lookup rows per salt.

        The result includes a ``salt`` column. Rows with the same key and ``spread_by`` value get the same salt, so a
        downstream step that groups by key, salt and ``spread_by`` needs no second shuffle.
        """
        join_keys = list(self.key_types)
        if not self:
            return extend(df.join(lookup_df, join_keys, how), salt="0")
        salt_counts = ", ".join(
            f"{key}L, {count * SALTS_PER_PARTITION}"
            for key, count in self.parts.items()
        )
        n_salts = f"IF({self.is_hot}, map({salt_counts})[{self.fingerprint}], 1)"
        salted_df = extend(
            df, salt=f"CAST(pmod(xxhash64({spread_by}), {n_salts}) AS INT)"
        )
        replicated_df = extend(lookup_df, salt=f"explode(sequence(0, {n_salts} - 1))")
        return salted_df.join(replicated_df, [*join_keys, "salt"], how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting hot keys by ``spread_by``.

    Spark's skew join optimization does not apply when one side is an aggregate or the next step groups by the join key.
    ``like`` is a cheaper DataFrame to sample with a similar key distribution, such as the input to a wide filter.
    """
    return (
        HotKeys.find(df if like is None else like, join_keys)
        .join(df, lookup_df, spread_by, how)
        .drop("salt")
    )


def _estimate_hot_key_counts(
    df: DataFrame, hash_exprs: list[str], min_partition_rows: int
) -> list[dict[int, float]]:
    """Estimate row counts for the most frequent values of each SQL hash expression, in descending order."""
    fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION / min_partition_rows)
    top_keys = (
        df.sample(fraction, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(hash_exprs)})) AS (number, fingerprint)"
        )
        .groupBy("number", "fingerprint")
        .agg(expr(f"count(*) / {fraction!r}D AS n_rows"))
        .filter(f"n_rows > {2 * min_partition_rows}")
        .orderBy(desc("n_rows"))
        .take(get_max_partitions(df.sparkSession) * len(hash_exprs))
    )
    key_counts: list[dict[int, float]] = [{} for _ in hash_exprs]
    for expr_index, key_hash, n_rows in top_keys:
        key_counts[expr_index][key_hash] = n_rows
    return key_counts


def _key_hash_expr(key_types: dict[str, str]) -> str:
    """Build the SQL key hash. Hashes are type-dependent, so keys are cast to the types they had when sampled."""
    return (
        "xxhash64("
        + ", ".join(f"try_cast({key} AS {dtype})" for key, dtype in key_types.items())
        + ")"
    )
