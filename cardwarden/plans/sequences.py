"""Lag and running aggregates over ordered groups of any size.

A window function sends an entire group to one task. To avoid this, hot groups are range-partitioned into slices by
sort key. The function runs within each slice, and values from preceding slices come from a summary with one row per
slice. The slice count scales with the number of shuffle partitions, not the data size, so the summary can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.plans.hot_keys import HotKeys, get_max_partitions

SPLIT_POINTS_PER_PARTITION = 4

# SQL templates that merge a slice's running aggregate with that of all preceding slices (null for the first slice).
_COMBINE_TEMPLATES = {
    "sum": "{own} + coalesce({earlier}, 0)",
    "max": "greatest({own}, {earlier})",
}


def sort_key_expr(order_by: Sequence[str]) -> str:
    """Return a SQL expression that combines the given columns into a single sort key."""
    return order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"


@dataclass(frozen=True)
class Sequences:
    """Rows in ordered groups. Group keys must be non-null, and the sort key must be unique within a group."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: str | None

    @classmethod
    def per_key(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Sequences":
        """Build one sequence per key.

        Split points are sampled from ``like`` if given, a cheaper DataFrame with similar group and sort keys.
        """
        like = df if like is None else like
        hot = HotKeys.find(like, keys)
        if not hot:
            return cls(extend(df, _slice="0"), tuple(keys), tuple(order_by), None)
        candidates_df = like.filter(hot.is_hot).select(
            aliased_columns(_key=hot.fingerprint, cut=sort_key_expr(order_by))
        )
        splits_df, n_splits = _sample_split_points(candidates_df, hot.part_rows)
        key_splits_df = splits_df.groupBy("_key").agg(
            F.expr("sort_array(collect_set(cut)) AS _cuts")
        )
        with_splits_df = (
            extend(df, _key=hot.fingerprint)
            .join(broadcast(key_splits_df), "_key", "left")
            .drop("_key")
        )
        return cls(
            _with_slice(with_splits_df, order_by, n_splits),
            tuple(keys),
            tuple(order_by),
            hot.is_hot,
        )

    @classmethod
    def whole(
        cls, df: DataFrame, order_by: Sequence[str], like: DataFrame | None = None
    ) -> "Sequences":
        """Build a single, globally ordered sequence from all rows."""
        like = df if like is None else like
        target_rows = max(1, like.count() // get_max_partitions(df.sparkSession))
        splits_df, n_splits = _sample_split_points(
            like.select(aliased_columns(cut=sort_key_expr(order_by))), target_rows
        )
        with_splits_df = df.withColumn(
            "_cuts", splits_df.selectExpr("sort_array(collect_set(cut))").scalar()
        )
        return cls(
            _with_slice(with_splits_df, order_by, n_splits), (), tuple(order_by), "true"
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, excluding the internal slice index."""
        return self.sliced.drop("_slice")

    def over_tasks(self, n_tasks: int) -> "Sequences":
        """Repartition across ``n_tasks`` tasks by key, and by slice for hot keys. Later steps reuse this layout."""
        return replace(
            self, sliced=self.sliced.repartition(n_tasks, *self._gathered_by)
        )

    def with_previous(self, *columns: str) -> "Sequences":
        """Add ``previous``, a struct of the preceding row's columns; it is null on a sequence's first row."""
        struct_expr = f"struct({', '.join(columns)})"
        df = extend(
            self.sliced, previous=f"lag({struct_expr}) OVER ({self._within_slice})"
        )
        if self.is_cut:
            last_rows_df = self._per_slice(
                last_row=f"max_by({struct_expr}, {sort_key_expr(self.order)})"
            )
            df = self._carry(
                df, last_rows_df, _earlier=f"lag(last_row) OVER ({self._across_slices})"
            )
            df = extend(df, previous="coalesce(previous, _earlier)").drop("_earlier")
        return replace(self, sliced=df)

    def with_running(self, agg_function: str, /, **value_exprs: str) -> "Sequences":
        """Add a running ``sum`` or ``max`` of each value, including the current row. Summed values must be non-null."""
        template = _COMBINE_TEMPLATES[agg_function]
        running_window = f"{self._within_slice} ROWS UNBOUNDED PRECEDING"
        agg_exprs = {
            name: f"{agg_function}({expr})" for name, expr in value_exprs.items()
        }
        df = extend(
            self.sliced,
            **{
                name: f"{expr} OVER ({running_window})"
                for name, expr in agg_exprs.items()
            },
        )
        if self.is_cut:
            prefix_window = f"{self._across_slices} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            prefix_exprs = {
                f"_earlier_{name}": f"{agg_function}({name}) OVER ({prefix_window})"
                for name in value_exprs
            }
            df = self._carry(df, self._per_slice(**agg_exprs), **prefix_exprs)
            combined_exprs = {
                name: template.format(own=name, earlier=f"_earlier_{name}")
                for name in value_exprs
            }
            df = extend(df, **combined_exprs).drop(*prefix_exprs)
        return replace(self, sliced=df)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _gathered_by(self) -> Sequence[str]:
        return self._slice_keys if self.is_cut else self.keys

    @property
    def _within_slice(self) -> str:
        return f"PARTITION BY {', '.join(self._gathered_by)} ORDER BY {', '.join(self.order)}"

    @property
    def _across_slices(self) -> str:
        return (
            f"PARTITION BY {', '.join(self.keys)} " if self.keys else ""
        ) + "ORDER BY _slice"

    def _per_slice(self, **agg_exprs: str) -> DataFrame:
        return (
            self.sliced.filter(self.is_cut)
            .groupBy(*self._slice_keys)
            .agg(*aliased_columns(**agg_exprs))
        )

    def _carry(
        self, df: DataFrame, slice_aggs_df: DataFrame, **window_exprs: str
    ) -> DataFrame:
        summary_df = slice_aggs_df.select(
            *self._slice_keys, *aliased_columns(**window_exprs)
        )
        return df.join(broadcast(summary_df), self._slice_keys, "left")


def _sample_split_points(
    candidates_df: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Sample split points and collect them into a local table, so all tasks and retries use the same boundaries.

    The choice of split points does not affect the result, so their count can be capped at twice the expected maximum.
    """
    spark = candidates_df.sparkSession
    sample_df = candidates_df.sample(
        min(1.0, SPLIT_POINTS_PER_PARTITION / rows_per_partition), seed=0
    )
    split_points = sample_df.limit(
        2 * SPLIT_POINTS_PER_PARTITION * get_max_partitions(spark)
    ).toArrow()
    return (
        spark.createDataFrame(split_points, candidates_df.schema),
        split_points.num_rows,
    )


def _with_slice(df: DataFrame, order_by: Sequence[str], n_splits: int) -> DataFrame:
    """Add ``_slice``, the number of split points at or before each row's sort key.

    The binary search is unrolled so that Spark can compile it.
    """
    df = extend(df, _slice="0")
    for step in (1 << bit for bit in reversed(range(n_splits.bit_length()))):
        df = extend(
            df,
            _slice=f"_slice + IF(get(_cuts, _slice + {step - 1}) <= {sort_key_expr(order_by)}, {step}, 0)",
        )
    return df.drop("_cuts")
