"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a ``parent`` with a smaller ID. Both steps redirect edges to smaller parents without
splitting a component or adding an edge, until each component is a star rooted at its minimum node. Even a path graph
converges in a logarithmic number of iterations. Each step is an aggregation and a salted join, so nodes can have
arbitrarily high degree.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.columns import aliased_columns
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import RollingScratch


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID in that component.

    The input is an edge list with bigint columns ``a`` and ``b``. Isolated nodes are excluded.
    """
    scratch = RollingScratch("links")
    edges_df = df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges_df = scratch.advance(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.advance(
            _small_star(scratch.advance(_large_star(edges_df))).distinct()
        )
    roots_df = edges_df.selectExpr("parent AS node", "parent").distinct()
    return edges_df.unionByName(roots_df).withColumnRenamed("parent", "component")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *aliased_columns(n_parents="sum(is_child)", n_links="count(*)")
    )
    return degrees_df.filter("n_parents > 0 AND n_links > 1").count() == 0


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(*aliased_columns(least="min(parent)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_lookup_join(
        edges_df, grandparents_df, ["parent"], spread_by="node", how="left"
    )
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined_df = salted_lookup_join(
        edges_df, _get_min_parents(edges_df), ["node"], spread_by="parent"
    )
    return joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
