"""Connected components of a graph stored as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from roomtide.operators.keyed import join_aggregate
from roomtide.session import materialize


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Group nodes that share a `bond` value, directly or transitively.

    The input has `node` and `bond` columns of any orderable type. Returns each non-isolated node with its
    `component` (the smallest node in the component) and the component's `size`.
    """
    memberships_df = materialize(memberships_df.select("node", "bond"))
    # Link each node to the smallest node with the same `bond`, to avoid generating all pairs.
    min_nodes_df = memberships_df.groupBy("bond").agg(F.min("node").alias("low"))
    edges_df = contract_to_stars(
        join_aggregate(memberships_df, min_nodes_df, ["bond"]).withColumnRenamed(
            "node", "high"
        )
    )

    sizes_df = edges_df.groupBy("low").agg((count("*") + 1).alias("size"))
    members_df = join_aggregate(edges_df, sizes_df, ["low"]).unionByName(
        sizes_df.withColumn("high", col("low"))
    )
    return members_df.select(
        col("high").alias("node"), col("low").alias("component"), "size"
    )


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its component's root (smallest node). Requires `high` >= `low`."""
    edges_df = _materialize_edges(edges_df, col("high"), col("low"))
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    parents_df = _min_parents(edges_df).withColumnRenamed("high", "low")
    return join_aggregate(edges_df, parents_df, ["low"], "left").select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return _materialize_edges(
        join_aggregate(edges_df, _min_parents(edges_df), ["high"]), child, col("parent")
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("parent"))


def _materialize_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return materialize(
        df.filter(high != low).select(high.alias("high"), low.alias("low")).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has either only incoming edges, or exactly one outgoing edge and no incoming ones."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, sends, receives)"
    )
    roles_df = endpoints_df.groupBy("node").agg(
        (F.sum("sends") + F.max("receives")).alias("roles")
    )
    return roles_df.filter(col("roles") > 1).isEmpty()
