"""Connected components of a graph with integer node IDs.

The graph is contracted iteratively: each node merges into its leader, the lowest-ranked node among
itself and its neighbours. Ranking by ID collapses stars in one step but converges slowly on chains.
When a step makes little progress, the next uses random ranks, which shrinks any graph by a constant
factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The number
of steps is therefore logarithmic, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.workspace import materialize, release


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Link each group's smallest node ``a`` to every member ``b``. Expects materialized input."""
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("a"), F.count("*").alias("_members"))
        .filter(F.col("_members") > 1)
        .drop("_members")
    )
    return skew_join(members, hubs, group_cols).select("a", F.col(node_col).alias("b"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, then return the materialized edges and their count."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = materialize(normalized.filter("a <> b").distinct())
    return distinct_edges, distinct_edges.count()


def _elect_leaders(edges: DataFrame, rank: Column) -> DataFrame:
    """Map each ``node`` to a ``leader``, the lowest-ranked node among itself and its neighbours."""
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("leader", endpoints)
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", rank).alias("leader"))
    )


def _relabel_nodes(
    source_df: DataFrame, node_cols: Sequence[str], leaders: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_cols`` with their leaders, if any. Expects materialized input."""
    df = source_df
    for name in node_cols:
        lookup = leaders.toDF(name, "_leader")
        df = skew_join(df, lookup, [name], "left", hot=HotKeys(source_df, [name]))
        df = df.withColumn(name, F.coalesce("_leader", name)).select(source_df.columns)
    return df


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each step's node-to-leader mapping."""
    mappings: list[DataFrame] = []
    edges, edge_count = _materialize_edges(edges)
    stalled = False
    while edge_count:
        rank = (
            F.xxhash64(F.lit(len(mappings)), "leader") if stalled else F.col("leader")
        )
        mappings.append(_elect_leaders(edges, rank))
        prev_edges, prev_edge_count = edges, edge_count
        edges, edge_count = _materialize_edges(
            _relabel_nodes(prev_edges, ["a", "b"], mappings[-1])
        )
        release(prev_edges)
        stalled = edge_count > prev_edge_count / 2
    return mappings


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``group_id`` (the component's smallest node ID) and ``group_size`` to distinct nodes."""
    mappings = _contract_graph(edges)
    if not mappings:
        return nodes.withColumns(
            {"group_id": F.col(node_col), "group_size": F.lit(1).cast("bigint")}
        )

    # Compose the mappings in reverse so each is joined only with the smaller one that follows it.
    roots = mappings.pop()
    while mappings:
        mapping, next_mapping = mappings.pop(), roots
        roots = materialize(_relabel_nodes(mapping, ["leader"], next_mapping))
        release(mapping)
        release(next_mapping)
    groups = roots.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labels = (
        skew_join(roots, groups, ["leader"])
        .drop("leader")
        .withColumnRenamed("node", node_col)
    )
    return nodes.join(labels, node_col, "left").withColumns(
        {
            "group_id": F.coalesce("group_id", node_col),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
