"""Connected components of a graph represented as a DataFrame of edges.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions", 2018). Each iteration merges every node into the node with the lowest hash
within two hops. This shrinks a path to about a third of its length and collapses a hub with all
its leaves, so the iteration count is logarithmic in the size of the largest component, and each
iteration processes fewer edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup


def connected_components(node_pairs_df: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with two bigint columns.

    Returns one row per ``node`` connected to another node, with its component's minimum node ID
    as ``component`` and node count as ``size``.
    """
    symmetric_df = node_pairs_df.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    edges_df = materialize(symmetric_df.filter("node != neighbour"), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            materialize(
                _choose_representatives(edges_df, seed=len(mappings)), "leaders"
            )
        )
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]), "edges")

    labels_df = mappings.pop()
    while mappings:
        final_labels_df = labels_df.toDF("leader", "final")
        joined_df = join_lookup(mappings.pop(), final_labels_df, ["leader"], "left")
        labels_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    labels_df = materialize(labels_df, "components")
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels_df, components_df, ["leader"]).drop("leader")


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(
        hash_node("node") < hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    one_hop_df = edges_df.groupBy("neighbour").agg(
        F.min_by(min_hash_node, hash_node(min_hash_node)).alias("nearest")
    )
    two_hop_df = join_lookup(
        edges_df, materialize(one_hop_df, "nearest"), ["neighbour"]
    )
    return two_hop_df.groupBy("node").agg(
        F.min_by("nearest", hash_node("nearest")).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    src_mapped_df = join_lookup(edges_df, mapping_df.toDF("node", "a"), ["node"])
    mapped_df = join_lookup(
        src_mapped_df,
        mapping_df.toDF("neighbour", "b"),
        ["neighbour"],
        counted_in=edges_df,
    )
    return (
        mapped_df.filter("a != b").selectExpr("a AS node", "b AS neighbour").distinct()
    )


def link_by_shared_keys(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Return rows whose ``keys`` are shared by several nodes, with the minimum node as ``anchor``.

    Linking each node to one anchor connects a group with one edge per row instead of one per pair.
    """
    anchors_df = (
        df.groupBy(keys)
        .agg(F.min(node_col).alias("anchor"), F.max(node_col).alias("last"))
        .filter("anchor != last")
        .drop("last")
    )
    return join_lookup(df, anchors_df, keys)
