"""Connected components of a graph given as cliques: rows whose distinct ``members`` are all connected to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import Workspace, stage


def connected_components(cliques: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum reachable node) and that component's ``size``.

    Each clique starts as a star centred on its minimum member, which avoids generating all pairs.
    """
    edges = stage(
        cliques.select(
            F.explode("members").alias("node"), F.array_min("members").alias("lower")
        ).distinct()
    )
    self_labels = edges.select("node", F.col("node").alias("component"))
    connected_labels = label_components(edges.filter(F.col("node") != F.col("lower")))
    labels = stage(
        connected_labels.unionByName(self_labels)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    sizes = stage(labels.groupBy("component").agg(F.count("*").alias("size")))
    return join_lookup(labels, sizes, ["component"], "size").select(
        "node", "component", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable node.

    ``edges`` must be distinct, cheap to scan and directed from a ``node`` to a ``lower`` one. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. The edge count never increases, and even
    a long chain converges in a polylogarithmic number of steps. Only the latest iteration's tables are retained.
    """
    with Workspace() as workspace:
        nodes = workspace.stage(_summarise_neighbourhoods(edges))
        while not nodes.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            large_star_edges = workspace.stage(_large_star(edges, nodes))
            workspace.free(edges, nodes)
            edges = workspace.stage(_small_star(large_star_edges))
            workspace.free(large_star_edges)
            nodes = workspace.stage(_summarise_neighbourhoods(edges))
        return stage(nodes.select("node", F.col("least").alias("component")))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of itself and its neighbours. Edges must point to the lower node."""
    endpoints = edges.select(F.explode(F.array("node", "lower")).alias("node"), "lower")
    return endpoints.groupBy("node").agg(
        F.min("lower").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = join_lookup(
        edges, nodes.withColumnRenamed("node", "lower"), ["lower"], "degree"
    )
    return joined.select("node", F.col("least").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("lower").alias("least"), F.count("*").alias("degree")
    )
    source_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = join_lookup(edges, min_neighbours, ["node"], "degree")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("lower")
    ).distinct()
