"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into its minimum-hash neighbour. This removes a constant fraction
of the nodes regardless of graph shape, so even a long chain takes a logarithmic number of
iterations, each on a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that shares an edge (a, b) with another node.

    The component ID is its minimum node. The first iteration merges each ``b`` into an ``a``, so
    star graphs centred on ``a`` converge in one iteration regardless of size.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.keep(edges.select("a", "b").filter(F.col("a") != F.col("b")))
        max_nodes = endpoint_count = 2 * edges.count()
        mappings = [workspace.keep(_map_to_min_source(edges), endpoint_count)]
        while endpoint_count:
            contracted = workspace.keep(
                _contract_edges(edges, mappings[-1]), endpoint_count
            )
            workspace.release(edges)
            edges, endpoint_count = contracted, 2 * contracted.count()
            if endpoint_count:
                mappings.append(
                    workspace.keep(
                        _map_to_min_hash_neighbour(edges, seed=len(mappings)),
                        endpoint_count,
                    )
                )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(labels.toDF("target", "final"), "target", "left")
            labels = joined.select(
                "node", F.coalesce("final", "target").alias("target")
            )
        labels = workspace.keep(labels, max_nodes) if mappings else labels
        component_ids = labels.groupBy("target").agg(F.min("node").alias("component"))
        components = labels.join(workspace.keep(component_ids, max_nodes), "target")
        return workspace.result(components.select("node", "component"))


def _map_to_min_source(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum ``a`` among its edges."""
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), "a")
    return candidates.groupBy("node").agg(F.min("a").alias("target"))


def _map_to_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their mapped targets, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()
