"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects its minimum-hash neighbour and is labelled with the minimum-hash node in
that neighbour's closed neighbourhood; nodes with the same label merge. This removes a constant fraction of the
nodes for any topology, so a chain of n nodes converges in O(log n) progressively cheaper iterations, a star in one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from forecourt.operators.skew import join_many_to_one
from forecourt.storage import OwnedFolder, materialize


def cluster_by_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Cluster nodes that are transitively connected by shared tokens.

    ``tokens`` has the non-null columns ``node`` and ``token``. Isolated nodes are omitted; the rest are
    returned with ``cluster_id`` (the minimum node in the cluster) and ``cluster_size``. Nodes sharing a
    token are connected to a single hub node, so the edge count never exceeds the input row count.
    """
    with OwnedFolder.fresh(tokens.sparkSession, "components") as scratch:
        hubs = tokens.groupBy("token").agg(
            F.min("node").alias("a"), F.max("node").alias("last")
        )
        hubs = scratch.materialize(hubs.filter("a < last").drop("last"))
        edges = join_many_to_one(tokens, hubs, ["token"], "inner").select(
            "a", col("node").alias("b")
        )
        labels = scratch.materialize(_label_components(edges, scratch))
        clusters = labels.groupBy("name").agg(
            F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
        )
        return materialize(join_many_to_one(labels, clusters, ["name"]).drop("name"))


def _label_components(edges: DataFrame, scratch: OwnedFolder) -> DataFrame:
    """Return each non-isolated ``node`` with its component label in ``name``."""
    label_mappings: list[DataFrame] = []
    edges = scratch.materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        label_mapping = scratch.materialize(
            _compute_new_labels(edges, seed=len(label_mappings))
        )
        label_mappings.append(label_mapping)
        edges = scratch.materialize(
            _normalize_edges(_relabel_edges(edges, label_mapping))
        )
    if not label_mappings:
        return edges.toDF("node", "name")

    # Compose the mappings in reverse order so that each is joined once, smallest first.
    labels = label_mappings.pop()
    for earlier_mapping in reversed(label_mappings):
        later_mapping = scratch.materialize(labels).toDF("name", "final")
        labels = join_many_to_one(earlier_mapping, later_mapping, ["name"]).select(
            "node", coalesce("final", "name").alias("name")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _compute_new_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("neighbour")
    )
    neighbourhood_min = when(
        hash_node("node") < hash_node("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    neighbour_labels = min_neighbours.select(
        col("node").alias("neighbour"), neighbourhood_min.alias("name")
    )
    return join_many_to_one(
        min_neighbours, neighbour_labels, ["neighbour"], sample_from=symmetric_edges
    ).select("node", "name")


def _relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = join_many_to_one(
            relabelled,
            label_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
            sample_from=edges,
        )
    return relabelled.select("new_a", "new_b").toDF("a", "b")
