"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.storage import keeping_last_step, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the id of an arbitrary member.

    Each iteration assigns every node a representative, the nearby node that ranks first in a new pseudo-random order,
    and merges nodes that share one. Even a long chain shrinks by a constant factor, so the iteration count is
    logarithmic. Fully contracted components drop out of the edge set, and no task ever holds a node's adjacency list.
    """
    with keeping_last_step(edges.sparkSession):
        edges = _normalize_edges(edges)
        contractions: list[DataFrame] = []
        while not edges.isEmpty():
            representatives = materialize(
                _choose_representatives(edges, seed=len(contractions))
            )
            contractions.append(representatives)
            edges = _normalize_edges(_relabel_nodes(edges, representatives, "a", "b"))
        labels = contractions.pop() if contractions else edges.toDF("node", "leader")
        for representatives in reversed(contractions):
            labels = materialize(_relabel_nodes(representatives, labels, "leader"))
        return materialize(labels.select("node", F.col("leader").alias("component")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash within two hops."""
    neighbors = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, leader)")
    min_hash_node = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias(
        "leader"
    )
    one_hop_representatives = neighbors.groupBy("node").agg(min_hash_node)
    return (
        _relabel_nodes(neighbors, one_hop_representatives, "leader")
        .groupBy("node")
        .agg(min_hash_node)
    )


def _relabel_nodes(
    rows: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, leaving unmapped nodes unchanged."""
    relabeled = rows
    for column in columns:
        mapping = representatives.select(
            F.col("node").alias(column), F.col("leader").alias("_next")
        )
        joined = lookup_join(relabeled, mapping, [column], key_source=rows)
        relabeled = joined.withColumn(column, F.coalesce("_next", column)).select(
            *rows.columns
        )
    return relabeled
