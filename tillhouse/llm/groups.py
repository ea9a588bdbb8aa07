"""Assign duplicate group ids from the connected components of linked exact-duplicate classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.execution import skew_join, stored


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own id if it has no edges."""
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_group_id(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum ``id`` among the classes (``node``, ``id``) in the same component."""
    linked_classes = classes.select("node", "id").join(components, "node")
    groups = stored(
        linked_classes.groupBy("component").agg(
            F.min("id").alias("group_id"), F.count("*").alias("count")
        )
    )
    group_ids = skew_join(components, groups, ["component"]).select("node", "group_id")
    return classes.join(group_ids, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "id")
    )
