"""Connected components of an edge list, using local contraction (Łącki et al., 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize_coalesced

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign a ``component`` id to each linked node of a ``key, other`` edge list of longs.

    Each node is merged into its neighbor with the lowest random priority, which shrinks the graph
    by a constant factor and collapses star subgraphs quickly. This repeats until the remaining
    edge count fits in a single task.
    """
    endpoints = F.least("key", "other").alias("key"), F.greatest("key", "other").alias(
        "other"
    )
    return _contract_graph(edges.select(*endpoints), edges_per_task, step=0)


def find_component_leaders(
    nodes: DataFrame, edges: DataFrame, order_col: str
) -> DataFrame:
    """Return the linked ``nodes``, with each component's minimum ``order_col`` as ``leader``."""
    members = materialize_coalesced(
        lookup_join(nodes, connected_components(edges), ["key"])
    )
    leaders = members.groupBy("component").agg(F.min(order_col).alias("leader"))
    return lookup_join(members, leaders, ["component"]).drop("component")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run in-memory union-find on index pairs, labeling each component with its smallest index."""
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels


def _contract_graph(edges: DataFrame, edges_per_task: int, step: int) -> DataFrame:
    edges = materialize_coalesced(
        edges.filter(F.col("key") != F.col("other")).distinct()
    )
    if edges.count() <= edges_per_task:
        return edges.repartition(1).mapInArrow(
            _find_local_components, "key long, component long"
        )

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(step), node_col)

    min_priority_endpoint = F.when(
        priority("key") < priority("other"), F.col("key")
    ).otherwise(F.col("other"))
    merge_targets = materialize_coalesced(
        edges.select(
            F.explode(F.array("key", "other")).alias("node"),
            min_priority_endpoint.alias("target"),
        )
        .groupBy("node")
        .agg(F.min_by("target", priority("target")).alias("target"))
    )
    for endpoint in ("key", "other"):
        remapped = lookup_join(
            edges.withColumnRenamed(endpoint, "node"), merge_targets, ["node"]
        )
        edges = remapped.drop("node").withColumnRenamed("target", endpoint)
    components = _contract_graph(edges, edges_per_task, step + 1).withColumnRenamed(
        "key", "target"
    )
    # A target with no remaining edges is its own component, so its id cannot collide with another.
    return lookup_join(merge_targets, components, ["target"], "left").select(
        F.col("node").alias("key"), F.coalesce("component", "target").alias("component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["key"], batch["other"]]) for batch in batches]
    if endpoints:
        keys, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = merge_labels(np.arange(len(keys)), *indices.reshape(2, -1))
        yield pa.record_batch({"key": keys, "component": keys[labels]})
