"""All-pairs comparison within groups of any size, without materializing the pairs as rows.

Only connectivity is needed, so each task emits at most one edge per member instead of every match.
Large groups are hash-partitioned into blocks, and a few pivots are replicated to every block. In a
group of near-duplicates, almost all members then link to one pivot and form a core whose members
need not be compared with each other. A second pass replicates the remaining members to every
block. The cost is the group size times the number of members outside the core.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sampling import hash_bucket
from tillsight.llm.components import merge_labels
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize_coalesced

# Maps n payloads to an n x n boolean adjacency matrix.
type Comparison = Callable[[list[bytes]], np.ndarray]

BLOCK_ROWS = 512

_BLOCK_BYTES = 2**22
_NUM_PIVOTS = 4


def find_spanning_edges(
    members: DataFrame, compare: Comparison, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``key``, ``other``) with the same connectivity as comparing all pairs per group.

    ``members`` needs a ``payload`` column and the long columns ``group`` and ``key``, which
    together must be unique.
    """
    load = F.greatest(
        F.lit(1 / block_rows), F.least(F.length("payload") / _BLOCK_BYTES, F.lit(1))
    )
    members = materialize_coalesced(members).withColumn("load", load)
    pivots = (
        F.min_by("key", F.xxhash64("key", "group", F.lit(seed)))
        for seed in range(_NUM_PIVOTS)
    )
    large_groups = materialize_coalesced(
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"), F.array(*pivots).alias("pivots"))
        .filter(F.col("blocks") > 1)
    )
    sized_members = lookup_join(members, large_groups, ["group"], "left").fillna(
        1, ["blocks"]
    )
    is_pivot = F.coalesce(F.array_contains("pivots", F.col("key")), F.lit(False))
    edges = _compare_block_pairs(
        sized_members.withColumns({"visits": is_pivot, "parties": F.lit(1)}), compare
    )
    if large_groups.isEmpty():
        return edges.select("key", "other")

    edges = materialize_coalesced(edges)
    split_members = sized_members.filter(F.col("blocks") > 1).join(
        _find_core_members(edges), ["group", "key"], "left"
    )
    split_members = materialize_coalesced(
        split_members.withColumn("visits", F.col("in_core").isNull())
    )
    probe_block_counts = (
        split_members.filter("visits")
        .groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("parties"))
    )
    return edges.union(
        _compare_block_pairs(
            lookup_join(split_members, probe_block_counts, ["group"]), compare
        )
    ).select("key", "other")


def _find_core_members(edges: DataFrame) -> DataFrame:
    """Return each group's member with the highest in-degree, and the members that link to it."""
    hubs = (
        edges.groupBy("group", "other")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "other"))["other"].alias("other"))
    )
    endpoints = F.explode(F.array("key", "other")).alias("key")
    core_members = (
        lookup_join(edges, hubs, ["group", "other"])
        .select("group", endpoints)
        .distinct()
    )
    return core_members.withColumn("in_core", F.lit(True))


def _compare_block_pairs(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare every member block of a group with every probe block, and return the edges.

    Probes are the rows where ``visits`` is true. ``blocks`` is the group's number of member
    blocks, and ``parties`` is its number of probe blocks.
    """
    member_block = hash_bucket("key", parts=F.col("blocks"))
    probe_block = hash_bucket("key", "group", parts=F.col("parties"))
    member_rows = members.withColumn("block", member_block).withColumn(
        "party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    )
    probe_rows = (
        members.filter("visits")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter(F.col("block") != member_block)
        .withColumn("party", probe_block)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (group, _, _), block_pair_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, keys, payloads = zip(*block_pair_rows, strict=True)
            labels = merge_labels(
                np.arange(len(keys)), *np.nonzero(compare(list(payloads)))
            )
            for key, label in zip(keys, labels.tolist(), strict=True):
                if key != keys[label]:
                    yield {"group": group, "key": key, "other": keys[label]}

    def generate_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(generate_edges(batches), 10_000)
        )

    partition_cols = ["group", "block", "party"]
    # Sort probes first so that every block links its members to the same pivot.
    return (
        member_rows.unionByName(probe_rows)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.desc("visits"), "key")
        .select(*partition_cols, "key", "payload")
        .mapInArrow(generate_edge_batches, "group long, key long, other long")
    )
