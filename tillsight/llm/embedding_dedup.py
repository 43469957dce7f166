"""Near-duplicate embedding detection with an exact subspace pigeonhole join.

Unit vectors with a cosine similarity of at least t are within a squared distance of 2 - 2t. If the
dimensions are split into blocks and that distance budget is divided proportionally, at least one
block must be within its budget. Each block is therefore range-joined independently, using grid
cells as the shuffle key, and the union of the candidates is verified exactly. A pair is counted in
the first block where it is a candidate and is never materialized as a row. Skewed cells are split
into shards that are compared pairwise.

At t = 0.95, each 8-dimensional block passes about 1 in 17,000 unrelated pairs. Because this is a
fixed fraction, the cost on uniformly distributed vectors is still superlinear. Wider blocks produce
fewer candidates but replicate each vector to more cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sampling import hash_bucket
from tillsight.llm.columns import join_lookup_columns
from tillsight.llm.components import find_component_leaders, merge_labels
from tillsight.llm.subspaces import (
    find_candidate_cells,
    fit_grid_boundaries,
    to_scaled_matrix,
    iter_candidate_batches,
    split_into_subspaces,
    is_within_squared_distance,
)
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize_coalesced

GRID_SAMPLE_SIZE = 4096

# Shard a cell when its row count, including replicas, exceeds this multiple of the target size.
_CELL_SKEW_FACTOR = 4


def link_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    block_width: int = 8,
    cell_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine similarity of their ``embedding`` values, computed in double
    precision, is at least ``threshold``. ``n_links`` is the row's number of direct neighbors,
    ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that is
    the row's own id. The grid is fitted on ``GRID_SAMPLE_SIZE`` vectors; like ``block_width``,
    ``cell_size`` and ``seed``, this affects only performance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are never linked to each other. Duplicate rows are neighbors of
    each other and get the same result. A null id is the smallest only if its component has no other
    id. Empty input gives an empty result. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    hashed_vectors = vectors.select(
        "vec_id", "embedding", _hash_vector(F.col("embedding")).alias("digest")
    )
    points = materialize_coalesced(
        hashed_vectors.dropna(subset="digest")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns(
            {"key": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )
    plan = _plan_grid_join(points, threshold, block_width, cell_size, seed)
    edges = materialize_coalesced(
        _compare_cells(points, plan, _CELL_SKEW_FACTOR * cell_size)
    )

    degrees = edges.groupBy("key").agg(F.sum("partners").alias("partners"))
    leaders = find_component_leaders(
        points.select("key", "first"), edges, "first"
    ).select("key", "leader")
    results = (
        points.join(degrees.join(leaders, "key"), "key", "left")
        .select(
            F.col("digest").alias("key"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("leader", "first").alias("leader"),
        )
        .filter(F.col("n_links") > 0)
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["leader"], "vec_id")
        return {
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": F.col("vec_id").eqNullSafe(component_id),
        }

    return join_lookup_columns(
        hashed_vectors.drop("embedding"), F.col("digest"), results, build_output_columns
    ).drop("digest")


@dataclass(frozen=True)
class _GridJoinPlan:
    """Grid join parameters sent to executor tasks.

    ``cuts`` maps ``(vector length, block index)`` to grid boundaries, for frequent lengths only.
    """

    threshold: float
    block_width: int
    seed: int
    cuts: dict[tuple[int, int], list[np.ndarray]]

    def blocks(self, matrix: np.ndarray) -> list[tuple[np.ndarray, float]]:
        return split_into_subspaces(matrix, self.block_width, self.threshold, self.seed)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each point once per block for its home cell and each neighboring cell it probes."""
        for batch in batches:
            for length in pc.unique(batch["length"]).to_pylist():
                points = batch.filter(pc.equal(batch["length"], length))
                for block_idx, (block, budget) in enumerate(
                    self.blocks(to_scaled_matrix(points["embedding"]))
                ):
                    boundaries = self.cuts.get((length, block_idx), [])
                    row_indices, cells, is_home = find_candidate_cells(
                        block, budget, boundaries
                    )
                    routing_columns = {
                        "block": np.full(len(row_indices), block_idx),
                        "cell": cells,
                        "home": is_home,
                    }
                    columns = [
                        *points.take(row_indices).columns,
                        *routing_columns.values(),
                    ]
                    yield pa.record_batch(
                        columns, [*points.schema.names, *routing_columns]
                    )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Compare the points in one tile (a pair of shards of a cell).

        Returns each linked point's ``key``, its neighbor count in this tile (``partners``) and a
        point in the same component (``other``).
        """
        block_idx, low_shard, high_shard = (
            tile[name][0].as_py() for name in ("block", "low", "high")
        )
        keys, duplicate_counts, is_home, shard_ids = (
            tile[c].to_numpy() for c in ("key", "copies", "home", "share")
        )
        matrix = to_scaled_matrix(tile["embedding"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        *prev_blocks, (block, budget) = self.blocks(matrix)[: block_idx + 1]

        degrees = np.zeros(len(keys), np.int64)
        labels = np.arange(len(keys))
        for left_shard, right_shard in {
            (low_shard, high_shard),
            (high_shard, low_shard),
        }:
            join_sides = np.flatnonzero(
                is_home & (shard_ids == left_shard)
            ), np.flatnonzero(shard_ids == right_shard)
            for left, right in iter_candidate_batches(block, budget, *join_sides):
                candidate_mask = is_within_squared_distance(
                    block[left], block[right], budget
                )
                candidate_mask &= ~is_home[right] | (left[:, None] < right)
                left, right, candidate_mask = _compact_candidates(
                    left, right, candidate_mask
                )
                for prev_block, prev_budget in prev_blocks:
                    candidate_mask &= ~is_within_squared_distance(
                        prev_block[left], prev_block[right], prev_budget
                    )
                    left, right, candidate_mask = _compact_candidates(
                        left, right, candidate_mask
                    )
                cosines = (
                    matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                )
                left_matches, right_matches = np.nonzero(
                    candidate_mask & (cosines >= self.threshold)
                )
                np.add.at(
                    degrees, left[left_matches], duplicate_counts[right[right_matches]]
                )
                np.add.at(
                    degrees, right[right_matches], duplicate_counts[left[left_matches]]
                )
                labels = merge_labels(labels, left[left_matches], right[right_matches])
        is_linked = degrees > 0
        columns = keys[is_linked], degrees[is_linked], keys[labels[is_linked]]
        return pa.table(columns, ["key", "partners", "other"])


def _compact_candidates(
    left: np.ndarray, right: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns of the candidate matrix that contain no candidate pairs."""
    row_mask = candidate_mask.any(axis=1)
    col_mask = candidate_mask.any(axis=0)
    return left[row_mask], right[col_mask], candidate_mask[row_mask][:, col_mask]


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a vector, or null unless it is finite and non-zero."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    hash_parts = F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias(
        "low"
    )
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.struct(*hash_parts)
    )


def _plan_grid_join(
    points: DataFrame, threshold: float, block_width: int, cell_size: int, seed: int
) -> _GridJoinPlan:
    plan = _GridJoinPlan(threshold, block_width, seed, {})
    frequent_lengths = (
        points.groupBy("length").count().filter(F.col("count") > cell_size)
    )
    for length, num_points in frequent_lengths.collect():
        sample = (
            points.filter(F.col("length") == length)
            .orderBy("digest")
            .limit(GRID_SAMPLE_SIZE)
        )
        matrix = to_scaled_matrix(
            sample.select("embedding").toArrow()[0].combine_chunks()
        )
        for block_idx, (block, _) in enumerate(plan.blocks(matrix)):
            plan.cuts[length, block_idx] = fit_grid_boundaries(
                block, math.ceil(num_points / cell_size)
            )
    return plan


def _compare_cells(
    points: DataFrame, plan: _GridJoinPlan, shard_size: int
) -> DataFrame:
    routing_input = points.select("key", "copies", "length", "embedding")
    schema = f"{routing_input.schema.toDDL()}, block long, cell long, home boolean"
    routed = routing_input.mapInArrow(plan.route, schema)
    cell_keys = ["length", "block", "cell"]
    shard_counts = routed.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / shard_size).alias("shares")
    )
    tiles = (
        lookup_join(routed, shard_counts.filter(F.col("shares") > 1), cell_keys, "left")
        .fillna(1, ["shares"])
        .withColumn("share", hash_bucket("key", parts=F.col("shares")))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumns(
            {"low": F.least("share", "meets"), "high": F.greatest("share", "meets")}
        )
        .drop("shares", "meets")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return plan.compare(tile)

    grouped = tiles.groupBy(*cell_keys, "low", "high")
    return grouped.applyInArrow(compare_tile, "key long, partners long, other long")
