"""Balanced sharding with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups that must stay together are assigned in descending size order, each to the currently
least-loaded shard. Groups of equal size are interchangeable, so the heap only needs the size
histogram, which has fewer than ``sqrt(2 * total size) + 1`` rows regardless of the group count. The
heap decides how many groups of each size a shard gets, and a join assigns the actual groups. Loads
match the sequential algorithm exactly: no two differ by more than the size of the largest group.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import join_lookup_columns
from tillsight.operators.ranking import with_running_total
from tillsight.plans.lineage import materialize

_RUN_SCHEMA = "size long, first long, last long, shard long"
_MAX_RUN_LENGTH = 10_000


def assign_shards(
    df: DataFrame, num_shards: int, *, size: Column, group: Column
) -> DataFrame:
    """Add a ``shard`` column, from 0 to ``num_shards - 1``, keeping each ``group`` in one shard.

    Only ``group`` and ``size`` are shuffled, so pass a digest instead of a long group value. Rows
    with a null group form one group, and a null or negative size counts as 0. Duplicate rows all
    count. Groups of equal size are assigned in key order, and load ties go to the lowest shard
    number, so the result does not depend on input partitioning or order. Empty input gives empty
    output. Other columns are preserved; an existing ``shard`` column is replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.struct(group.alias("group"))
    row_sizes = df.select(
        key.alias("key"), F.greatest(size.cast("long"), F.lit(0)).alias("size")
    )
    group_sizes = materialize(row_sizes.groupBy("key").agg(F.sum("size").alias("size")))
    ranked_groups = with_running_total(group_sizes, ["size"], ["key"], F.lit(1))
    schedule = _build_shard_schedule(group_sizes.groupBy("size").count(), num_shards)
    assignments = ranked_groups.withColumnRenamed("weight_before", "turn").join(
        schedule, ["size", "turn"]
    )
    return join_lookup_columns(
        df, key, assignments.select("key", "shard"), lambda row: {"shard": row["shard"]}
    )


def with_shard_positions(df: DataFrame, order_by: Column) -> DataFrame:
    """Add ``slot``, a gapless zero-based row number within each ``shard``, sorted by ``order_by``.

    Numbering a shard is distributed across tasks. Nulls sort first, and ties get consecutive slots.
    """
    nested = df.select("shard", order_by.alias("order"), F.struct("*").alias("row"))
    materialized = materialize(
        nested.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = with_running_total(materialized, ["shard"], ["order", "tie"], F.lit(1))
    row_with_slot = F.col("row").withField("slot", F.col("weight_before"))
    return numbered.select(row_with_slot.alias("row")).select("row.*")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write each shard to a new ``shard=N`` partition directory, as Parquet files in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_shard_schedule(histogram: DataFrame, num_shards: int) -> DataFrame:
    """Map each ``size`` and ``turn`` (a group's rank among groups of that size) to a ``shard``.

    The histogram is streamed through a single task, which keeps only the heap in memory.
    """

    def iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, int]]:
        heap = [(0, shard) for shard in range(num_shards)]
        for row in (row for batch in batches for row in batch.to_pylist()):
            size, offset = row["size"], 0
            for shard, count in assign_to_least_loaded(
                heap, size, row["count"]
            ).items():
                for first in range(offset, offset + count, _MAX_RUN_LENGTH):
                    last = min(first + _MAX_RUN_LENGTH, offset + count) - 1
                    yield {"size": size, "first": first, "last": last, "shard": shard}
                offset += count

    def iter_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(iter_runs(batches), 10_000)
        )

    sorted_histogram = histogram.repartition(1).sortWithinPartitions(F.desc("size"))
    runs = sorted_histogram.mapInArrow(iter_run_batches, _RUN_SCHEMA).repartition(
        "size", "first"
    )
    group_rank = F.explode(F.sequence("first", "last"))
    return runs.select("size", group_rank.alias("turn"), F.col("shard").cast("int"))


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Assign ``count`` equal-sized groups to a (load, shard) heap and return the count per shard.

    If groups were assigned one at a time, the least-loaded shard would get at least an even share
    of the remainder, so that share can be assigned in a single step.
    """
    shard_counts: Counter[int] = Counter()
    while count:
        load, shard = heap[0]
        batch_size = max(1, count // len(heap))
        heapq.heapreplace(heap, (load + batch_size * size, shard))
        shard_counts[shard] += batch_size
        count -= batch_size
    return shard_counts
