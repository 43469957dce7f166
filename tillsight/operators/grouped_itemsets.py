"""Frequent itemset mining per group, with support relative to each group's basket count.

Implements the two-pass partition algorithm of Savasere, Omiecinski and Navathe (1995). Each group
is split into chunks of bounded size. An itemset that is frequent in the group must be frequent in
at least one chunk, so the first pass has no false negatives, and the second computes exact counts
for its candidates. Most groups fit in a single chunk and need only the first pass.

Implied items (perfect extensions) occur in every basket that contains an itemset, so they multiply
the number of itemsets without changing the count. Mining tasks emit them as a list, and Spark
expands their combinations in parallel.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sampling import hash_bucket
from tillsight.operators.itemsets import MIN_SUPPORT, meets_support
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import compute_task_count

BASKETS_PER_CHUNK = 20_000

_ITEMSETS_PER_ROW = 4096


def mine_frequent_itemsets_by_group(
    baskets: DataFrame,
    group_col: str,
    min_support: float = MIN_SUPPORT,
    *,
    min_count: int = 1,
    max_size: int | None = None,
    chunk_baskets: int = BASKETS_PER_CHUNK,
) -> DataFrame:
    """Return frequent itemsets as ``group_col``, sorted ``items``, ``freq`` and ``basket_count``.

    Baskets must have a unique ``basket_id`` and distinct ``items``; those with a null group are
    excluded. If a group is so small that one basket meets the support threshold, every subset of
    every basket is frequent. Use ``min_count`` and ``max_size`` to limit the output.
    """
    support = Fraction(str(min_support))
    baskets = baskets.filter(F.col(group_col).isNotNull())
    group_sizes = materialize(
        baskets.groupBy(group_col)
        .agg(F.count("*").alias("basket_count"))
        .withColumn("chunks", F.ceil(F.col("basket_count") / chunk_baskets).cast("int"))
    )
    total_baskets, max_chunks = group_sizes.agg(
        F.sum("basket_count"), F.max("chunks")
    ).first()
    num_tasks = compute_task_count(
        baskets.sparkSession,
        total_baskets or 0,
        min_per_task=5_000,
        max_per_task=500_000,
    )
    chunk_id = hash_bucket("basket_id", parts=F.col("chunks")).alias("chunk")
    chunked_df = lookup_join(baskets, group_sizes, [group_col]).select(
        group_col, "basket_count", "chunks", chunk_id, "items"
    )

    # Mining costs far more than the shuffle size suggests, so AQE must not coalesce partitions.
    partitioned_df = chunked_df.repartition(num_tasks, group_col, "chunk")
    condensed_itemsets = _mine_candidate_itemsets(
        partitioned_df, group_col, support, min_count, max_size or math.inf
    )
    itemsets = materialize(_expand_implied_itemsets(condensed_itemsets, group_col))
    if total_baskets and max_chunks > 1:
        is_multi_chunk = F.col("chunks") > 1
        exact_counts = _count_candidate_itemsets(
            chunked_df.filter(is_multi_chunk),
            itemsets.filter(is_multi_chunk),
            group_col,
        )
        is_frequent = meets_support(F.col("freq"), F.col("basket_count"), min_support)
        verified_itemsets = materialize(
            exact_counts.filter(is_frequent & (F.col("freq") >= min_count))
        )
        itemsets = itemsets.filter(~is_multi_chunk).unionByName(verified_itemsets)
    return itemsets.select(group_col, "items", "freq", "basket_count")


def _mine_candidate_itemsets(
    chunked_df: DataFrame,
    group_col: str,
    support: Fraction,
    min_count: int,
    max_size: float,
) -> DataFrame:
    """First pass: mine each chunk's locally frequent itemsets and their ``implied`` items."""

    def mine_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        num_chunks = chunk["chunks"][0].as_py()
        min_freq = math.ceil(
            max(support * len(chunk), min_count if num_chunks == 1 else 1)
        )
        item_counts = pc.value_counts(pc.list_flatten(chunk["items"]))
        frequent_items = item_counts.field("values").filter(
            pc.greater_equal(item_counts.field("counts"), min_freq)
        )
        candidates = _extend_prefix(
            (),
            (),
            sorted(_build_item_bitmaps(chunk, frequent_items).items()),
            min_freq,
            max_size,
        )
        for batch in batched(candidates, 10_000):
            record_batch = _to_record_batch(
                chunk, group_col, [(items, freq) for items, _, freq in batch]
            )
            implied = pa.array(
                [implied for _, implied, _ in batch], pa.list_(pa.string())
            )
            yield record_batch.append_column("implied", implied)

    schema = f"{_itemset_count_schema(chunked_df, group_col)}, implied array<string>"
    return chunked_df.groupBy(group_col, "chunk").applyInArrow(mine_chunk, schema)


def _expand_implied_itemsets(
    condensed_itemsets: DataFrame, group_col: str
) -> DataFrame:
    """Combine each row's ``items`` with every subset of ``implied``, enumerated by bitmask."""
    num_partitions = int(
        condensed_itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_mask = F.pow(F.lit(2), F.size("implied")).cast("long") - 1
    masks = F.sequence(
        "first", F.least(F.col("first") + (_ITEMSETS_PER_ROW - 1), max_mask)
    )
    implied_subset = F.filter("implied", lambda _, index: F.getbit("mask", index) == 1)
    return (
        condensed_itemsets.withColumn(
            "first", F.explode(F.sequence(F.lit(0), max_mask, F.lit(_ITEMSETS_PER_ROW)))
        )
        .repartition(num_partitions, group_col, "items", "first")
        .withColumn("mask", F.explode(masks))
        .withColumn("items", F.sort_array(F.concat("items", implied_subset)))
        .drop("implied", "first", "mask")
    )


def _count_candidate_itemsets(
    chunked_df: DataFrame, local_itemsets: DataFrame, group_col: str
) -> DataFrame:
    """Second pass: count each locally frequent itemset across all chunks of its group."""

    def count_in_chunk(chunk: pa.Table, candidates: pa.Table) -> pa.Table:
        bitmaps = _build_item_bitmaps(
            chunk, pc.unique(pc.list_flatten(candidates["items"]))
        )
        itemset_counts = [
            (items, reduce(int.__and__, map(bitmaps.get, items)).bit_count())
            for items in candidates["items"].to_pylist()
        ]
        return pa.Table.from_batches(
            [_to_record_batch(candidates, group_col, itemset_counts)]
        )

    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    candidates = local_itemsets.drop("freq").distinct().withColumn("chunk", chunk_ids)
    return (
        chunked_df.groupBy(group_col, "chunk")
        .cogroup(candidates.groupBy(group_col, "chunk"))
        .applyInArrow(count_in_chunk, _itemset_count_schema(chunked_df, group_col))
        .groupBy(group_col, "basket_count", "chunks", "items")
        .agg(F.sum("freq").alias("freq"))
    )


def _itemset_count_schema(chunked_df: DataFrame, group_col: str) -> str:
    group_field = f"{group_col} {chunked_df.schema[group_col].dataType.simpleString()}"
    return f"{group_field}, basket_count bigint, chunks int, items array<string>, freq bigint"


def _to_record_batch(
    table: pa.Table, group_col: str, itemset_counts: Sequence[tuple[Iterable[str], int]]
) -> pa.RecordBatch:
    """Build a batch of itemset counts, copying the group columns from ``table``'s first row."""
    first_row_indices = np.zeros(len(itemset_counts), np.int64)
    group_columns = {
        name: table[name].take(first_row_indices).combine_chunks()
        for name in (group_col, "basket_count", "chunks")
    }
    items = pa.array([items for items, _ in itemset_counts], pa.list_(pa.string()))
    freq = pa.array([freq for _, freq in itemset_counts], pa.int64())
    return pa.record_batch({**group_columns, "items": items, "freq": freq})


def _build_item_bitmaps(chunk: pa.Table, items: pa.Array) -> dict[str, int]:
    """Map each of ``items`` to an integer bitmap of the baskets that contain it."""
    baskets = chunk["items"].combine_chunks()
    item_indices = pc.index_in(baskets.flatten(), items).fill_null(-1).to_numpy()
    is_selected = item_indices >= 0
    byte_index, bit_offset = np.divmod(
        pc.list_parent_indices(baskets).to_numpy()[is_selected], 8
    )
    bitmaps = np.zeros((len(items), len(baskets) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitmaps,
        (item_indices[is_selected], byte_index),
        (1 << bit_offset).astype(np.uint8),
    )
    return {
        item: int.from_bytes(row)
        for item, row in zip(items.to_pylist(), bitmaps, strict=True)
    }


def _extend_prefix(
    prefix: tuple[str, ...],
    prefix_implied: tuple[str, ...],
    extensions: list[tuple[str, int]],
    min_freq: int,
    max_size: float,
) -> Iterator[tuple[tuple[str, ...], tuple[str, ...], int]]:
    """Enumerate the frequent extensions of ``prefix`` depth-first by intersecting bitmaps.

    Yields ``(itemset, implied_items, freq)``. Implied items are not factored out when ``max_size``
    is finite, because most of their combinations would exceed the limit.
    """
    for position, (item, bitmap) in enumerate(extensions, start=1):
        itemset = (*prefix, item)
        implied_items = prefix_implied
        frequent_extensions = []
        for other_item, other_bitmap in (
            extensions[position:] if len(itemset) < max_size else ()
        ):
            intersection = bitmap & other_bitmap
            if intersection == bitmap and max_size == math.inf:
                implied_items = (*implied_items, other_item)
            elif intersection.bit_count() >= min_freq:
                frequent_extensions.append((other_item, intersection))
        yield itemset, implied_items, bitmap.bit_count()
        yield from _extend_prefix(
            itemset, implied_items, frequent_extensions, min_freq, max_size
        )
