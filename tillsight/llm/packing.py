"""Packing document chunks into training sequences by best-fit decreasing (Ding et al., 2024).

Chunks are processed longest first, and each is assigned to the open sequence with the least free
space that still fits it, which a segment tree over the remaining capacities finds in logarithmic
time. Chunks of equal length are interchangeable, as are sequences with equal free space, so the
algorithm runs on the length histogram and updates whole ranges of sequences at once. Its time and
memory depend only on the capacity, and the packing matches a sequential pass over the whole corpus.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import from_rows, unique_column_name
from tillsight.llm.columns import join_lookup_columns, materialize_to_storage
from tillsight.operators.ranking import with_running_total

_PLACEMENT_SCHEMA = """
    length long, first_turn long, pieces long, first_sequence long, each long, used long"""


class Placement(NamedTuple):
    """Consecutive equal-length chunks assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_turn: int
    pieces: int
    first_sequence: int
    each: int
    used: int


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``. Chunks of equal
    length are ordered by a row hash, so results are deterministic and adjacent input rows are
    spread out. Duplicate rows are separate chunks. Empty input gives empty output. Other columns
    are preserved unless they share a name with an output column.
    """
    row_id_col = unique_column_name("row", chunks_df)
    hash_col = unique_column_name("draw", chunks_df)
    hashable_cols = [name for name, dtype in chunks_df.dtypes if "map<" not in dtype]
    row_hash = F.xxhash64(*(chunks_df[f"`{name}`"] for name in hashable_cols))
    materialized_df = materialize_to_storage(
        chunks_df.withColumns(
            {row_id_col: F.monotonically_increasing_id(), hash_col: row_hash}
        )
    )
    lengths_df = materialized_df.select(
        F.col(row_id_col).alias("key"), F.col(hash_col).alias("draw"), "length"
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan_df = from_rows(
        chunks_df.sparkSession,
        best_fit_decreasing(histogram, capacity),
        _PLACEMENT_SCHEMA,
    )

    chunk_index = F.col("weight_before") - F.col("first_turn")
    assignments_df = (
        with_running_total(lengths_df, ["length"], ["draw", "key"], F.lit(1))
        .join(F.broadcast(plan_df), "length")
        .filter((chunk_index >= 0) & (chunk_index < F.col("pieces")))
        .withColumns({"turn": chunk_index, "sequences": F.expr("pieces div each")})
        .selectExpr(
            "key",
            "first_sequence + turn % sequences AS sequence_id",
            "used + (turn div sequences) * length AS offset",
        )
    )
    packed_df = join_lookup_columns(
        materialized_df,
        F.col(row_id_col),
        assignments_df,
        lambda matched: {name: matched[name] for name in assignments_df.columns[1:]},
    )
    return packed_df.drop(row_id_col, hash_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    A sequence that has just received a chunk is still the best fit, so it receives as many as fit.
    Each length adds at most three ranges of sequences, and filling a range at least halves its free
    space, so there are at most about ``3 * capacity * log2(capacity)`` placements.
    """
    open_sequences = _CapacitySegmentTree(capacity)
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            free_space = open_sequences.tightest(length)
            if free_space is None:
                free_space = capacity
                sequence_ids = range(
                    num_sequences, num_sequences - remaining // -(capacity // length)
                )
                num_sequences = sequence_ids.stop
            else:
                sequence_ids = open_sequences.pop(free_space)
            per_sequence = min(free_space // length, remaining)
            filled_ids = sequence_ids[: remaining // per_sequence]
            unchanged_ids = sequence_ids[remaining // per_sequence :]
            num_placed = per_sequence * len(filled_ids)
            yield Placement(
                length,
                count - remaining,
                num_placed,
                filled_ids.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.push(free_space, unchanged_ids)
            open_sequences.push(free_space - per_sequence * length, filled_ids)
            remaining -= num_placed


class _CapacitySegmentTree:
    """A segment tree indexed by free space; each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 2 ** capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space of any sequence that fits ``length``, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def push(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._ranges[free_space].append(sequence_ids)
            self._update(free_space)

    def pop(self, free_space: int) -> range:
        sequence_ids = self._ranges[free_space].pop()
        self._update(free_space)
        return sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
