"""Columnar n-gram counts and the compressed block format used to shuffle them.

One row per n-gram would be several times larger than the input text. Instead, each task
pre-aggregates its n-grams and sends one block to each shard. N-grams are partitioned by the hash
of the whole n-gram, so frequent words or contexts do not cause skew.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillsight.llm.hashing import (
    find_equal_runs,
    group_hashes,
    hash_rows,
    downcast_unsigned,
    run_sums,
)

BLOCK_SCHEMA = "shard int, rows long, type string, data binary"

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "rows": pa.int64(), "type": pa.string(), "data": pa.binary()}
)


@dataclass(frozen=True)
class NgramCounts:
    """N-grams stored as one ``words`` column per position, with additive ``counts`` columns."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of_occurrences(cls, words: list[np.ndarray]) -> Self:
        """Count the occurrences of each distinct n-gram."""
        _, unique_indices, frequencies = group_hashes(hash_rows(words))
        return cls(
            [column[unique_indices] for column in words],
            [downcast_unsigned(frequencies)],
        )

    @classmethod
    def of_blocks(
        cls, batches: Iterable[pa.RecordBatch], order: int, num_count_columns: int
    ) -> Self:
        """Decode a shard's blocks and sum their counts. The result is sorted by hash."""
        columns = [[np.zeros(0, np.uint8)] for _ in range(order + num_count_columns)]
        for block in (block for batch in batches for block in batch.to_pylist()):
            if block["rows"]:
                for column, chunk in zip(
                    columns, _decode_block(block, len(columns)), strict=True
                ):
                    column.append(downcast_unsigned(chunk))
        columns = [np.concatenate(chunks) for chunks in columns]
        return cls(columns[:order], columns[order:]).summed()

    def summed(self) -> Self:
        """Aggregate to one row per distinct n-gram, sorted by hash."""
        sort_order, unique_indices, group_sizes = group_hashes(hash_rows(self.words))
        sums = [
            downcast_unsigned(run_sums(column[sort_order], group_sizes))
            for column in self.counts
        ]
        return type(self)([column[unique_indices] for column in self.words], sums)

    def padded(self, before: int, after: int) -> Self:
        """Return these n-grams with zero-filled columns added before and after the counts."""
        zeros = np.zeros(len(self.words[0]), np.uint8)
        return type(self)(self.words, [zeros] * before + self.counts + [zeros] * after)

    def blocks(self, num_shards: int) -> pa.RecordBatch:
        """Partition the n-grams by hash and encode one block per non-empty shard."""
        shard_ids = downcast_unsigned(hash_rows(self.words) % np.uint64(num_shards))
        first_words = self.words[0].astype(np.uint64)
        sort_order = group_hashes(
            first_words << np.uint64(64 - 8 * self.words[0].itemsize)
        )[0]
        sort_order = sort_order[np.argsort(shard_ids[sort_order], kind="stable")]
        blocks = []
        for start, length in zip(*find_equal_runs(shard_ids[sort_order]), strict=True):
            row_indices = sort_order[start : start + length]
            matrix = np.stack(
                [column[row_indices] for column in self.words + self.counts]
            )
            blocks.append(
                {"shard": int(shard_ids[row_indices[0]]), **_encode_block(matrix)}
            )
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _encode_block(matrix: np.ndarray) -> dict:
    """Delta-encode the sorted first column, then byte-shuffle all columns for better compression."""
    matrix[0, 1:] = np.diff(matrix[0])
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, -1).transpose(0, 2, 1)
    data = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return {"rows": matrix.shape[1], "type": matrix.dtype.str, "data": data}


def _decode_block(block: dict, num_columns: int) -> np.ndarray:
    dtype = np.dtype(block["type"])
    data = pa.decompress(
        block["data"], num_columns * block["rows"] * dtype.itemsize, "zstd"
    )
    byte_planes = np.frombuffer(data, np.uint8).reshape(num_columns, dtype.itemsize, -1)
    matrix = sum(
        byte_planes[:, byte].astype(dtype) << (8 * byte)
        for byte in range(dtype.itemsize)
    )
    np.cumsum(matrix[0], dtype=dtype, out=matrix[0])
    return matrix
