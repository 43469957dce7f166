"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table has one Arrow file per shard. An index on the top 16 bits of a hash narrows the search to a
short range of the sorted array, which stores the next 32 bits, or the full hash in an ``exact``
table. Other tables have a false positive rate of the shard's length divided by 2**48. Counts are
dictionary-encoded without loss of precision.
"""

import functools
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.hashing import (
    find_equal_runs,
    group_hashes,
    hash_rows,
    downcast_unsigned,
)

_INDEX_BITS = 16
_MAX_MAPPED_SHARDS = 4096


@dataclass(frozen=True)
class ShardedHashTable:
    """The location and layout of a table. Hash ``h`` belongs to shard ``h % shards``."""

    folder: str
    shards: int
    columns: int
    exact: bool = False

    def write(
        self, shard_id: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write one shard from within a task. Idempotent, so task retries are safe."""
        encoded = pa.array(hash_rows(values)).dictionary_encode()
        codes = downcast_unsigned(encoded.indices.to_numpy())
        dictionary_rows = np.zeros(len(encoded.dictionary), np.intp)
        dictionary_rows[codes] = np.arange(len(codes))
        buckets, fingerprints = self._split(hashes)
        arrays = {
            "index": downcast_unsigned(
                np.searchsorted(buckets, np.arange(2**_INDEX_BITS + 1))
            ),
            "tails": fingerprints,
            "codes": codes,
            "values": downcast_unsigned(
                np.concatenate([column[dictionary_rows] for column in values])
            ),
        }
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, list(arrays))

        file_system, folder = self._file_system()
        file_system.create_dir(folder)
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/{shard_id}.arrow")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the completed table to all executors, unless its folder is already mounted."""
        if not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Return, per shard, the number of ``entries`` with each ``count`` in the first column."""

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                shard = self._map(shard_id)
                counts = np.sort(shard["values"][shard["codes"]]).astype(np.int64)
                starts, entries = find_equal_runs(counts)
                yield pa.record_batch({"count": counts[starts], "entries": entries})

        return spark.range(self.shards).mapInArrow(
            compute_histograms, "count long, entries long"
        )

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a lookup function for use within a task.

        It maps hashes to an array of shape (columns, hashes), with 0 for missing hashes.
        """
        load_shard = functools.lru_cache(_MAX_MAPPED_SHARDS)(self._map)

        def lookup(hashes: np.ndarray) -> np.ndarray:
            sort_order, unique_indices, frequencies = group_hashes(hashes)
            unique_hashes = hashes[unique_indices]
            shard_ids = downcast_unsigned(unique_hashes % np.uint64(self.shards))
            shard_order = np.argsort(shard_ids, kind="stable")
            results = np.zeros((len(unique_hashes), self.columns))
            for start, length in zip(
                *find_equal_runs(shard_ids[shard_order]), strict=True
            ):
                indices = shard_order[start : start + length]
                hits, values = self._search(
                    load_shard(shard_ids[indices[0]]), unique_hashes[indices]
                )
                results[indices[hits]] = values
            inverse_indices = np.empty(len(hashes), np.intp)
            inverse_indices[sort_order] = np.repeat(
                np.arange(len(unique_hashes)), frequencies
            )
            return results.take(inverse_indices, axis=0).T

        return lookup

    def _search(
        self, shard: dict[str, np.ndarray], hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search and return the indices and values of the hashes found."""
        buckets, targets = self._split(hashes)
        low = shard["index"][buckets].astype(np.intp)
        length = shard["index"][buckets + 1].astype(np.intp) - low
        candidates = np.flatnonzero(length)
        low = low[candidates]
        length = length[candidates]
        targets = targets[candidates]
        for _ in range(int(length.max(initial=1) - 1).bit_length()):
            half = length >> 1
            low += half * (shard["tails"][low + half] <= targets)
            length -= half
        is_match = shard["tails"][low] == targets
        values = shard["values"].reshape(self.columns, -1).T
        return candidates[is_match], values[shard["codes"][low[is_match]]]

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (
            hashes if self.exact else (hashes >> (32 - _INDEX_BITS)).astype(np.uint32)
        )
        return (hashes >> (64 - _INDEX_BITS)).astype(np.intp), fingerprints

    def _map(self, shard_id: int) -> dict[str, np.ndarray]:
        folder_name = self.folder.rpartition("/")[2]
        folder = (
            self._file_system()[1]
            if self._is_mounted()
            else SparkFiles.get(folder_name)
        )
        with pa.memory_map(f"{folder}/{shard_id}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}

    def _is_mounted(self) -> bool:
        return urlparse(self.folder).scheme in ("", "file")

    def _file_system(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted():
            return fs.LocalFileSystem(), urlparse(self.folder).path
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))
