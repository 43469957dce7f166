import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, assert_preserves_other_columns, documents
from tests.support import query
from tillsight.llm.queries import document_shards
from tillsight.llm.sharding import (
    assign_shards,
    assign_to_least_loaded,
    with_shard_positions,
    write_shards,
)


def reference_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


def assign_shards_and_slots(docs, num_shards=3):
    sharded_df = assign_shards(
        docs, num_shards, size=F.length("text"), group=F.md5("text")
    )
    return with_shard_positions(sharded_df, F.struct("doc_id", F.md5("text")))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.dictionaries(st.integers(0, 60), st.integers(1, 90)), st.integers(1, 9))
def test_bulk_assignment_matches_sequential_assignment(histogram, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in sorted(histogram.items(), reverse=True):
        assert assign_to_least_loaded(heap, size, count).total() == count
    loads = Counter({shard: load for load, shard in heap})
    assert loads == reference_shard_loads(Counter(histogram).elements(), num_shards)


def test_sample_shard_loads_match_sequential_algorithm(spark, sample_dir):
    texts = dict(query(sample_dir, "SELECT doc_id, text FROM documents").fetchall())
    rows = document_shards(spark, sample_dir).collect()
    group_sizes, loads = Counter(), Counter()
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        group_sizes[text_bytes] += row["size"]
        loads[row.shard] += row["size"]
    assert len(rows) == len(texts)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(group_sizes)
    assert loads == reference_shard_loads(group_sizes.values(), 8)
    assert_contiguous_slots(rows)


def test_handles_edge_cases_ties_and_hot_key_regardless_of_input_order(
    spark, many_partitions
):
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, "hot") for n in range(100)),
        *((n, f"{n:03}") for n in range(200)),
    ]
    result = assign_shards_and_slots(documents(spark, rows))
    assignments = result.select("doc_id", "text", "shard", "slot").collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )
    assert_contiguous_slots(assignments)
    assert_preserves_other_columns(result, "shard", "slot")

    reordered_result = assign_shards_and_slots(
        documents(spark, random.Random(0).sample(rows, len(rows)))
    )
    assert set(
        reordered_result.select("doc_id", "text", "shard", "slot").collect()
    ) == set(assignments)


def test_empty_table(spark):
    assert assign_shards_and_slots(documents(spark, [])).count() == 0


def test_shard_files_are_written_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards_and_slots(documents(spark, [(n, "x" * n) for n in range(60)])),
        f"{tmp_path}/out",
    )
    files_by_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    slots_by_shard = [
        [s for path in paths for s in pq.read_table(path)["slot"].to_pylist()]
        for paths in files_by_shard
    ]
    assert len(slots_by_shard) == 3 and sum(map(len, slots_by_shard)) == 60
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
