"""Tests for size-aware joins, lineage truncation and parallelism."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tillsight.frames import from_rows
from tillsight.plans import lineage
from tillsight.plans.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, lookup_join
from tillsight.plans.lineage import materialize, new_scratch_path, get_shared_folder
from tillsight.plans.parallelism import (
    map_concurrently,
    get_partition_count,
    repartition_if_small,
    compute_task_count,
)
from tillsight.session import override_session_settings


@pytest.fixture
def limit_of_a_kilobyte(spark):
    with override_session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        yield


@pytest.mark.usefixtures("limit_of_a_kilobyte")
def test_broadcast_size_check_includes_strings_in_arrays(spark):
    assert fits_broadcast(
        from_rows(spark, [(["a", None],), (None,)], "items array<string>")
    )
    assert not fits_broadcast(
        from_rows(spark, [(["a" * 2000],)], "items array<string>")
    )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, 4).when(F.col("id") % 10 > 0, F.col("id"))
    df = spark.range(3000).withColumn("key", key)
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures(
    "nothing_fits_broadcast", "limit_of_a_kilobyte", "many_partitions"
)
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = spark.range(40_000, numPartitions=16).select(key)
    joined_df = lookup_join(
        df, spark.range(40_000).selectExpr("id AS key", "id"), ["key"], "left"
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == hot_key
    )
    assert rows_per_partition.total() == 20_000 and len(rows_per_partition) >= 6


def test_materialize_computes_once_and_uses_reliable_checkpoint(spark):
    df = materialize(spark.range(5).select(F.expr("uuid()")))
    assert df.collect() == df.collect() and "Range" not in get_physical_plan(df)
    assert materialize(df) is df
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn", None))
    session = mock_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]", None)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_task_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = [
        compute_task_count(spark, size, min_per_task=10, max_per_task=1000)
        for size in (0, 1000 * cores, 10**9)
    ]
    assert task_counts == [1, cores, 10**6]


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(100, numPartitions=cores + 1)
    assert repartition_if_small(many_partitions_df) is many_partitions_df
    assert (
        get_partition_count(repartition_if_small(spark.range(100, numPartitions=1)))
        == cores
    )


def test_map_concurrently_preserves_input_order(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 1, 2]) == [
        30,
        1,
        2,
    ]


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(12):
        df = materialize(df.join(df, "id"))
    assert df.count() == 10
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63


def test_materialize_coalesced_merges_only_small_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=5 * cores)
    coalesced_df = lineage.materialize_coalesced(df)
    assert coalesced_df.rdd.getNumPartitions() == cores
    assert sorted(row.id for row in coalesced_df.collect()) == list(range(1000))
    monkeypatch.setattr(lineage, "_COMPACT_TASK_BYTES", 1)
    assert lineage.materialize_coalesced(df).rdd.getNumPartitions() == 5 * cores
