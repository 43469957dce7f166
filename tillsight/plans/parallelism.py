"""Choose task counts for steps that are compute-bound rather than I/O-bound."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SMALL_FIT_TASKS = 8


def compute_task_count(
    spark: SparkSession, size: int, *, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for ``size`` units of work.

    All cores are used once there are ``min_per_task`` units for each, and no task gets much more
    than ``max_per_task``.
    """
    preferred_count = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / min_per_task)
    )
    return max(1, preferred_count, math.ceil(size / max_per_task))


def compute_fixed_task_count(size: int, *, min_per_task: int, max_per_task: int) -> int:
    """Like :func:`compute_task_count`, but independent of cluster size.

    Spark ML estimators generate random numbers per partition, so a seed is reproducible only if
    the partitioning depends on the data alone.
    """
    preferred_count = min(_SMALL_FIT_TASKS, math.ceil(size / min_per_task))
    return max(1, preferred_count, math.ceil(size / max_per_task))


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count of a scan or materialized DataFrame without triggering a job."""
    return df.rdd.getNumPartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan that would leave cores idle; return larger scans unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = get_partition_count(df)
    if num_partitions > num_cores:
        return df
    # A Parquet row group is not splittable, so all but one split of a file may be empty.
    min_nonempty_partitions = min(
        num_partitions, len(df.inputFiles()) or num_partitions
    )
    return df.repartition(num_cores) if min_nonempty_partitions < num_cores else df


def map_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Sequence[T],
    max_workers: int | None = None,
) -> list[R]:
    """Run independent Spark actions concurrently to make use of idle cores.

    If given, ``max_workers`` limits how many run at a time.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
