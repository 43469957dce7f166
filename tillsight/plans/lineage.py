"""Materialize intermediate results so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``, which must point to shared storage on a
cluster. Only a local session may fall back to a temporary directory.
"""

import math
import tempfile
import uuid
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMPACT_TASK_BYTES = 2**23

_materialized: WeakSet[DataFrame] = WeakSet()
_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage, unless already materialized."""
    if rows not in _materialized:
        get_shared_folder(rows.sparkSession)
        rows = _reset_inflated_size_estimate(rows.checkpoint())
        _materialized.add(rows)
    return rows


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but coalesce small checkpoint partitions on read.

    A checkpoint keeps every partition from upstream shuffles and unions, however few rows remain,
    and each would cost a task in every downstream stage. Do not use when partitioning matters.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpoint_df = rows.checkpoint()
    checkpoint_rdd = checkpoint_df._jdf.queryExecution().analyzed().rdd()
    rows = _reset_inflated_size_estimate(checkpoint_df)
    parallelism = spark.sparkContext.defaultParallelism
    if checkpoint_rdd.getNumPartitions() > parallelism:
        path = spark._jvm.org.apache.hadoop.fs.Path(
            checkpoint_rdd.getCheckpointFile().get()
        )
        summary = path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).getContentSummary(path)
        rows = rows.coalesce(
            max(parallelism, math.ceil(summary.getLength() / _COMPACT_TASK_BYTES))
        )
    _materialized.add(rows)
    return rows


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for very many narrow rows with repeated values.

    A checkpoint serializes row by row, which costs more than most downstream steps. The files are
    left in the checkpoint directory. Do not use when partitioning matters.
    """
    if rows not in _materialized:
        spark = rows.sparkSession
        path = new_scratch_path(spark, "columns")
        rows.write.parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        _materialized.add(rows)
    return rows


def materialize_and_clean_up(
    rows: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Like :func:`materialize`, but immediately delete the intermediate files behind ``rows``.

    Spark keeps these files until garbage collection finds them unused, so an iterative job can
    fill the disk. All upstream shuffle files are deleted, except those of cached tables. So is the
    checkpoint of ``previous_df``, an earlier result of this function that must not be read again.
    """
    if previous_df is not None and previous_df not in _step_folders:
        raise ValueError("Only an earlier step can be replaced, and only once")
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpoint_df = rows.checkpoint()
    source_rdd = rows._jdf.queryExecution().toRdd()
    # Cleanup only follows dependencies that are already resolved; toDebugString resolves them all.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(True)
    if previous_df is not None:
        previous_path = spark._jvm.org.apache.hadoop.fs.Path(
            _step_folders.pop(previous_df)
        )
        previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            previous_path, True
        )
    result_df = _reset_inflated_size_estimate(checkpoint_df)
    _step_folders[result_df] = (
        checkpoint_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _materialized.add(result_df)
    return result_df


def _reset_inflated_size_estimate(stored: DataFrame) -> DataFrame:
    """Reset the plan's ``sizeInBytes`` estimate if it exceeds the signed 64-bit range.

    A checkpoint inherits its plan's estimate, and a join multiplies those of its inputs. After a
    few rounds of both, the number has millions of digits and planning takes longer than execution.
    """
    spark = stored.sparkSession
    query_execution = stored._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return stored
    create_jdf = spark._jsparkSession.internalCreateDataFrame
    return DataFrame(
        create_jdf(query_execution.toRdd(), stored._jdf.schema(), False), spark
    )
