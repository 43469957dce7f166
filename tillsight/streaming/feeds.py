"""Read tables as file streams and run streaming queries over all available data."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.plans.parallelism import get_partition_count
from tillsight.session import override_session_settings
from tillsight.sources import files
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import SCHEMAS, read_table, table_path, write_parquet

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    run: JobRun, data_dir: str, table_name: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream a table with its declared schema, aiming for at least ``min_batches`` micro-batches.

    A directory is streamed in place, and later runs pick up newly added files. A single-file table
    cannot grow and would produce only one micro-batch, so it is repartitioned once, in no
    particular order, into several files staged in the job's output directory.
    """
    spark = run.spark
    table_df = read_table(run.spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    if not files.is_folder(spark, source_path):
        source_path = run.path("deliveries")
        if not files.is_write_complete(spark, source_path):
            file_count = min_batches * max(1, get_partition_count(table_df))
            write_parquet(table_df.repartition(file_count), source_path)
        table_df = spark.read.schema(SCHEMAS[table_name]).parquet(source_path)
    files_per_batch = min(
        MAX_FILES_PER_BATCH, max(1, len(table_df.inputFiles()) // min_batches)
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Spark's stateful deduplication shuffles every row, so each Arrow batch is deduplicated first.
    Otherwise, a heavily duplicated record would cause partition skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def process_available_data(
    run: JobRun,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available data, then stop the query.

    Offsets and state are checkpointed in the job's output directory, so a run with the same
    directory resumes where the previous one ended. After a failure, Spark replays the last
    micro-batch with the same batch ID, so ``write_batch`` must overwrite its earlier output for
    that batch. No watermark is set because late rows must not be dropped.
    """
    batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        batch_ids.append(batch_id)

    with override_session_settings(run.spark, settings or {}):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", run.path("checkpoint"))
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    run.report(batches=len(batch_ids))
