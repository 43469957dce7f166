"""An LSM-style index of line hashes, stored as levelled sorted runs in a folder of Parquet tables.

Every batch adds one run at level 0. When a level has ``fan_in`` runs they are compacted into one
run at the next level, so n batches are stored in O(log n) runs. All runs are bucketed and sorted
by hash, so a sort-merge join shuffles only the incoming batch, never the existing index.

A run becomes visible only once its write commits, so an interrupted batch can safely be retried.
Nothing is overwritten or deleted: folders that ``LineHashIndex.runs`` does not list may be removed.
"""

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.plans.lineage import materialize
from tillsight.sources import files

LINE_INDEX_SCHEMA = (
    "line binary, documents long, keeper struct<doc_id: long, text_hash: long>"
)


class Run(NamedTuple):
    """A sorted run covering the batches from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    level: int
    buckets: int
    folder: str


class LineHashIndex:
    """Maps each ``line`` hash to its ``documents`` count and canonical document (``keeper``)."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3) -> None:
        if fan_in < 2:
            raise ValueError("A compaction must merge at least two runs")
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._fan_in = fan_in

    def runs(self) -> list[Run]:
        """Return the committed runs that no compaction has superseded, oldest first."""
        committed_runs = []
        for success_marker in files.glob(self._spark, f"{self._folder}/run-*/_SUCCESS"):
            folder = success_marker.removesuffix("/_SUCCESS")
            committed_runs.append(Run(*map(int, folder.split("-")[-5:-1]), folder))
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.start, -run.stop)):
            if not active_runs or run.start >= active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    def add(self, doc_lines_df: DataFrame) -> None:
        """Add a batch of distinct (document ``key``, ``line`` hash) pairs to the index.

        Lines that remain after the anti-join with every run are new, and the document with the
        highest key in the batch becomes their permanent ``keeper``. Existing lines only have their
        count incremented.
        """
        runs = self.runs()
        line_counts_df = materialize(
            doc_lines_df.groupBy("line").agg(
                F.count("*").alias("documents"), F.max("key").alias("keeper")
            )
        )
        new_lines_df = line_counts_df.select("line", "keeper")
        for run in runs:
            new_lines_df = new_lines_df.join(
                self._read(run).hint("merge"), "line", "left_anti"
            )
        entries_df = line_counts_df.drop("keeper").join(
            new_lines_df.hint("merge"), "line", "left"
        )

        batch_id = runs[-1].stop if runs else 0
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = runs[0].buckets if runs else shuffle_partitions
        self._write(entries_df, batch_id, batch_id + 1, 0, num_buckets)
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per distinct line hash across all batches."""
        runs = self.runs()
        return (
            self._merge(runs) if runs else from_rows(self._spark, [], LINE_INDEX_SCHEMA)
        )

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in:
            first, last = latest_runs[0], latest_runs[-1]
            if first.level != last.level:
                return
            self._write(
                self._merge(latest_runs),
                first.start,
                last.stop,
                last.level + 1,
                last.buckets,
            )

    def _merge(self, runs: list[Run]) -> DataFrame:
        # Avoid union + aggregate: Spark 4.1 skips the shuffle because the runs are bucketed, but
        # then scans them without bucketing, so rows with the same line hash are not co-located.
        def merge_pair(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
            renamed_df = newer_df.toDF("line", "more", "later_keeper").hint("merge")
            return older_df.join(renamed_df, "line", "full").select(
                "line",
                (F.zeroifnull("documents") + F.zeroifnull("more")).alias("documents"),
                F.coalesce("keeper", "later_keeper").alias("keeper"),
            )

        return reduce(merge_pair, map(self._read, runs))

    # Spark keeps bucketing metadata only in its catalog, so each run is temporarily registered as
    # an external table. Dropping an external table does not delete its files.

    def _write(
        self, entries_df: DataFrame, start: int, stop: int, level: int, num_buckets: int
    ) -> None:
        table_name = _generate_table_name()
        folder = f"{self._folder}/run-{start}-{stop}-{level}-{num_buckets}-{uuid.uuid4().hex}"
        writer = (
            entries_df.repartition(num_buckets, "line")
            .write.bucketBy(num_buckets, "line")
            .sortBy("line")
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.saveAsTable(table_name, format="parquet", path=folder)
        self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run: Run) -> DataFrame:
        table_name = _generate_table_name()
        self._spark.sql(
            f"CREATE TABLE {table_name} ({LINE_INDEX_SCHEMA}) USING parquet"
            f" CLUSTERED BY (line) SORTED BY (line) INTO {run.buckets} BUCKETS"
            " LOCATION {folder}",
            folder=run.folder,
        )
        entries_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return entries_df


def _generate_table_name() -> str:
    return f"tillsight_line_run_{uuid.uuid4().hex}"
