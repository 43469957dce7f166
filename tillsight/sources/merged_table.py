"""A merge-on-read Parquet table whose upsert cost depends only on the changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.operators.ranking import get_latest_records
from tillsight.sources import files
from tillsight.sources.tables import write_parquet

SNAPSHOT_INTERVAL = 20

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_latest_by(keys: Sequence[str], version_col: str = "batch") -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``version_col`` for each key.

    By default, this is the most recently written row.
    """
    return lambda df: get_latest_records(df, keys, version_col).drop("batch")


def merge_sum_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums all value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "batch")]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of change batches, combined on read with ``merge`` or append-only without it.

    Each batch is written to its own directory and becomes visible once the write completes.
    Rewriting a batch ID overwrites it, so a job interrupted at any point can safely retry its last
    batch. Every ``snapshot_interval`` batches, a merged snapshot is also written, which bounds read
    amplification. Directories older than the latest snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    snapshot_interval: int = SNAPSHOT_INTERVAL

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch of changes. The signature is compatible with ``foreachBatch``."""
        write_parquet(df, self._folder("changes", batch_id))
        if self.merge and (batch_id + 1) % self.snapshot_interval == 0:
            merged_df = self._combined(
                self._newest("snapshots", batch_id - 1), batch_id
            )
            write_parquet(merged_df, self._folder("snapshots", batch_id))

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return max(self._complete("changes") + self._complete("snapshots"), default=-1)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the table as of batch ``up_to``, which defaults to the latest batch."""
        up_to = self.last_batch() if up_to is None else up_to
        return self._combined(self._newest("snapshots", up_to), up_to)

    def _combined(self, snapshot_id: int, up_to: int) -> DataFrame:
        df = self._scan(
            "changes",
            [
                batch_id
                for batch_id in self._complete("changes")
                if snapshot_id < batch_id <= up_to
            ],
        )
        if snapshot_id >= 0:
            df = self._scan("snapshots", [snapshot_id]).unionByName(df)
        return self.merge(df) if self.merge else df.drop("batch")

    def _scan(self, subdir: str, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(
            *(self._folder(subdir, batch_id) for batch_id in batch_ids)
        )

    def _newest(self, subdir: str, up_to: int) -> int:
        return max(
            (batch_id for batch_id in self._complete(subdir) if batch_id <= up_to),
            default=-1,
        )

    def _complete(self, subdir: str) -> list[int]:
        success_markers = files.glob(
            self.spark, f"{self.path}/{subdir}/batch=*/_SUCCESS"
        )
        return [
            int(marker.split("/")[-2].removeprefix("batch="))
            for marker in success_markers
        ]

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/batch={batch_id}"
