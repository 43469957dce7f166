"""Manage a job's output datasets and metrics report."""

import json
import logging
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.lineage import new_scratch_path
from tillsight.sources.files import exists, write_small_file
from tillsight.sources.tables import write_parquet

REPORT_FILE = "_report.json"
_OWNERSHIP_FOLDER = "_written_by"

logger = logging.getLogger(__name__)


class JobRun:
    """Context manager for a single run of a job.

    Each dataset has a fixed name in the output directory and overwrites its previous version, even
    a partially written one. Nothing else in the directory is overwritten: a path conflict fails
    the job instead. ``_report.json`` contains the reported metrics and a status, which is
    ``finished`` only while all datasets belong to one complete run. Without ``output``, a new
    directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(
        self, spark: SparkSession, job: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = output or new_scratch_path(spark, job)
        self._figures: dict[str, Any] = {}

    def __enter__(self) -> Self:
        self._write_report("running")
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._write_report("finished" if exc_value is None else "failed")

    def path(self, name: str) -> str:
        """Claim and return the path of dataset ``name``, which must be unused or owned by this job."""
        dataset_path = f"{self.folder}/{name}"
        owner_marker = f"{self.folder}/{_OWNERSHIP_FOLDER}/{self.job}.{name}"
        if not exists(self.spark, owner_marker):
            if exists(self.spark, dataset_path):
                raise FileExistsError(
                    f"{dataset_path} was not written by {self.job}, so it is kept"
                )
            write_small_file(self.spark, owner_marker, "")
        return dataset_path

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that it is computed only once."""
        write_parquet(df, self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, **metrics: Any) -> None:
        """Log metrics and record them for the report file."""
        self._figures.update(metrics)
        logger.info("%s: %s", self.job, _to_json(metrics))

    def _write_report(self, status: str) -> None:
        report = {"job": self.job, "status": status, **self._figures}
        write_small_file(
            self.spark, f"{self.folder}/{REPORT_FILE}", _to_json(report) + "\n"
        )


def _to_json(metrics: dict[str, Any]) -> str:
    return json.dumps(metrics, ensure_ascii=False, default=str)
