"""Tests for job output directories: run status, reported metrics and overwrite protection."""

import pytest

from tests.support import assert_rows, read_report, write_text_file
from tillsight.sources.outputs import JobRun


def test_status_is_finished_only_after_run_completes(spark, tmp_path):
    for row_count in (3, 1):
        with JobRun(spark, "count", str(tmp_path)) as run:
            assert read_report(tmp_path) == {"job": "count", "status": "running"}
            written_df = run.write_table("numbers", spark.range(row_count))
            run.report(rows=row_count)
    assert_rows(written_df, [(0,)])
    assert read_report(tmp_path) == {"job": "count", "status": "finished", "rows": 1}


def test_job_only_overwrites_its_own_output(spark, tmp_path):
    write_text_file(tmp_path / "notes/mine.txt", ["keep"])
    JobRun(spark, "other", str(tmp_path)).write_table("numbers", spark.range(2))
    for name in ("notes", "numbers"):
        with pytest.raises(FileExistsError), JobRun(
            spark, "count", str(tmp_path)
        ) as run:
            run.write_table(name, spark.range(1))
    assert (tmp_path / "notes/mine.txt").exists()
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
