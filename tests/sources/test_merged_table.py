"""Tests for MergeOnReadTable upserts, batch replay, interrupted writes and snapshots."""

import shutil

from tests.support import assert_rows
from tillsight.frames import from_rows
from tillsight.sources.merged_table import (
    MergeOnReadTable,
    merge_latest_by,
    merge_sum_by,
)

SCHEMA = "key string, amount bigint"


def upsert(table: MergeOnReadTable, batch_id: int, *rows: tuple) -> None:
    table.upsert(from_rows(table.spark, rows, SCHEMA), batch_id)


def test_upsert_keeps_latest_record_per_key_including_null_key(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, merge_latest_by(["key"]))
    assert_rows(table.read(), [])
    upsert(table, 9, ("a", 9), (None, 9))
    upsert(table, 10, (None, 1))
    assert_rows(table.read(), [("a", 9), (None, 1)])
    assert_rows(table.read(up_to=9), [("a", 9), (None, 9)])


def test_uncommitted_batch_is_ignored_and_replay_is_idempotent(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, merge_sum_by(["key"]))
    upsert(table, 0, ("a", 1))
    upsert(table, 1, ("a", 10))
    (tmp_path / "changes/batch=1/_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1)])
    for _ in range(2):
        upsert(table, 1, ("a", 10))
    assert_rows(table.read(), [("a", 11)])


def test_snapshot_supersedes_earlier_batches(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, merge_sum_by(["key"]), snapshot_interval=2
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        upsert(table, batch_id, ("a", 10**batch_id))
    for batch_id in range(4):
        shutil.rmtree(tmp_path / f"changes/batch={batch_id}")
    assert_rows(table.read(), [("a", 11111)])
