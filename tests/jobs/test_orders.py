"""Tests for the options, reports and output datasets of the order and member jobs."""

import pytest

from tests.support import assert_rows, query
from tillsight.jobs import members
from tillsight.sources.tables import read_table


def test_scan_without_qualifier_returns_entire_column_family(spark, odd_dir):
    cells = members.member_key_range_scan(
        spark, odd_dir, start_key="700001-7", stop_key="700001-8", qualifier=None
    )
    assert_rows(cells.select("qualifier", "member_id"), [("id", 404), ("tier", None)])


def test_rollup_overwrites_only_target_date_partition(
    spark, odd_dir, empty_dir, tmp_path
):
    for day in ("20150101", "20150108"):
        counts = members.member_purchase_rollup(
            spark, odd_dir, day=day, output=str(tmp_path)
        )
    members.member_purchase_rollup(
        spark, empty_dir, day="20150108", output=str(tmp_path)
    )
    snapshots_dir = str(tmp_path / "member_purchases")
    unchanged_df = members.read_snapshot(spark, None, "20150101", snapshots_dir)
    assert_rows(unchanged_df.drop("dt"), counts.drop("rating").collect())
    assert_rows(members.read_snapshot(spark, None, "20150108", snapshots_dir), [])
