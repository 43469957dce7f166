"""Tests for top-k, running totals and row numbering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tillsight.frames import from_rows
from tillsight.operators.ranking import (
    filter_first_n_groups,
    get_latest_records,
    top_k,
    with_duplicate_index,
    with_row_index,
    with_running_total,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.least("id", F.lit(1)))
    top_df = top_k(df, ["key"], [F.desc("id")], 2)
    assert_rows(top_df, [(0, 0, 1), (999, 1, 1), (998, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_get_latest_records_preserves_nulls_in_latest_version(spark):
    df = from_rows(
        spark, [(1, 1, "old"), (1, 2, None), (1, 2, None)], "k int, v int, x string"
    )
    assert_rows(get_latest_records(df, ["k"], "v"), [(1, 2, None)])


@pytest.mark.usefixtures("either_route")
def test_filter_first_n_groups_keeps_all_rows_of_selected_groups(spark):
    df = from_rows(spark, [(None, 0), (3, 1), (1, 2), (1, 2), (2, 3)], "k int, x int")
    assert_rows(filter_first_n_groups(df, "k", 2), [(1, 2), (1, 2), (2, 3)])


def test_running_total_continues_across_partitions_of_large_group(spark):
    rows = [
        ("large" if n % 3 else f"small {n % 7}", n * 37 % 1000, n % 5)
        for n in range(1000)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, weight in rows:
        totals[key] += weight
    for key, position, weight in sorted(rows):
        expected.append((key, position, weight, running_totals[key], totals[key]))
        running_totals[key] += weight
    df = from_rows(spark, rows, "key string, place int, weight int")
    assert_rows(with_running_total(df, ["key"], ["place"], F.col("weight")), expected)


def test_row_index_follows_code_point_order(spark):
    terms = ["𢕬", "\uffee", "", "b", "B", *map(str, range(100))]
    indexed_df = with_row_index(
        from_rows(spark, zip(terms), "term string"), ["term"], "index"
    )
    assert_rows(indexed_df, [(term, index) for index, term in enumerate(sorted(terms))])


def test_duplicate_index_continues_across_batches(spark):
    df = from_rows(spark, [(None,)] * 7 + [(1,)] * 3 + [(2,)], "x int")
    expected = [
        (x, n) for x, count in ((None, 7), (1, 3), (2, 1)) for n in range(count)
    ]
    assert_rows(with_duplicate_index(df, "copy", batch_size=3), expected)
