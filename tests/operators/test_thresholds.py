"""Tests for grouped one-dimensional k-means against an exact rational-arithmetic reference."""

import random
from fractions import Fraction

import pytest

from tests.support import assert_rows
from tillsight.frames import from_rows
from tillsight.operators.thresholds import filter_hot_rows, compute_hot_thresholds

_random = random.Random(5)

GROUPS = {
    "example": [1, 2, 3, 50, 52, 100, 120],
    "equal": [0.1] * 3,
    "tie on a border": [0, 1, 3, 4],
    "tie between thirds": [0, 0, 1, 3, 5, 6, 6, 9],
    "negative": [-3, -2, -1],
    "extreme": [-1.7e308, 5e-324, 1e-300, 0.1, 1.5e308, 1.6e308, 1.7e308],
    "long tail": [_random.paretovariate(2) for _ in range(400)],
    "slow to settle": [_random.expovariate(1) for _ in range(2000)],
}


def reference_threshold(values: list[float], iterations: int) -> float:
    values = [Fraction(value) for value in values]
    centroids = [min(values), (min(values) + max(values)) / 2, max(values)]
    for _ in range(iterations):
        clusters = [[], [], []]
        for value in values:
            distances = [abs(value - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(value)
        centroids = [
            sum(cluster) / len(cluster) if cluster else centroid
            for cluster, centroid in zip(clusters, centroids, strict=True)
        ]
    return float(max(*centroids, 0))


def as_table(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return from_rows(spark, rows, "shop string, qty double")


@pytest.mark.parametrize(
    ("max_values_per_task", "iterations"), [(10**6, 20), (10**6, 2), (1, 20)]
)
def test_thresholds_are_exact_within_and_across_tasks(
    spark, max_values_per_task, iterations
):
    df = as_table(spark, GROUPS)
    result_df = compute_hot_thresholds(
        df,
        "shop",
        "qty",
        iterations=iterations,
        max_values_per_task=max_values_per_task,
    )
    assert {
        row.shop: (row.value_count, row.threshold) for row in result_df.collect()
    } == {
        name: (len(values), reference_threshold(values, iterations))
        for name, values in GROUPS.items()
    }


@pytest.mark.usefixtures("either_route")
def test_best_sellers_are_unaffected_by_floating_point_rounding(spark):
    just_above_one = 1 + 2**-52
    groups = {
        "equal": [0.1] * 3,
        "nearly equal": [0, 1, 1, 1, just_above_one],
        "returns": [-1, -1],
    }
    expected = [("equal", 0.1, 0.1)] * 3 + [("nearly equal", just_above_one, 1.0)]
    assert (
        sorted(filter_hot_rows(as_table(spark, groups), "qty", "shop").collect())
        == expected
    )


def test_clusters_all_rows_together_without_group_key(spark):
    df = as_table(spark, {"a": [1, 2, 3, 100], "b": [50, 52, 120]})
    assert_rows(filter_hot_rows(df, "qty"), [("b", 120.0, 110.0)])
