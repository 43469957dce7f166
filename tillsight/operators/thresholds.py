"""Best-seller thresholds from one-dimensional k-means, computed for all groups at once.

Each group's centroids are initialized evenly between its minimum and maximum. Each iteration
assigns values to the nearest centroid (the lower one on a tie) and updates every non-empty
cluster's centroid to its mean. The threshold is the largest centroid, with a lower bound of 0.

All arithmetic is exact. In floating point, the mean of equal values can exceed those values, so
a shop whose top items sell equally well would end up with no best seller.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.vectors import is_finite
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

NUM_CLUSTERS = 3
MAX_ITERATIONS = 20

# A group with more distinct values than this is clustered across tasks instead of within one.
MAX_VALUES_PER_TASK = 250_000

# Centroids are serialized as exact fraction strings. ``borders`` holds the largest double assigned
# to each cluster except the last, and ``cutoff`` is the smallest double at or above the threshold.
_STATE_SCHEMA = (
    "centres array<string>, borders array<double>, threshold double, cutoff double"
)


def compute_hot_thresholds(
    df: DataFrame,
    group_col: str,
    value_col: str,
    clusters: int = NUM_CLUSTERS,
    iterations: int = MAX_ITERATIONS,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``value_count``, ``threshold`` and the ``cutoff`` to compare values with.

    Rows with a null group or a null or non-finite value are excluded.
    """
    counts_df = materialize(
        df.where(F.col(group_col).isNotNull() & is_finite(value_col))
        .groupBy(group_col, F.col(value_col).cast("double").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    group_stats_df = counts_df.groupBy(group_col).agg(
        F.count("*").alias("distinct_values"),
        F.sum("weight").alias("value_count"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )
    large_groups_df = group_stats_df.where(
        F.col("distinct_values") > max_values_per_task
    )
    if large_groups_df.isEmpty():
        fitted_df = _run_kmeans_per_group(counts_df, group_col, clusters, iterations)
    else:
        large_groups_df = materialize(large_groups_df)
        small_counts_df = lookup_join(
            counts_df, large_groups_df.select(group_col), [group_col], "left_anti"
        )
        large_counts_df = materialize(
            lookup_join(
                counts_df, large_groups_df.select(group_col), [group_col], "left_semi"
            )
        )
        fitted_df = _run_kmeans_per_group(
            small_counts_df, group_col, clusters, iterations
        ).unionByName(
            _run_kmeans_distributed(
                large_counts_df, large_groups_df, group_col, clusters, iterations
            )
        )
    return fitted_df.select(group_col, "value_count", "state.threshold", "state.cutoff")


def filter_hot_rows(
    df: DataFrame,
    value_col: str,
    group_col: str | None = None,
    clusters: int = NUM_CLUSTERS,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return rows at or above their group's threshold, with a ``threshold`` column added.

    Without ``group_col``, all rows are clustered together. ``df`` is read twice.
    """
    df = df.where(is_finite(value_col))
    if group_col:
        with_cutoff_df = lookup_join(
            df,
            compute_hot_thresholds(df, group_col, value_col, clusters, iterations),
            [group_col],
        )
    else:
        single_group_df = df.withColumn("pool", F.lit(0))
        threshold_df = materialize(
            compute_hot_thresholds(
                single_group_df, "pool", value_col, clusters, iterations
            )
        )
        threshold_cols = {
            name: threshold_df.select(name).scalar() for name in ("threshold", "cutoff")
        }
        with_cutoff_df = df.withColumns(threshold_cols)
    return with_cutoff_df.where(F.col(value_col) >= F.col("cutoff")).select(
        *df.columns, "threshold"
    )


def _run_kmeans_per_group(
    counts_df: DataFrame, group_col: str, clusters: int, iterations: int
) -> DataFrame:
    """Run all k-means iterations in a single pass, for groups known to have low cardinality."""

    @F.pandas_udf(_STATE_SCHEMA)
    def fit_kmeans(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return _build_cluster_states(
            _fit_kmeans_1d(
                group_values.tolist(), group_weights.tolist(), clusters, iterations
            )
            for group_values, group_weights in zip(values, weights, strict=True)
        )

    grouped_df = counts_df.groupBy(group_col).agg(
        F.sum("weight").alias("value_count"),
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("counts"),
    )
    return grouped_df.select(
        group_col,
        "value_count",
        fit_kmeans("counts.value", "counts.weight").alias("state"),
    )


def _run_kmeans_distributed(
    counts_df: DataFrame,
    group_stats_df: DataFrame,
    group_col: str,
    clusters: int,
    iterations: int,
) -> DataFrame:
    """Run each k-means iteration as a join and an aggregation, stopping early on convergence."""

    @F.pandas_udf(_STATE_SCHEMA)
    def init_state(min_values: pd.Series, max_values: pd.Series) -> pd.DataFrame:
        return _build_cluster_states(
            _init_centroids(*bounds, clusters)
            for bounds in zip(min_values, max_values, strict=True)
        )

    @F.pandas_udf(_STATE_SCHEMA)
    def update_state(centres: pd.Series, partial_sums: pd.Series) -> pd.DataFrame:
        return _build_cluster_states(
            map(_update_centroids_from_partial_sums, centres, partial_sums)
        )

    initial_state = init_state("smallest", "largest").alias("state")
    state_df = materialize(
        group_stats_df.select(group_col, "value_count", initial_state)
    )
    for _ in range(iterations):
        sums_df = _compute_partial_sums(
            lookup_join(
                counts_df, state_df.select(group_col, "state.borders"), [group_col]
            ),
            group_col,
        )
        updated_cols = {
            "previous": F.col("state.centres"),
            "state": update_state("state.centres", "sums"),
        }
        state_df = materialize(
            state_df.join(sums_df, group_col).withColumns(updated_cols).drop("sums")
        )
        if state_df.where(F.col("previous") != F.col("state.centres")).isEmpty():
            break
    return state_df.drop("previous")


def _compute_partial_sums(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's exact partial ``sums`` by cluster and binary exponent.

    A double is an integer mantissa times a power of two, and integers sum without rounding error.
    There are only about two thousand exponents, which bounds the size of the collected list.
    """
    magnitude = F.coalesce(F.floor(F.log2(F.abs("value"))), F.lit(0))
    exponent = F.greatest(magnitude - 54, F.lit(-1074))
    mantissa = (
        (F.col("value") / F.pow(F.lit(2.0), exponent))
        .cast("bigint")
        .cast("decimal(18)")
    )
    cluster = F.size(F.filter("borders", lambda boundary: F.col("value") > boundary))
    partial_sums_df = counts_df.groupBy(
        group_col, cluster.alias("cluster"), exponent.alias("exponent")
    ).agg(
        F.sum(mantissa * F.col("weight")).cast("string").alias("mantissa"),
        F.sum("weight").alias("weight"),
    )
    partial_sum = F.struct("cluster", "exponent", "mantissa", "weight")
    return partial_sums_df.groupBy(group_col).agg(
        F.collect_list(partial_sum).alias("sums")
    )


def _fit_kmeans_1d(
    values: list[float], weights: list[int], clusters: int, iterations: int
) -> list[Fraction]:
    """Return the final centroids for ``values``, which must be sorted in ascending order.

    Prefix sums reduce each iteration to a few binary searches.
    """
    ratios = [value.as_integer_ratio() for value in values]
    scale = max(denominator for _, denominator in ratios)
    scaled_values = (
        numerator * (scale // denominator) for numerator, denominator in ratios
    )
    prefix_sums = [
        0,
        *accumulate(
            value * weight for value, weight in zip(scaled_values, weights, strict=True)
        ),
    ]
    prefix_weights = [0, *accumulate(weights)]

    centroids = _init_centroids(values[0], values[-1], clusters)
    for _ in range(iterations):
        offsets = [
            0,
            *(
                bisect_right(values, boundary)
                for boundary in _compute_cluster_boundaries(centroids)
            ),
            len(values),
        ]
        new_centroids = _update_centroids(
            centroids,
            [
                Fraction(prefix_sums[stop] - prefix_sums[start], scale)
                for start, stop in pairwise(offsets)
            ],
            [
                prefix_weights[stop] - prefix_weights[start]
                for start, stop in pairwise(offsets)
            ],
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _update_centroids_from_partial_sums(
    centres: Sequence[str], partial_sums: Iterable[dict]
) -> list[Fraction]:
    sums = [Fraction(0)] * len(centres)
    sizes = [0] * len(centres)
    for partial_sum in partial_sums:
        sums[partial_sum["cluster"]] += (
            int(partial_sum["mantissa"]) * Fraction(2) ** partial_sum["exponent"]
        )
        sizes[partial_sum["cluster"]] += partial_sum["weight"]
    return _update_centroids([Fraction(centroid) for centroid in centres], sums, sizes)


def _init_centroids(
    min_value: float, max_value: float, clusters: int
) -> list[Fraction]:
    spacing = (Fraction(max_value) - Fraction(min_value)) / max(1, clusters - 1)
    return [Fraction(min_value) + spacing * index for index in range(clusters)]


def _update_centroids(
    centres: list[Fraction], sums: list[Fraction], sizes: list[int]
) -> list[Fraction]:
    return [
        total / size if size else centroid
        for centroid, total, size in zip(centres, sums, sizes, strict=True)
    ]


def _compute_cluster_boundaries(centres: list[Fraction]) -> list[float]:
    return [_round_down((lower + upper) / 2) for lower, upper in pairwise(centres)]


def _round_down(value: Fraction) -> float:
    nearest = float(value)
    return nearest if nearest <= value else math.nextafter(nearest, -math.inf)


def _build_cluster_states(
    centroids_per_group: Iterable[list[Fraction]],
) -> pd.DataFrame:
    rows = []
    for centroids in centroids_per_group:
        threshold = max(centroids[-1], Fraction(0))
        rows.append(
            (
                [*map(str, centroids)],
                _compute_cluster_boundaries(centroids),
                float(threshold),
                -_round_down(-threshold),
            )
        )
    return pd.DataFrame(rows, columns=["centres", "borders", "threshold", "cutoff"])
