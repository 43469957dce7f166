"""Pearson and Spearman correlation, overall or per group."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.functions.vectors import double_array, is_finite
from tillsight.operators.ranking import with_centred_rank
from tillsight.plans.lineage import materialize


def compute_correlations(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pair_count``, ``pearson`` and ``spearman`` over rows where both columns are finite.

    A coefficient is null if there are fewer than two rows or either column is constant. Rows with
    a null key are dropped. Without keys, the result always has exactly one row.
    """
    pairs = df.filter(is_finite(x, y)).select(*keys, x, y).dropna()
    pearson_df = pairs.groupBy(*keys).agg(
        F.count("*").alias("pair_count"), pearson(F.col(x), F.col(y)).alias("pearson")
    )
    spearman_df = spearman(pairs, x, y, keys)
    if keys:
        return pearson_df.join(spearman_df, list(keys))
    return pearson_df.withColumn("spearman", spearman_df.scalar())


def pearson(x: Column, y: Column) -> Column:
    """Return a Pearson aggregate for non-null pairs. Unlike ``corr``, a constant column gives null."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, _clamp_correlation(coefficient))


def spearman(pairs: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute Spearman correlation per group using average ranks. The input must have no nulls.

    Only distinct pairs are ranked, so ties reduce the work instead of causing data skew.
    """
    pair_counts = pairs.groupBy(*keys, x, y).agg(F.count("*").alias("weight"))
    x_ranked = materialize(
        with_centred_rank(pair_counts, keys, x, y, F.col("weight"), "x_rank")
    )
    ranked = with_centred_rank(x_ranked, keys, y, x, F.col("weight"), "y_rank")

    def moment(left_col: str, right_col: str) -> Column:
        return F.sum(F.col(left_col) * F.col(right_col) * F.col("weight"))

    denominator = F.sqrt(moment("x_rank", "x_rank") * moment("y_rank", "y_rank"))
    coefficient = _clamp_correlation(
        F.try_divide(moment("x_rank", "y_rank"), denominator)
    )
    return ranked.groupBy(*keys).agg(coefficient.alias("spearman"))


def approx_spearman_matrix(
    df: DataFrame, columns: Sequence[str], bins: int = 256
) -> DataFrame:
    """Estimate the Spearman correlation of every pair of columns to within about ``2 / bins``.

    Each pair uses the rows where both of its columns are finite. One pass computes quantiles and a
    second counts the rows in a grid of quantile bins, so the shuffle does not grow with the data.
    Returns ``x_name``, ``y_name``, the exact ``pair_count`` and ``spearman_estimate``.
    """
    pairs = list(combinations(sorted(columns), 2))
    finite_cols = {
        # Adding zero normalizes -0.0 to 0.0; Bucketizer's binary search treats them as distinct.
        f"{column}_{pair_id}": F.when(is_finite(*pair), F.col(column) + 0.0)
        for pair_id, pair in enumerate(pairs)
        for column in pair
    }
    binned, counts = _bin_by_quantile(
        df.withColumns(finite_cols).select(*finite_cols), bins
    )
    bin_structs = [
        F.struct(
            F.lit(pair_id).alias("pair"),
            F.col(f"{x}_{pair_id}").alias("x_bin"),
            F.col(f"{y}_{pair_id}").alias("y_bin"),
        )
        for pair_id, (x, y) in enumerate(pairs)
    ]
    binned_pairs = binned.select(F.inline(F.array(bin_structs))).dropna()
    estimates = spearman(binned_pairs, "x_bin", "y_bin", ["pair"])
    pair_metadata = from_rows(
        df.sparkSession,
        [
            (pair_id, x, y, counts[f"{x}_{pair_id}"])
            for pair_id, (x, y) in enumerate(pairs)
        ],
        "pair int, x_name string, y_name string, pair_count bigint",
    )
    return pair_metadata.join(estimates, "pair", "left").select(
        "x_name", "y_name", "pair_count", F.col("spearman").alias("spearman_estimate")
    )


def _bin_by_quantile(df: DataFrame, bins: int) -> tuple[DataFrame, dict[str, int]]:
    """Replace each column with its quantile bin index, and count its non-null values.

    Each quantile value gets its own bin, so a frequent value never shares a bin with other values.
    """
    probabilities = double_array(index / bins for index in range(1, bins))
    summary = df.agg(
        *(
            F.struct(
                F.count(name), F.percentile_approx(name, probabilities, 10 * bins)
            ).alias(name)
            for name in df.columns
        )
    ).first()
    splits = []
    for _, quantiles in summary:
        edges = {
            edge
            for q in quantiles or [0.0]
            for edge in (q, math.nextafter(q, math.inf))
        }
        splits.append(sorted({-math.inf, *edges, math.inf}))
    bin_columns = [f"{name}_bin" for name in df.columns]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=df.columns, outputCols=bin_columns
    )
    binned = bucketizer.transform(df).select(bin_columns).toDF(*df.columns)
    return binned, {name: summary[name][0] for name in df.columns}


def _clamp_correlation(coefficient: Column) -> Column:
    """Clamp to [-1, 1], since rounding error can push a perfect correlation just out of range."""
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)
