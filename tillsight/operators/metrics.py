"""Evaluation metrics for model scores and predictions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.vectors import double_array
from tillsight.operators.ranking import with_running_total


def mean_squared_error(
    actual: str, predicted: str, where: Column | None = None
) -> Column:
    """Return an aggregate for the MSE (not RMSE) over rows that have a prediction."""
    error = F.col(actual) - F.col(predicted)
    return F.avg(error * error if where is None else F.when(where, error * error))


def classification_error_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return aggregates for ``row_count``, misclassification ``error_count`` and ``error_rate``."""
    error_count = F.count_if(label != prediction)
    return [
        F.count("*").alias("row_count"),
        error_count.alias("error_count"),
        F.try_divide(error_count, F.count(prediction)).alias("error_rate"),
    ]


def roc_auc_from_predictions(label: Column, prediction: Column) -> Column:
    """Return an aggregate for the ROC AUC of 0/1 predictions, i.e. the mean per-class recall."""
    is_correct = (label == prediction).cast("double")
    return (
        F.avg(F.when(label == 1, is_correct)) + F.avg(F.when(label == 0, is_correct))
    ) / 2


def roc_area(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ROC AUC per group, returning ``positives``, ``negatives``, ``roc_area``.

    The AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as half, and is null if either class is missing. No pairwise join is needed: each
    distinct score only requires the cumulative count of negatives below it.
    """
    counts_by_score = scored.groupBy(*keys, score).agg(*_class_counts(label))
    cumulative_df = with_running_total(
        counts_by_score, keys, [score], F.col("negatives")
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("weight_before") + F.col("negatives") / 2)
    )
    positives = F.coalesce(F.sum("positives"), F.lit(0))
    negatives = F.coalesce(F.sum("negatives"), F.lit(0))
    return cumulative_df.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
            "roc_area"
        ),
    )


def estimate_roc_auc(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ROC AUC within ``max_error`` in one pass, shuffling only two quantile sketches.

    Each class is approximated by the medians of ``m`` equal-frequency score bins. This changes its
    CDF, and therefore the AUC, by at most ``1 / 2m`` plus the sketch's rank error.
    """
    num_bins = math.ceil(1.25 / max_error)
    probabilities = double_array((index + 0.5) / num_bins for index in range(num_bins))

    def class_quantiles(label_value: int) -> Column:
        scores = F.when(F.col(label) == label_value, F.col(score))
        return F.percentile_approx(scores, probabilities, math.ceil(10 / max_error))

    def count_concordant_pairs(positive: Column) -> Column:
        num_below = F.size(
            F.filter("of_negatives", lambda negative: negative < positive)
        )
        num_tied = F.size(
            F.filter("of_negatives", lambda negative: negative == positive)
        )
        return num_below + num_tied / 2

    summary_df = scored.agg(
        *_class_counts(label),
        class_quantiles(1).alias("of_positives"),
        class_quantiles(0).alias("of_negatives"),
    )
    u_statistic = F.aggregate(
        "of_positives", F.lit(0.0), lambda acc, x: acc + count_concordant_pairs(x)
    )
    estimate = F.when(F.least("positives", "negatives") > 0, u_statistic / num_bins**2)
    return summary_df.select("positives", "negatives", estimate.alias("roc_estimate"))


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]
