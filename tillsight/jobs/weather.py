"""Jobs that compute statistics on weather readings and evaluate the stations' rain forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.vectors import is_finite
from tillsight.operators.correlation import approx_spearman_matrix, compute_correlations
from tillsight.operators.itemsets import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    generate_association_rules,
    mine_attribute_itemsets,
)
from tillsight.operators.metrics import (
    classification_error_metrics,
    estimate_roc_auc,
    mean_squared_error,
    roc_area,
)
from tillsight.sources.delimited import read_delimited
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import read_table

__all__ = [
    "approx_rank_correlations",
    "approx_roc_area",
    "forecast_errors",
    "forecast_roc_area",
    "station_correlations",
    "weather_attribute_rules",
    "weather_correlation",
]

MEASURES = ("temperature", "humidity", "pressure", "wind_speed")
ATTRIBUTES = ("season", "sky", "wind_dir", "visibility", "haze")


def weather_correlation(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    pairs_file: str | None = None,
    x: str = "temperature",
    y: str = "pressure",
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of two weather series.

    If given, ``pairs_file`` is read instead of the readings table. It must contain two
    tab-separated numbers per line.
    """
    if pairs_file:
        return compute_correlations(
            read_delimited(spark, pairs_file, "x double, y double"), "x", "y"
        )
    return compute_correlations(read_table(spark, data_dir, "weather_readings"), x, y)


def station_correlations(
    spark: SparkSession, data_dir: str, *, x: str = "humidity", y: str = "pressure"
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of two series for each station."""
    return compute_correlations(
        read_table(spark, data_dir, "weather_readings"), x, y, ["station_id"]
    )


def approx_rank_correlations(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the pairwise Spearman correlations of measures to within 0.01, without sorting."""
    return approx_spearman_matrix(
        read_table(spark, data_dir, "weather_readings"), measures
    )


def weather_attribute_rules(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    records_file: str | None = None,
    attributes: Sequence[str] = ATTRIBUTES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    output: str | None = None,
) -> DataFrame:
    """Mine association rules between weather attributes, encoded as ``column=value`` items.

    If given, ``records_file`` is read instead of the readings table. It must contain the
    attributes as tab-separated fields.
    """
    if records_file:
        schema = ", ".join(f"`{name}` string" for name in attributes)
        records = read_delimited(spark, records_file, schema)
    else:
        records = read_table(spark, data_dir, "weather_readings")

    with JobRun(spark, "weather_attribute_rules", output) as run:
        itemsets = run.write_table(
            "itemsets", mine_attribute_itemsets(records, attributes, min_support)
        )
        rules = run.write_table(
            "rules", generate_association_rules(itemsets, min_confidence)
        )
        run.report(itemsets=itemsets.count(), rules=rules.count())
    return rules.withColumn("antecedent", F.array_join("antecedent", ","))


def forecast_errors(
    spark: SparkSession, data_dir: str, *, border: float = 0.5
) -> DataFrame:
    """Compute the mean squared error and misclassification rate of the rain forecasts."""
    predicts_rain = (F.col("score") > border).cast("int")
    metrics = _read_forecasts(spark, data_dir).agg(
        mean_squared_error("label", "score").alias("mse"),
        *classification_error_metrics(F.col("label"), predicts_rain),
    )
    return metrics.select("row_count", "mse", "error_count", "error_rate")


def forecast_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the rain forecasts."""
    return roc_area(_read_forecasts(spark, data_dir))


def approx_roc_area(
    spark: SparkSession, data_dir: str, *, max_error: float = 0.002
) -> DataFrame:
    """Estimate the forecasts' ROC AUC in a single pass, for datasets too large to sort."""
    return estimate_roc_auc(_read_forecasts(spark, data_dir), max_error=max_error)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "weather_readings")
    valid_readings = readings.filter(
        F.col("rained").isin(0, 1) & is_finite("rain_chance")
    )
    return valid_readings.select(
        F.col("rained").alias("label"), F.col("rain_chance").alias("score")
    )
