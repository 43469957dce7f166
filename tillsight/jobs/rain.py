"""Small random forest models that predict rain from four weather measurements."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import with_metric
from tillsight.functions.sampling import HOLDOUT_FRACTION, SPLIT_SEED, is_held_out
from tillsight.functions.vectors import is_finite, vector_entries
from tillsight.jobs.weather import MEASURES
from tillsight.operators.metrics import classification_error_metrics, mean_squared_error
from tillsight.operators.supervised import Learner, forest_classifier, forest_regressor
from tillsight.operators.trees import describe_trees, extract_tree_nodes
from tillsight.plans.lineage import materialize
from tillsight.sources.files import write_small_file
from tillsight.sources.outputs import JobRun
from tillsight.sources.sparse_lines import read_sparse_lines, write_sparse_lines
from tillsight.sources.tables import read_table

__all__ = [
    "rain_forest_classifier",
    "rain_forest_nodes",
    "rain_forest_regressor",
    "train_test_split",
    "weather_sparse_lines",
]

NUM_TREES = 3


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = HOLDOUT_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split readings deterministically into ``train`` and ``test`` by seed and reading ID."""
    is_test = is_held_out("reading_id", share=test_share, seed=seed)
    subset = F.when(is_test, "test").otherwise("train").alias("subset")
    return read_table(spark, data_dir, "weather_readings").select("reading_id", subset)


def weather_sparse_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export labelled readings in LIBSVM format (``label index:value``) and read them back."""
    with JobRun(spark, "weather_sparse_lines", output) as run:
        write_sparse_lines(
            _read_labelled_readings(spark, data_dir), run.path("sparse_lines")
        )
    readings = read_sparse_lines(spark, run.path("sparse_lines"), len(MEASURES))
    return readings.withColumn("values", vector_to_array("features")).select(
        F.col("label").cast("int"),
        F.size(vector_entries("features")).alias("stored_count"),
        *(F.col("values")[index].alias(name) for index, name in enumerate(MEASURES)),
    )


def rain_forest_classifier(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    sparse_file: str | None = None,
    trees: int = NUM_TREES,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest classifier to predict rain and evaluate its holdout error rate.

    ``sparse_file`` is an optional LIBSVM file to read instead of ``weather_readings``.
    """
    with JobRun(spark, "rain_forest_classifier", output) as run:
        scored = _evaluate_holdout(
            run, data_dir, sparse_file, forest_classifier(trees, depth)
        )
        metric_exprs = classification_error_metrics(F.col("label"), F.col("prediction"))
        metrics = scored.filter("held_out").agg(*metric_exprs).first()
        run.report(measured_on="held_out", **metrics.asDict())
    return with_metric(scored.drop("score"), "error_rate", metrics.error_rate)


def rain_forest_regressor(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    sparse_file: str | None = None,
    trees: int = NUM_TREES,
    depth: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest regressor on the rain label and evaluate its holdout MSE.

    ``sparse_file`` is an optional LIBSVM file to read instead of ``weather_readings``.
    """
    with JobRun(spark, "rain_forest_regressor", output) as run:
        scored = _evaluate_holdout(
            run, data_dir, sparse_file, forest_regressor(trees, depth, "auto")
        )
        mse = (
            scored.filter("held_out")
            .agg(mean_squared_error("label", "score"))
            .first()[0]
        )
        run.report(measured_on="held_out", mse=mse)
    predictions = scored.drop("prediction").withColumnRenamed("score", "prediction")
    return with_metric(predictions, "test_mse", mse)


def rain_forest_nodes(
    spark: SparkSession, data_dir: str, *, trees: int = NUM_TREES, depth: int = 5
) -> DataFrame:
    """Train the rain classifier on all labelled readings and return its split and leaf nodes."""
    scorer = forest_classifier(trees, depth).fit(
        _read_labelled_readings(spark, data_dir), "reading_id"
    )
    nodes = extract_tree_nodes(spark, scorer, MEASURES).drop("left_categories")
    return nodes.withColumn("prediction", F.col("prediction").cast("int"))


def _read_labelled_readings(spark: SparkSession, data_dir: str | None) -> DataFrame:
    readings = read_table(spark, data_dir, "weather_readings")
    return readings.filter(F.col("rained").isin(0, 1) & is_finite(*MEASURES)).select(
        "reading_id",
        F.col("rained").alias("label"),
        F.array(*MEASURES).alias("features"),
    )


def _evaluate_holdout(
    run: JobRun, data_dir: str | None, sparse_file: str | None, learner: Learner
) -> DataFrame:
    """Fit on the training split, write ``trees.txt`` and score all rows."""
    if sparse_file:
        libsvm_df = read_sparse_lines(run.spark, sparse_file, id_column="reading_id")
        features = vector_to_array("features").alias("features")
        readings = materialize(
            libsvm_df.select("reading_id", F.col("label").cast("int"), features)
        )
    else:
        readings = _read_labelled_readings(run.spark, data_dir)
    readings = readings.withColumn("held_out", is_held_out("reading_id"))
    scorer = learner.fit(readings.filter(~F.col("held_out")), "reading_id")
    write_small_file(run.spark, run.path("trees.txt"), describe_trees(scorer))
    return scorer.score(readings)
