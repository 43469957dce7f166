"""Clustering jobs for weather readings and dense vectors."""

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.functions.vectors import is_finite, is_finite_vector
from tillsight.jobs.weather import MEASURES
from tillsight.operators.clustering import (
    CLUSTERS,
    ITERATIONS,
    assign_clusters,
    assign_to_centres,
    centres_by,
    fit_kmeans,
    save_kmeans,
    total_cost,
)
from tillsight.plans.lineage import materialize
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import read_table
from tillsight.sources.text import read_vectors, write_vectors

__all__ = ["embedding_cluster_centres", "nearest_given_centres", "weather_clusters"]

EMBEDDING_DIMENSIONS = 64

_ASSIGNED_READINGS_SCHEMA = (
    "reading_id bigint, cluster int, centre array<double>, squared_distance double"
)
_CLUSTER_SUMMARY_SCHEMA = (
    "cluster int, centre array<double>, point_count bigint, cost double"
)


def weather_clusters(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    vectors_file: str | None = None,
    clusters: int = CLUSTERS,
    iterations: int = ITERATIONS,
    output: str | None = None,
) -> DataFrame:
    """Fit k-means on complete weather readings and assign each to its nearest centroid.

    If ``vectors_file`` is set, points are read from it instead, one per line as space-separated
    numbers.
    """
    if vectors_file:
        points = materialize(read_vectors(spark, vectors_file, "reading_id"))
    else:
        readings = read_table(spark, data_dir, "weather_readings").filter(
            is_finite(*MEASURES)
        )
        points = readings.select("reading_id", F.array(*MEASURES).alias("vector"))

    with JobRun(spark, "weather_clusters", output) as run:
        if points.isEmpty():
            return from_rows(spark, [], _ASSIGNED_READINGS_SCHEMA)
        model = fit_kmeans(points, clusters, iterations)
        assignments = assign_clusters(model, points).drop("vector")
        centres = [centre.tolist() for centre in model.clusterCenters()]
        run.report(centres=centres, total_squared_distance=total_cost(assignments))
    return assignments


def embedding_cluster_centres(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    vectors_file: str | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
    clusters: int = CLUSTERS,
    iterations: int = ITERATIONS,
    output: str | None = None,
) -> DataFrame:
    """Fit k-means on a text file of vectors, save and reload the model, and summarize its clusters.

    If ``vectors_file`` is omitted, the ``embeddings`` table is exported in that format first.
    """
    with JobRun(spark, "embedding_cluster_centres", output) as run:
        if vectors_file is None:
            vectors_file = run.path("vectors")
            write_vectors(read_embeddings(spark, data_dir, dimensions), vectors_file)
        points = materialize(read_vectors(spark, vectors_file))
        if points.isEmpty():
            return from_rows(spark, [], _CLUSTER_SUMMARY_SCHEMA)

        fitted_model = fit_kmeans(points, clusters, iterations)
        save_kmeans(fitted_model, run.path("model"))
        loaded_model = KMeansModel.load(run.path("model"))
        centres = [centre.tolist() for centre in loaded_model.clusterCenters()]
        # Assignments depend only on the centroids, so comparing them verifies the round trip.
        if centres != [centre.tolist() for centre in fitted_model.clusterCenters()]:
            raise OSError(
                f"The model in {run.path('model')} differs from the one that was saved"
            )

    cluster_stats = (
        assign_clusters(loaded_model, points)
        .groupBy("cluster")
        .agg(F.count("*").alias("point_count"), F.sum("squared_distance").alias("cost"))
    )
    centres_df = from_rows(
        spark, enumerate(centres), "cluster int, centre array<double>"
    )
    return centres_df.join(cluster_stats, "cluster", "left").fillna(0)


def nearest_given_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    centres_file: str | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
    output: str | None = None,
) -> DataFrame:
    """Assign each embedding to the nearest fixed centroid and report the total squared distance.

    ``centres_file`` has one centroid per line. If omitted, each label's mean vector is used.
    """
    points = read_embeddings(spark, data_dir, dimensions)
    if centres_file:
        centres = read_vectors(spark, centres_file, "cluster").select(
            F.col("cluster").cast("int"), F.col("vector").alias("centre")
        )
    else:
        centres = centres_by(points, "label")
    with JobRun(spark, "nearest_given_centres", output) as run:
        assignments = run.write_table(
            "assignments", assign_to_centres(points, "vec_id", centres)
        )
        run.report(total_squared_distance=total_cost(assignments))
    return assignments


def read_embeddings(
    spark: SparkSession, data_dir: str | None, dimensions: int
) -> DataFrame:
    """Read ``vec_id``, ``label`` and ``vector`` for finite embeddings of the expected dimension."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(is_finite_vector("embedding", dimensions)).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")
    )
