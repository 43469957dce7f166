"""Tests for weather and vector jobs whose results are approximate or depend on a fitted model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from tests.support import assert_rows, query, read_report, write_text_file
from tillsight.jobs import clusters, rain, weather
from tillsight.jobs.clusters_sql import VALID_EMBEDDINGS
from tillsight.jobs.weather_sql import FORECAST_ROC_AREA

MEASURES = list(weather.MEASURES)


def load_readings(data_dir: str) -> pd.DataFrame:
    readings = query(data_dir, "FROM weather_readings").df().set_index("reading_id")
    return readings.replace([np.inf, -np.inf], np.nan)


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    return load_readings(sample_dir).dropna(subset=MEASURES).query("rained in (0, 1)")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    positives, negatives, auc = query(data_dir, FORECAST_ROC_AREA).fetchone()
    estimate = weather.approx_roc_area(spark, data_dir).first()
    assert tuple(estimate) == (positives, negatives, pytest.approx(auc, abs=0.002))

    estimates = weather.approx_rank_correlations(spark, data_dir).collect()
    assert len(estimates) == 6
    for x, y, pair_count, spearman in estimates:
        ranks = load_readings(data_dir)[[x, y]].dropna().rank()
        assert x < y and pair_count == len(ranks)
        assert spearman == pytest.approx(ranks[x].corr(ranks[y]), abs=0.01)


def test_estimates_are_null_for_empty_input(spark, empty_dir):
    assert_rows(weather.approx_roc_area(spark, empty_dir), [(0, 0, None)])
    estimates = weather.approx_rank_correlations(spark, empty_dir)
    assert_rows(estimates.select("pair_count", "spearman_estimate"), [(0, None)] * 6)


def test_correlation_from_file_averages_tied_ranks(spark, tmp_path):
    path = write_text_file(tmp_path / "pairs", ["1\t2", "2\t1", "2\t5", "4\t5", "7\t9"])
    result = weather.weather_correlation(spark, pairs_file=path).first()
    assert (result.pair_count, result.spearman) == (
        5,
        pytest.approx(0.763158, abs=1e-6),
    )


def test_attribute_rules_from_file_distinguish_equal_values_across_columns(
    spark, tmp_path
):
    path = write_text_file(tmp_path / "records", ["low\tlow", "low\t"])
    rules = weather.weather_attribute_rules(
        spark,
        records_file=path,
        attributes=["view", "haze"],
        output=str(tmp_path / "out"),
    )
    assert_rows(
        rules, [("view=low", "haze=low", 1, 0.5), ("haze=low", "view=low", 1, 1.0)]
    )
    assert (
        read_report(tmp_path / "out")["itemsets"],
        read_report(tmp_path / "out")["rules"],
    ) == (3, 2)


def test_split_ratio_holds_across_labels_and_id_ranges(spark, sample_dir):
    readings = load_readings(sample_dir).sort_index()
    subsets = (
        rain.train_test_split(spark, sample_dir)
        .toPandas()
        .set_index("reading_id")
        .subset
    )
    assert sorted(subsets.index) == list(readings.index) and set(subsets) == {
        "train",
        "test",
    }
    lower_half = readings.index[: len(readings) // 2]
    for ids in (
        readings.index,
        lower_half,
        *readings.groupby("rained").groups.values(),
    ):
        test_count = (subsets[ids] == "test").sum()
        assert abs(test_count - 0.3 * len(ids)) <= 4 * (0.21 * len(ids)) ** 0.5 + 1


def test_rain_classifier_beats_majority_class_baseline(
    spark, sample_dir, labelled, tmp_path
):
    result = rain.rain_forest_classifier(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    assert result.set_index("reading_id").label.to_dict() == labelled.rained.to_dict()
    held_out = result[result.held_out]
    error_rate = (held_out.label != held_out.prediction).mean()
    assert result.error_rate.to_numpy() == pytest.approx(error_rate)
    assert error_rate < held_out.label.value_counts(normalize=True).min()
    assert (tmp_path / "trees.txt").read_text().count("Tree ") == 3


def test_rain_regressor_beats_mean_baseline(spark, sample_dir):
    result = rain.rain_forest_regressor(spark, sample_dir).toPandas()
    held_out = result[result.held_out]
    mse = ((held_out.label - held_out.prediction) ** 2).mean()
    assert result.test_mse.to_numpy() == pytest.approx(mse)
    assert result.prediction.between(0, 1).all() and mse < held_out.label.var(ddof=0)


def test_rain_classifier_reads_libsvm_file(spark, tmp_path):
    path = write_text_file(tmp_path / "lines", ["0", "1 1:2.5 2:1"] * 30)
    result = (
        rain.rain_forest_classifier(spark, sparse_file=path)
        .orderBy("reading_id")
        .toPandas()
    )
    assert list(result.reading_id) == list(range(60))
    assert list(result.label) == list(result.prediction) == [0, 1] * 30


def test_forest_rebuilt_from_node_table_beats_baseline(spark, sample_dir, labelled):
    nodes = {
        (n.tree_no, n.node_id): n
        for n in rain.rain_forest_nodes(spark, sample_dir).collect()
    }
    roots = [node for node in nodes.values() if node.depth == 0]
    edges = [
        (nodes[node.tree_no, child_id], node)
        for node in nodes.values()
        if node.prediction is None
        for child_id in (node.left_id, node.right_id)
    ]
    assert len(roots) == 3 and len(edges) == len(nodes) - 3
    assert all(child.depth == parent.depth + 1 <= 5 for child, parent in edges)

    def predict(node, reading) -> int:
        if node.prediction is not None:
            return node.prediction
        goes_left = getattr(reading, node.feature) <= node.threshold
        return predict(
            nodes[node.tree_no, node.left_id if goes_left else node.right_id], reading
        )

    majority_votes = [
        sum(predict(root, reading) for root in roots) >= 2
        for reading in labelled.itertuples()
    ]
    assert (
        labelled.rained == majority_votes
    ).sum() > labelled.rained.value_counts().max()


def test_assigns_readings_to_nearest_centroid(spark, sample_dir, tmp_path):
    result = clusters.weather_clusters(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    valid_readings = load_readings(sample_dir)[MEASURES].dropna()
    assert sorted(result.reading_id) == sorted(valid_readings.index)
    points = valid_readings.loc[result.reading_id].to_numpy()
    centroids = np.array(read_report(tmp_path)["centres"])
    distances = squared_distances(points, centroids)
    assert (result.cluster == distances.argmin(axis=1)).all()
    assert (np.stack(result.centre) == centroids[result.cluster]).all()
    np.testing.assert_allclose(result.squared_distance, distances.min(axis=1))
    total_cost = read_report(tmp_path)["total_squared_distance"]
    assert total_cost == pytest.approx(result.squared_distance.sum())
    assert total_cost < np.square(points - points.mean(axis=0)).sum() / 2


def test_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    result = clusters.weather_clusters(
        spark, vectors_file=write_text_file(tmp_path / "v", ["1 2", "1 2", "5 6 "])
    )
    assert_rows(
        result.drop("cluster"),
        [(0, [1.0, 2.0], 0.0), (1, [1.0, 2.0], 0.0), (2, [5.0, 6.0], 0.0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_cluster_summary_matches_reloaded_model(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result = clusters.embedding_cluster_centres(spark, data_dir, output=str(tmp_path))
    centroids = np.array(KMeansModel.load(str(tmp_path / "model")).clusterCenters())
    points = np.stack(query(data_dir, VALID_EMBEDDINGS).df().vector)
    distances = squared_distances(points, centroids)
    costs = [
        distances[distances.argmin(axis=1) == cluster, cluster] for cluster in range(3)
    ]
    assert_rows(
        result,
        [
            (n, centroids[n].tolist(), len(costs[n]), float(costs[n].sum()))
            for n in range(3)
        ],
    )
    assert distances.min(axis=1).sum() <= np.square(points - points.mean(axis=0)).sum()
