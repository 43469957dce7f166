"""Tests for matrix factorization, categorical encoding and supervised models on small synthetic data."""

import numpy as np
import pytest

from tests.support import assert_rows
from tillsight.frames import from_rows
from tillsight.operators.categories import CategoryProfile
from tillsight.operators.supervised import (
    Scorer,
    forest_classifier,
    linear_svm,
    required_bins,
)
from tillsight.operators.trees import extract_tree_nodes

RATINGS_SCHEMA = "member_id bigint, item_id bigint, rating double"
LABELLED_SCHEMA = "id int, label int, features array<double>"


def generate_skewed_ratings() -> list[tuple[int, int, float]]:
    """Generate ratings with hot keys.

    Every member rates item 0, member 0 rates every item, and the pair (0, 0) is heavily duplicated.
    """
    rng = np.random.default_rng(9)
    pairs = [
        (member, item) for member in range(200) for item in (0, *rng.integers(1, 90, 2))
    ]
    pairs += [(0, item) for item in range(90)] + [(0, 0)] * 300
    return [(member, int(item), float(rng.integers(1, 100))) for member, item in pairs]


def reference_als_half_step(
    ratings, fixed_factors: dict, regularization: float
) -> dict:
    """Solve the normal equations of one ALS half-step for ``(id, other_id, rating)`` rows."""
    solved_factors = {}
    for key in {row[0] for row in ratings}:
        factor_matrix = np.array(
            [
                fixed_factors[other_id]
                for entity_id, other_id, _ in ratings
                if entity_id == key
            ]
        )
        values = [rating for entity_id, _, rating in ratings if entity_id == key]
        penalty = regularization * len(values) * np.eye(factor_matrix.shape[1])
        solved_factors[key] = np.linalg.solve(
            factor_matrix.T @ factor_matrix + penalty, factor_matrix.T @ values
        )
    return solved_factors


def test_category_codes_are_offset_only_when_training_codes_are_negative(spark):
    raw_features = [['"-1"', '"2"', "-1.0"], ['"0"', '"5"', "-1"], ['"3"', "-1", "7"]]
    df = from_rows(spark, zip(raw_features), "cells array<string>")
    profile = CategoryProfile.learn(df, 3)
    assert (profile.ranges, profile.arities) == ({0: (-1, 3), 1: (2, 5)}, {0: 5, 1: 6})
    assert (required_bins(profile.arities), required_bins({0: 40})) == (32, 40)
    expected = [([0.0, 2.0, -1.0],), ([1.0, 5.0, 0.0],), ([4.0, 0.0, 7.0],)]
    assert_rows(profile.encode(df).select("features"), expected)
    assert CategoryProfile.from_table(profile.as_table(spark), 3) == profile


def test_trees_split_categorical_features_by_set_membership(spark, tmp_path):
    df = from_rows(
        spark,
        [(n, int(n % 4 in (0, 2)), [n % 4 + 500.0]) for n in range(80)],
        LABELLED_SCHEMA,
    )
    scorer = forest_classifier(trees=1, depth=1).fit(df, "id", {0: 504})
    root = extract_tree_nodes(spark, scorer, ["code"]).filter("depth = 0").first()
    assert (root.feature, root.threshold) == ("code", None)
    assert root.left_categories in ([500.0, 502.0], [501.0, 503.0])

    scorer.save(str(tmp_path / "model"))
    scored_df = Scorer.load(str(tmp_path / "model")).score(df)
    assert_rows(
        scored_df,
        [(row.id, row.label, float(row.label), row.label) for row in df.collect()],
    )


def test_trees_reject_features_exceeding_cardinality_limit(spark):
    df = spark.range(10_001).selectExpr(
        "id", "1 AS label", "array(double(id)) AS features"
    )
    with pytest.raises(ValueError, match="Feature 0 has over"):
        forest_classifier().fit(df, "id", {0: 10_001})


def test_model_is_independent_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(8)
    points = [
        (n, int(rng.random() < x), [x, y])
        for n, (x, y) in enumerate(rng.random((300, 2)))
    ]
    df = from_rows(spark, points, LABELLED_SCHEMA)
    reversed_df = from_rows(spark, points[::-1], LABELLED_SCHEMA)
    scores = [
        forest_classifier(trees=3).fit(train_df, "id").score(df).collect()
        for train_df in (df, reversed_df.repartition(5))
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    "learner", [forest_classifier(trees=2), linear_svm(iterations=3)]
)
def test_model_trained_on_single_class_predicts_that_class(spark, learner):
    df = from_rows(spark, [(n, 0, [n + 1.0]) for n in range(10)], LABELLED_SCHEMA)
    assert {row.prediction for row in learner.fit(df, "id").score(df).collect()} == {0}
