"""Tests for correlations and ROC AUC against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, pairwise_roc_auc
from tillsight.frames import from_rows
from tillsight.operators.correlation import approx_spearman_matrix, compute_correlations
from tillsight.operators.metrics import estimate_roc_auc, roc_area

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORED_SCHEMA = "score double, label int"


@pytest.mark.usefixtures("either_route")
def test_grouped_correlations_match_pandas(spark):
    rng = np.random.default_rng(0)
    x = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 200, 900)).astype(float)
    pdf = pd.DataFrame({"key": rng.choice(3, 900, p=[0.8, 0.1, 0.1]), "x": x})
    pdf["y"] = 1e6 - x**2 + rng.normal(0, 9000, 900).round(-3)
    expected = [
        (
            key,
            len(group),
            float(group.x.corr(group.y)),
            float(group.x.rank().corr(group.y.rank())),
        )
        for key, group in pdf.groupby("key")
    ]
    df = from_rows(spark, pdf.itertuples(index=False), "key int, x double, y double")
    assert_rows(compute_correlations(df, "x", "y", ["key"]), expected)


def test_correlation_is_null_for_constant_column(spark):
    df = from_rows(spark, [(0.1, float(n)) for n in range(50)], "x double, y double")
    assert_rows(compute_correlations(df, "x", "y"), [(50, None, None)])


def test_approx_spearman_is_accurate_when_most_values_are_tied(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=20_000)
    pdf = pd.DataFrame(
        {
            "constant": 3.0,
            "heavy_tail": np.exp(5 * (base + rng.normal(size=20_000))),
            "mostly_zero": np.where(base > 2.9, base, rng.choice([0.0, -0.0], 20_000)),
            "seldom_measured": np.where(
                base > 2.7, base + rng.normal(0, 0.1, 20_000), np.nan
            ),
        }
    )
    df = from_rows(
        spark, pdf.itertuples(index=False), ", ".join(f"{name} double" for name in pdf)
    )
    for x, y, pair_count, estimate in approx_spearman_matrix(df, list(pdf)).collect():
        ranks = pdf[[x, y]].dropna().rank()
        assert pair_count == len(ranks)
        assert estimate == (
            None
            if x == "constant"
            else pytest.approx(ranks[x].corr(ranks[y]), abs=0.01)
        )


def test_roc_auc_gives_half_credit_to_tied_scores(spark):
    scored_df = from_rows(
        spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.1, 1)], SCORED_SCHEMA
    )
    assert_rows(roc_area(scored_df), [(3, 2, 2 / 3)])


@pytest.mark.parametrize("measure", [roc_area, estimate_roc_auc])
def test_roc_auc_is_null_for_single_class(spark, measure):
    assert_rows(
        measure(from_rows(spark, [(0.9, 1), (0.2, 1)], SCORED_SCHEMA)), [(2, 0, None)]
    )


def test_roc_auc_with_class_imbalance_and_skewed_scores(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(30_000) < 0.03).astype(int)
    scores = np.where(
        rng.random(30_000) < 0.35, 1e-9, np.exp(rng.normal(labels * 4 - 21, 5))
    )
    scored_df = from_rows(spark, zip(scores, labels, strict=True), SCORED_SCHEMA)
    expected_auc = pairwise_roc_auc(labels, scores)
    assert roc_area(scored_df).first().roc_area == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert estimate_roc_auc(scored_df).first().roc_estimate == pytest.approx(
        expected_auc, abs=0.002
    )
