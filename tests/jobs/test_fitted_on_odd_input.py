"""Check that model training jobs handle edge-case and empty input."""

import pytest

from tillsight.jobs import loan_models, rain


@pytest.mark.parametrize(
    "job", [rain.rain_forest_nodes, loan_models.loan_model_comparison]
)
def test_empty_training_set_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
