"""Label leakage tests: flipping every held-out label must not change any score."""

import pytest

from tests.support import assert_rows, query, write_tables
from tillsight.jobs import loan_models, rain


def assert_only_held_out_labels_differ(
    before, after, key_col: str, score_col: str
) -> None:
    assert (
        any(row.held_out for row in before)
        and len({row[score_col] for row in before}) > 1
    )
    expected = [
        (row[key_col], row.label ^ row.held_out, row[score_col]) for row in before
    ]
    assert_rows(after.select(key_col, "label", score_col), expected)


@pytest.mark.parametrize(
    "job",
    [
        loan_models.loan_forest_classifier_holdout,
        loan_models.loan_short_boosting_holdout,
        loan_models.loan_svm_holdout,
    ],
)
def test_loan_scores_ignore_held_out_labels(spark, sample_dir, tmp_path, job):
    before = job(spark, sample_dir).collect()
    held_out_ids = {row.line_id for row in before if row.held_out}
    flipped_rows = [
        (
            line_id,
            source,
            f"{1 - int(line[0])}{line[1:]}" if line_id in held_out_ids else line,
        )
        for line_id, source, line in query(sample_dir, "FROM loan_lines").fetchall()
    ]
    after = job(spark, write_tables(tmp_path, loan_lines=flipped_rows))
    assert_only_held_out_labels_differ(before, after, "line_id", "score")


@pytest.mark.parametrize(
    "job", [rain.rain_forest_classifier, rain.rain_forest_regressor]
)
def test_rain_predictions_ignore_held_out_labels(spark, sample_dir, tmp_path, job):
    before = job(spark, sample_dir).collect()
    held_out_ids = {row.reading_id for row in before if row.held_out}
    flipped_rows = [
        (reading_id, *fields, 1 - rained if reading_id in held_out_ids else rained)
        for reading_id, *fields, rained in query(
            sample_dir, "FROM weather_readings"
        ).fetchall()
    ]
    after = job(spark, write_tables(tmp_path, weather_readings=flipped_rows))
    assert_only_held_out_labels_differ(before, after, "reading_id", "prediction")
