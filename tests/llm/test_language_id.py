import tracemalloc
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    generate_text,
)
from tests.support import assert_rows, query
from tillsight.llm.language_id import fit_language_identifier, identify_languages
from tillsight.llm.logistic import fit_ftrl, fit_temperature, softmax
from tillsight.llm.queries import document_languages, with_predicted_language

ALPHABETS = {"aa": "abcdefghij", "bb": "fghijklmno", "el": "αβγδεζηθ"}


def generate_labelled_docs(counts):
    languages = [language for language, count in counts.items() for _ in range(count)]
    return [
        (n, generate_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages, start=100)
    ]


def test_sample_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    true_labels = dict(
        query(sample_dir, "SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.985
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_affect_predictions(spark):
    rows = generate_labelled_docs({"aa": 30, "bb": 30})
    mislabelled_rows = [
        (*r[:2], "zz") if zlib.crc32(b"%d" % r[0]) % 4 == 2 else r for r in rows[::-1]
    ]
    baseline_predictions, mislabelled_predictions = (
        with_predicted_language(documents(spark, input_rows))
        .select("doc_id", "lang_pred", "score")
        .collect()
        for input_rows in (rows, mislabelled_rows)
    )
    assert_rows(baseline_predictions, mislabelled_predictions)


def test_handles_edge_cases_and_rare_language_with_small_sample(spark):
    training_rows = [
        *generate_labelled_docs({"aa": 300, "bb": 40, "el": 2}),
        (1, None, "aa"),
        (2, "42", "xx"),
    ]
    model = fit_language_identifier(
        documents(spark, [*training_rows, *EDGE_CASE_TEXTS]), sample_size=60
    )
    assert model.languages == ["aa", "bb", "el"]
    rows = [*EDGE_CASE_TEXTS, (20, generate_text(20, 30, ALPHABETS["el"]).upper())]
    result = identify_languages(documents(spark, rows), model)
    predictions = result.collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert {row.doc_id: row.lang_pred for row in predictions}.items() >= {
        7: "aa",
        20: "el",
    }.items()
    assert_preserves_other_columns(result, "score")


def test_driver_memory_does_not_grow_with_sample_size(spark):
    def measure_peak_bytes(num_docs):
        rows = [
            (n, generate_text(n, 600, ALPHABETS["aa"]), "aa") for n in range(num_docs)
        ]
        docs = documents(spark, rows)
        tracemalloc.start()
        fit_language_identifier(docs)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert 1.2 * measure_peak_bytes(10) > measure_peak_bytes(1500)


def test_empty_tables(spark):
    model = fit_language_identifier(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    examples = [
        (np.array([y, rng.integers(3, 300)]), np.ones(2, np.float32), y) for y in labels
    ]
    sparse_weights, dense_weights = (
        fit_ftrl(examples, 300, 3, l1=l1, l2=0.1) for l1 in (1.0, 0.0)
    )
    assert sparse_weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert (
        np.count_nonzero(sparse_weights[3:])
        < 10
        < 500
        < np.count_nonzero(dense_weights[3:])
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    examples = [
        (np.arange(3), 4 * row, rng.choice(3, p=softmax(row))) for row in logits
    ]
    assert fit_temperature(np.eye(3), examples) == pytest.approx(4, rel=0.1)
