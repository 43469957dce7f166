import math
from collections import Counter
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, get_physical_plan, query
from tillsight.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_document_quality,
    with_quality_scores,
)
from tillsight.llm.queries import quality_verdicts
from tillsight.llm.text_measures import compute_text_metrics

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_sample_counts_are_exact_and_predictions_agree_with_unseen_labels(
    spark, sample_dir
):
    result = quality_verdicts(spark, sample_dir)
    texts = query(sample_dir, "SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        result.select(BASE_COLUMNS), (reference_base_counts(*row) for row in texts)
    )
    assert result.filter("kept AND base_failed").count() == 0

    predictions = dict(
        result.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = query(sample_dir, "SELECT doc_id, quality FROM labels").fetchall()
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 10
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, "a a a a"),
        (21, "a b c a b c d"),
        (22, "<a>\n \n<a>\n \n<a> \n"),
    ]
    docs = documents(spark, rows)
    scores_df = score_document_quality(docs)
    assert_rows(
        scores_df.select(BASE_COLUMNS), (reference_base_counts(*row) for row in rows)
    )
    scored_docs = with_quality_scores(docs, scores_df)
    assert_rows(
        scored_docs.select("doc_id", "kept"),
        [(r[0], not reference_base_counts(*r)[-1]) for r in rows],
    )
    assert_preserves_other_columns(scored_docs, "kept")


def test_rejects_documents_with_multiple_bad_votes_but_not_one(spark):
    clean_texts = [generate_text(seed, 120) for seed in range(200)]
    unterminated_text = generate_text(200, 120).removesuffix(".")
    # Deliberately corrupted for this test.
    corrupted_texts = [
        generate_text(seed, 120).replace(" ", "*** ") for seed in range(300, 315)
    ]
    corrupted_texts += [
        generate_text(seed, 120).upper().replace(" ", "!! ") for seed in range(315, 330)
    ]
    scores_df = score_document_quality(
        documents(spark, enumerate([*clean_texts, unterminated_text, *corrupted_texts]))
    )
    rows = scores_df.orderBy("doc_id").collect()
    assert BAD in rows[200].votes
    assert [row.kept for row in rows] == [True] * 201 + [False] * 30


def test_expectation_maximisation_recovers_accuracies():
    accuracy_on_good = [0.98, 0.9, 0.95, 0.7, 0.85]
    accuracy_on_bad = [0.8, 0.9, 0.6, 0.75, 0.85]

    def likelihood(votes, label, accuracies):
        return math.prod(
            (
                0.2
                if vote == ABSTAIN
                else 0.8 * (accuracy if vote == label else 1 - accuracy)
            )
            for vote, accuracy in zip(votes, accuracies, strict=True)
        )

    pattern_counts = {
        votes: round(
            7e6 * likelihood(votes, GOOD, accuracy_on_good)
            + 3e6 * likelihood(votes, BAD, accuracy_on_bad)
        )
        for votes in product((GOOD, ABSTAIN, BAD), repeat=5)
    }
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_table(spark):
    assert score_document_quality(documents(spark, [])).count() == 0
