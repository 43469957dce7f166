import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    split_words,
)
from tests.support import assert_rows, query
from tillsight.llm.hash_arrays import ShardedHashTable
from tillsight.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_kneser_ney,
    score_texts,
)
from tillsight.llm.queries import language_model_scores

START, END = "start token", "end token"
RESULT_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_scores(training, rows, order):
    counts = {
        order: Counter(
            ngram for text in training for ngram in extract_ngrams(text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    context_totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for length, ngrams in counts.items():
        count_of_counts = Counter(ngrams.values())
        discounts[length] = (
            0,
            *estimate_discounts([count_of_counts[k] for k in (1, 2, 3, 4)]),
        )
        for ngram, count in ngrams.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[length][min(count, 3)]
    unigram_counts = Counter(
        ngram[0] for text in training for ngram in extract_ngrams(text, 1)
    )
    add_one_total = unigram_counts.total() + len(unigram_counts) + 1

    def probability(ngram):
        if not ngram:
            return 1 / (len(unigram_counts) + 1)
        if ngram[:-1] not in context_totals:
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / context_totals[ngram[:-1]]

    for doc_id, text in rows:
        ngrams = extract_ngrams(text, order)
        train_counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / add_one_total) for count in train_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        yield doc_id, len(ngrams), sum(
            count > 0 for count in train_counts
        ), base_score, score


def test_estimate_discounts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([9, 0, 0, 0])
        == estimate_discounts([1, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_dir):
    rows = query(sample_dir, "SELECT doc_id, text FROM documents").fetchall()
    result = language_model_scores(spark, sample_dir)
    scored = result.toPandas().set_index("doc_id")
    training = [text for doc_id, text in rows if not scored.held_out[doc_id]]
    assert_rows(result.select(RESULT_COLUMNS), reference_scores(training, rows, 3))
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out = scored[scored.held_out]
    assert 0.1 < len(held_out) / len(scored) < 0.2
    assert held_out.score.sum() > held_out.base_score.sum()


@pytest.mark.parametrize("order", [1, 2, 5])
def test_sharded_model_matches_reference_on_edge_cases(spark, order):
    model = fit_kneser_ney(
        documents(spark, EDGE_CASE_TEXTS), order=order, tokens_per_shard=15_000
    )
    rows = [*EDGE_CASE_TEXTS, (20, "never seen one the")]
    result = score_texts(documents(spark, rows), model)
    assert model.tables[0].shards > 1
    assert_rows(
        result.select(RESULT_COLUMNS),
        reference_scores([t for _, t in EDGE_CASE_TEXTS], rows, order),
    )
    assert_preserves_other_columns(result, "score")


def test_text_probabilities_sum_to_one(spark):
    training = ["", "", "", "a", "a", "b", "a b"] * 30
    model = fit_kneser_ney(documents(spark, enumerate(training)))
    texts = frontier = [""]
    for _ in range(9):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier
    scores = (
        score_texts(documents(spark, enumerate(texts)), model)
        .select("score")
        .toPandas()
    )
    assert 0.999 < (10**scores.score).sum() <= 1


def test_handles_empty_input(spark):
    model = fit_kneser_ney(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    scored = score_texts(documents(spark, [(1, "a b")]), model)
    assert_rows(
        scored.select(*RESULT_COLUMNS, "perplexity"), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


@pytest.mark.parametrize("exact", [False, True])
def test_sharded_hash_table_round_trip(tmp_path, exact):
    rng = np.random.default_rng(0)
    keys, missing_keys = np.sort(rng.integers(0, 2**64, (2, 600_000), np.uint64))
    values = rng.integers(1, 2**40, (2, len(keys)), np.uint64)
    table = ShardedHashTable(str(tmp_path), shards=3, columns=2, exact=exact)
    for shard in range(3):
        table.write(shard, keys[keys % 3 == shard], list(values[:, keys % 3 == shard]))
    lookup = table.reader()
    query_indices = rng.integers(0, len(keys), 900_000)
    assert np.array_equal(lookup(keys[query_indices]), values[:, query_indices])
    assert not lookup(missing_keys).any()
