"""Tests for word segmentation and TF-IDF term weights."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tillsight.frames import from_rows
from tillsight.operators import term_weights
from tillsight.operators.segmentation import (
    MAX_PATTERN_CHARACTERS,
    Segmenter,
    explode_tokens,
)

TOKENIZED_SCHEMA = "doc_id bigint, tokens array<string>"
DOCUMENTS = [(0, ["x", "y"]), (1, ["z", "x", "z"]), (2, ["x", "z"]), (3, [])]


def reference_tokenize(text: str, lexicon: set[str]) -> list[str]:
    tokens = []
    while text:
        matches = [term for term in lexicon if term and text.startswith(term)]
        prefix = (
            max(matches, key=len)
            if matches
            else re.match("(?s)[A-Za-z0-9]+|.", text)[0]
        )
        tokens.append(prefix.strip("".join(map(chr, range(33)))))
        text = text.removeprefix(prefix)
    return [token for token in tokens if token]


def make_segmenter(
    spark, terms, max_pattern_characters=MAX_PATTERN_CHARACTERS
) -> Segmenter:
    lexicon_df = from_rows(
        spark, [(term, "n") for term in terms], "term string, pos_tag string"
    )
    return Segmenter(lexicon_df, max_pattern_characters)


@pytest.mark.parametrize("max_pattern_characters", [MAX_PATTERN_CHARACTERS, 0])
def test_regex_and_join_strategies_match_brute_force(spark, max_pattern_characters):
    # Generate synthetic text from an alphabet that includes every regex metacharacter.
    alphabet = [*"aZ9茶绿𢕬🍜\u0301\u3000\u00a0\u0085 \t\n\x00", *"\\^$.|?*+()[]{}-&#~"]
    choices = random.Random(3).choices
    terms = {"".join(choices(alphabet, k=1 + n % 3)) for n in range(30)}
    terms |= {term + "".join(choices(alphabet, k=2)) for term in sorted(terms)} | {""}
    texts = ["".join(choices([*alphabet, *sorted(terms)], k=n)) for n in range(80)]
    texts += [None, "a", "a"]

    df = from_rows(spark, enumerate(texts), "doc_id int, body string")
    tokenized_df = make_segmenter(spark, terms, max_pattern_characters).with_tokens(
        df, "body"
    )
    assert_rows(
        tokenized_df,
        [(n, reference_tokenize(text or "", terms)) for n, text in enumerate(texts)],
    )


def test_large_lexicon_regex_tries_few_alternatives(spark):
    # Synthetic data: every other ideograph starts a term, so the rest fall between lexicon entries.
    ideographs = [chr(start + n) for start in (0x4E00, 0x20000) for n in range(4096)]
    choices = random.Random(5).choices
    terms = {first + "茶叶"[: n % 3] for n, first in enumerate(ideographs[::2])}
    terms |= {ideographs[0] + second for second in ideographs[:60:3]}
    fragments = [*ideographs, *sorted(terms), *"a1， 茶" * 500]
    texts = ["".join(choices(fragments, k=40)) for _ in range(20)]
    texts.append(ideographs[0].join(ideographs[:70]))

    segmenter = make_segmenter(spark, terms)
    df = from_rows(spark, enumerate(texts), "doc_id int, body string")
    expected = [(n, reference_tokenize(text, terms)) for n, text in enumerate(texts)]
    assert_rows(segmenter.with_tokens(df, "body"), expected)

    skipped_branch_counts = [0]
    for metachar in re.findall("[(|)]", segmenter._pattern):
        if metachar == "(":
            skipped_branch_counts.append(skipped_branch_counts[-1])
        elif metachar == ")":
            skipped_branch_counts.pop()
        else:
            skipped_branch_counts[-1] += 1
        assert skipped_branch_counts[-1] < 20


def test_very_long_text_is_fully_tokenized(spark):
    df = spark.range(1).select(
        F.concat(F.repeat(F.lit("绿茶a1，"), 300_000), F.lit("终")).alias("body")
    )
    tf_df = term_weights.compute_term_frequencies(
        make_segmenter(spark, ["绿茶"]).with_tokens(df, "body")
    )
    assert_rows(tf_df, [("绿茶", 300_000), ("a1", 300_000), ("，", 300_000), ("终", 1)])


@pytest.mark.parametrize(
    "step", [term_weights.compute_term_frequencies, explode_tokens]
)
def test_tokenization_runs_once_without_shuffle(spark, step):
    df = spark.range(3).select(F.col("id").cast("string").alias("body"))
    plan = get_physical_plan(step(make_segmenter(spark, ["1"]).with_tokens(df, "body")))
    assert plan.count("UDF(") == 1 and "Exchange" not in plan and "Python" not in plan


def test_tf_idf_matches_spark_ml(spark):
    tokenized_df = from_rows(spark, DOCUMENTS, TOKENIZED_SCHEMA)
    vectorizer_model = CountVectorizer(inputCol="tokens", outputCol="tf").fit(
        tokenized_df
    )
    vectorized_df = vectorizer_model.transform(tokenized_df)
    weighted_df = (
        IDF(inputCol="tf", outputCol="weights")
        .fit(vectorized_df)
        .transform(vectorized_df)
    )
    expected = [
        (row.doc_id, vectorizer_model.vocabulary[index], float(row.weights[index]))
        for row in weighted_df.collect()
        for index in row.tf.indices.tolist()
    ]
    tf_df = term_weights.compute_term_frequencies(tokenized_df)
    assert_rows(
        term_weights.with_tf_idf(
            tf_df, term_weights.document_count_subquery(tokenized_df)
        ).drop("tf"),
        expected,
    )


def test_weights_are_distinct_per_term_and_tf_and_exclude_zero_idf_terms(spark):
    names_df = from_rows(spark, zip(["x y", "x z z", "x z", None]), "name string")
    weights_df = term_weights.compute_distinct_term_weights(
        names_df, "name", make_segmenter(spark, [])
    )
    rare_idf = math.log(4 / 2)
    common_idf = math.log(4 / 3)
    assert_rows(
        weights_df, [("y", 1, rare_idf), ("z", 2, 2 * common_idf), ("z", 1, common_idf)]
    )


@pytest.mark.usefixtures("either_route")
def test_hash_collisions_share_bucket_weight(spark):
    choices = random.Random(4).choices
    documents = [(doc_id, choices("abcdefghij", k=doc_id % 6)) for doc_id in range(30)]
    tf_df = term_weights.compute_term_frequencies(
        from_rows(spark, documents, TOKENIZED_SCHEMA)
    )
    weights_df = term_weights.hashed_tf_idf(tf_df, F.lit(30), buckets=4)
    bucket_by_term = {row.term: row.bucket for row in weights_df.collect()}
    bucket_counts = {
        doc_id: Counter(map(bucket_by_term.get, tokens)) for doc_id, tokens in documents
    }
    doc_freq = Counter(
        bucket for buckets in bucket_counts.values() for bucket in buckets
    )

    def compute_weight(doc_id: int, bucket: int) -> float:
        return bucket_counts[doc_id][bucket] * math.log(31 / (doc_freq[bucket] + 1))

    expected = [
        (
            doc_id,
            term,
            tf,
            bucket_by_term[term],
            bucket_counts[doc_id][bucket_by_term[term]],
            compute_weight(doc_id, bucket_by_term[term]),
        )
        for doc_id, tokens in documents
        for term, tf in Counter(tokens).items()
    ]
    assert_rows(weights_df, expected)
    for doc_id, vector in term_weights.build_document_vectors(
        weights_df, "bucket", 4
    ).collect():
        assert vector.toArray() == pytest.approx(
            [compute_weight(doc_id, bucket) for bucket in range(4)]
        )
