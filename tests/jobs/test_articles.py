"""Tests for the file inputs and output datasets of the text jobs."""

import math

import numpy as np
import pandas as pd

from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    read_report,
    write_text_file,
)
from tillsight.jobs import articles, item_names
from tillsight.jobs.articles_sql import TERM_FREQUENCIES


def test_word_count_reads_all_files_in_directory(spark, tmp_path):
    write_text_file(tmp_path / "in/one", ["a  b  ", "  "])
    write_text_file(tmp_path / "in/two", ["A a", ""])
    counts = articles.word_count(
        spark, text_path=str(tmp_path / "in"), output=str(tmp_path / "out")
    )
    assert_rows(counts, [("a", 2), ("", 2), ("b", 1), ("A", 1)])
    assert read_report(tmp_path / "out") == {
        "job": "word_count",
        "status": "finished",
        "distinct_words": 4,
    }


def test_term_frequencies_treat_each_line_as_a_document(spark, odd_dir, tmp_path):
    path = write_text_file(tmp_path / "documents", ["红茶绿茶红茶", "", "拿铁"])
    counts = articles.article_term_frequencies(
        spark, odd_dir, documents_file=path, output=str(tmp_path / "out")
    )
    assert_rows(counts, [(0, "红茶", 2), (0, "绿茶", 1), (2, "拿铁", 1)])
    tokens = spark.read.parquet(str(tmp_path / "out/tokens"))
    assert_rows(tokens, [(0, ["红茶", "绿茶", "红茶"]), (1, []), (2, ["拿铁"])])


def test_sold_name_weights_count_duplicate_and_empty_lines(spark, odd_dir, tmp_path):
    path = write_text_file(tmp_path / "names", ["红茶", "红茶", ""])
    weights = item_names.sold_name_term_weights(spark, odd_dir, names_file=path)
    assert_rows(weights, [("红茶", 1, math.log(4 / 3))])


def test_hashed_tf_idf_computes_weights_and_writes_vectors(spark, sample_dir, tmp_path):
    result = articles.hashed_tf_idf(spark, sample_dir, output=str(tmp_path))
    assert_matches_sql(
        result.select("doc_id", "term", "tf"), sample_dir, TERM_FREQUENCIES
    )
    rows = result.toPandas()
    (doc_count,) = query(sample_dir, "SELECT count(body) FROM articles").fetchone()
    doc_freq = rows.groupby("bucket").doc_id.transform("nunique")
    assert (
        rows.bucket_tf == rows.groupby(["doc_id", "bucket"]).tf.transform("sum")
    ).all()
    np.testing.assert_allclose(
        rows.weight, rows.bucket_tf * np.log((doc_count + 1) / (doc_freq + 1))
    )

    terms = pd.read_parquet(tmp_path / "bucket_terms")
    assert terms.term.is_unique and terms.bucket.nunique() > 0.98 * rows.term.nunique()
    vectors = dict(spark.read.parquet(str(tmp_path / "vectors")).collect())
    assert len(vectors) == doc_count
    assert all(
        vectors[row.doc_id][row.bucket] == row.weight for row in rows.itertuples()
    )
