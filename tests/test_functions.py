"""Tests for the shared column expressions."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.functions import formatting, parsing, sampling, vectors


def apply_column_function(spark, func, values, data_type="string"):
    df = from_rows(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(func(F.col("value"))).collect()]


def test_only_trailing_empty_fields_are_dropped(spark):
    result = apply_column_function(
        spark, lambda line: parsing.split_fields(line, " "), [" a  b  ", "", "  ", None]
    )
    assert result == [["", "a", "", "b"], [""], [], None]


def test_separator_is_not_treated_as_regex(spark):
    assert apply_column_function(
        spark, lambda line: parsing.split_fields(line, "|"), ["ab|c|"]
    ) == [["ab", "c"]]


def test_split_lines_ignores_trailing_newline(spark):
    texts = ["a\r\nb\rc\n", "\n", "a\n\n", "", "a\u2028b"]
    expected = [["a", "b", "c"], [""], ["a", ""], [], ["a\u2028b"]]
    assert apply_column_function(spark, parsing.split_lines, texts) == expected


def test_integers_are_parsed_strictly(spark):
    assert apply_column_function(spark, parsing.parse_integer, ["-007", "9" * 18]) == [
        -7,
        10**18 - 1,
    ]
    malformed = ["", " 1", "1\n", "+1", "1.0", "1e3", "１", "9" * 19, None]
    assert apply_column_function(spark, parsing.parse_integer, malformed) == [
        None
    ] * len(malformed)


def test_cast_error_includes_malformed_value(spark):
    with pytest.raises(SparkRuntimeException, match="Malformed int in num: '1x'"):
        apply_column_function(
            spark,
            lambda text: parsing.cast_or_fail(text, "int", "num"),
            ["1", None, "1x"],
        )


def test_escaped_cells_are_printable_and_round_trip(spark):
    texts = ["a\tb\r\n\x01", "\\t", "\\\t", "\\\\n", "\\N", "\\", ""]
    assert all(
        cell.isprintable()
        for cell in apply_column_function(spark, formatting.escape_cell, texts)
    )
    round_tripped = apply_column_function(
        spark,
        lambda text: formatting.unescape_cell(formatting.escape_cell(text)),
        texts,
    )
    assert round_tripped == texts


def test_is_finite_rejects_nan_and_infinity(spark):
    numbers = [0.0, -1.7e308, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, vectors.is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_sparse_vectors_preserve_full_precision(spark):
    values = [0.1 + 0.2, -5e-324, 1e300]
    sparse = vectors.sparse_vector(
        2**20, F.lit([0, 7, 2**20 - 1]), vectors.double_array(values)
    )
    dense = array_to_vector(vectors.double_array([0, 2]))
    row = (
        spark.range(1)
        .select(sparse, *map(vectors.vector_entries, (sparse, dense)))
        .first()
    )
    entries = list(zip([0, 7, 2**20 - 1], values, strict=True))
    assert tuple(row) == (SparseVector(2**20, entries), entries, [(1, 2.0)])


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_ids(df, seed):
        return {
            row.id
            for row in df.filter(
                sampling.is_sampled("id", share=0.3, seed=seed)
            ).collect()
        }

    sampled_ids = sample_ids(spark.range(10_000), 1)
    assert len(sampled_ids) == pytest.approx(3000, abs=180)
    assert sample_ids(spark.range(500).repartition(7), 1) == {
        key for key in sampled_ids if key < 500
    }
    assert len(sampled_ids & sample_ids(spark.range(10_000), 2)) == pytest.approx(
        900, abs=120
    )
