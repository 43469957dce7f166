from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    split_words,
)
from tests.support import assert_rows, query
from tillsight.frames import from_rows
from tillsight.llm.columns import document_key, words
from tillsight.llm.mixing import compute_capped_targets, mix_sources, repeat_rows
from tillsight.llm.queries import mix_sources_by_word_count, source_mix


def reference_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                3 * size
                if source in capped
                else Fraction(remaining_budget * weights[source], uncapped_weight)
            )
            for source, size in sizes.items()
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources, strict=True))
    total = Fraction(sum(sizes.values()))
    assert compute_capped_targets(sizes, weights, total, 3) == reference_capped_targets(
        sizes, weights
    )


def test_sample_source_sizes_are_within_half_a_document_of_targets(spark, sample_dir):
    texts = dict(query(sample_dir, "SELECT doc_id, text FROM documents").fetchall())
    mixed_pdf = source_mix(spark, sample_dir).toPandas()
    assert dict(zip(mixed_pdf.doc_id, mixed_pdf["size"], strict=True)) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sizes = {
        source: int(size)
        for source, size in mixed_pdf.groupby("source")["size"].sum().items()
    }
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    for source, target in reference_capped_targets(sizes, weights).items():
        rows = mixed_pdf[mixed_pdf.source == source]
        assert set(rows.target) == {float(target)} and set(rows.source_size) == {
            sizes[source]
        }
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        assert (
            set(rows.copies - target // sizes[source]) <= {0, 1}
            and rows.copies.max() <= 3
        )


def test_sample_size_is_fixed_and_odds_are_proportional_to_preference(
    spark, many_partitions, either_route
):
    rows = [(row_id, "hot", 1 + 3 * (row_id % 2)) for row_id in range(12_000)]
    df = from_rows(spark, rows, "id long, source string, liking int")
    options = {"size": F.lit(1), "identity": F.col("id"), "preference": F.col("liking")}
    mixed_pdf = mix_sources(df, {"hot": 1}, budget=1.25, **options).toPandas()
    assert Counter(mixed_pdf.copies) == {1: 9_000, 2: 3_000}
    upsample_rate = mixed_pdf.groupby("liking").copies.mean() - 1
    odds = upsample_rate / (1 - upsample_rate)
    assert odds[4] / odds[1] == pytest.approx(4, rel=0.12)

    repartitioned_pdf = mix_sources(
        df.repartition(5), {"hot": 1}, budget=1.25, **options
    ).toPandas()
    assert set(repartitioned_pdf.id[repartitioned_pdf.copies == 2]) == set(
        mixed_pdf.id[mixed_pdf.copies == 2]
    )


def test_handles_edge_case_rows(spark):
    rows = [(*row, None, "B") for row in EDGE_CASE_TEXTS]
    rows += [(20, "a b", None, "a"), (21, None, None, "b"), (22, "a b c", None, None)]
    mixed_df = mix_sources_by_word_count(
        documents(spark, rows), F.size(words("text")), document_key()
    )
    large_source_size = sum(len(split_words(text)) for _, text in EDGE_CASE_TEXTS)
    assert_rows(
        mixed_df.select("source", "source_size", "target").distinct(),
        [
            ("B", large_source_size, large_source_size - 10.0),
            ("a", 2, 6.0),
            ("b", 0, 0.0),
            (None, 3, 9.0),
        ],
    )
    assert mixed_df.count() == len(rows)
    assert_preserves_other_columns(mixed_df, "copies")
    copies = Counter(
        row.doc_id for row in repeat_rows(mixed_df).select("doc_id").collect()
    )
    assert (copies[20], copies[21], copies[22], copies[7]) == (3, 0, 3, 1) and copies[
        9
    ] in (0, 2)


def test_empty_table(spark):
    assert (
        mix_sources_by_word_count(
            documents(spark, []), F.length("text"), document_key()
        ).count()
        == 0
    )
