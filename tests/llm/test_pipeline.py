from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tillsight.llm.tables import DOCUMENTS_SCHEMA

BOILERPLATE_LINE = "This made-up notice stands below a great many texts."


def run_pipeline(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, f"{generate_text(n, 150)}\n{BOILERPLATE_LINE}", "en", "web")
        for n in range(100, 140)
    ]
    clean_rows += [
        (n, generate_text(n, 150, "αβγδεζηθ"), "el", "books") for n in range(140, 143)
    ]
    near_duplicate = (200, generate_text(100, 150) + " and more", "en", "web")
    packed_df = run_pipeline(
        spark,
        tmp_path,
        [
            *clean_rows,
            near_duplicate,
            (201, "12 34"),
            (202, None),
            (1, BOILERPLATE_LINE),
        ],
    )

    def read_stage_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}").collect()

    clean_ids = {row[0] for row in clean_rows}
    assert {row.doc_id for row in read_stage_output("language_id")} == clean_ids | {
        1,
        200,
    }
    assert {row.doc_id for row in read_stage_output("line_dedup")} == clean_ids | {200}
    assert [
        row.doc_id
        for row in read_stage_output("line_dedup")
        if BOILERPLATE_LINE in row.text
    ] == [139]
    assert all(row.n_chars == len(row.text) for row in read_stage_output("line_dedup"))
    assert sorted(row.doc_id for row in read_stage_output("near_dedup")) == sorted(
        clean_ids
    )
    copies = Counter(row.doc_id for row in read_stage_output("source_mix"))
    assert [copies[n] for n in range(140, 143)] == [3, 3, 3] and copies.total() == 43
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect()) == copies
    )
    assert (
        max(row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect())
        <= 2048
    )


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [("language_id", 11), ("line_dedup", 16), ("near_dedup", 13), ("source_mix", 16)],
)
def test_stage_handles_edge_case_rows(spark, name, rows_out):
    docs = documents(spark, [(*row, "en") for row in EDGE_CASE_TEXTS])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(DOCUMENTS_SCHEMA).simpleString()
    )
    assert result.count() == rows_out


def test_pack_sequences_handles_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_TEXTS), "unused"
    )
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_TEXTS)


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
