import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_preserves_other_columns, documents
from tests.support import assert_matches_sql, assert_rows
from tillsight.llm.line_dedup import dedup_lines, dedup_new_batch
from tillsight.llm.line_runs import LineHashIndex
from tillsight.llm.queries import repeated_line_removal
from tillsight.llm.queries_sql import REPEATED_LINE_REMOVAL_SQL

BOILERPLATE_LINE = "All rights reserved by the made-up publisher."


def test_sample_matches_sql(spark, sample_dir, either_route):
    result = repeated_line_removal(spark, sample_dir)
    assert_matches_sql(result, sample_dir, REPEATED_LINE_REMOVAL_SQL)


@pytest.mark.parametrize("batches", [1, 4])
def test_thresholds_and_dedup_key_normalization(spark, batches):
    short_line = "é" * 39
    long_line = "é" * 40
    rare_line = "r" * 40
    rows = [
        (n, f"{short_line}\n{long_line}\n\n{rare_line if n else 'first'}")
        for n in range(5)
    ]
    rows += [
        (-1, f"\t{long_line} \r\n{long_line}\n{long_line.upper()}\n {long_line}\n"),
        (-2, long_line),
    ]
    result = dedup_lines(documents(spark, rows), batches=batches)
    assert_rows(
        result.select("doc_id", "text", "n_lines", "dropped_lines"),
        [
            (0, f"{short_line}\n\nfirst", 4, [1]),
            *((n, f"{short_line}\n\n{rare_line}", 4, [1]) for n in (1, 2, 3)),
            (4, rows[4][1], 4, []),
            (-1, f"{long_line.upper()}\n {long_line}\n", 5, [0, 1]),
            (-2, "", 1, [0]),
        ],
    )


def test_handles_edge_case_rows(spark):
    canonical_row = (30, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE.upper()}")
    boilerplate_rows = [
        (None, f"a\n{BOILERPLATE_LINE}"),
        (20, f"b\n{BOILERPLATE_LINE}"),
        (20, f"c\n{BOILERPLATE_LINE}"),
    ]
    large_row = (21, f"{BOILERPLATE_LINE}\nd\n" * 20_000)
    same_doc_rows = [(40, "y" * 50)] * 6
    rows = [
        *EDGE_CASE_TEXTS,
        canonical_row,
        canonical_row,
        *boilerplate_rows,
        large_row,
        *same_doc_rows,
        (41, "y" * 50),
    ]
    result = dedup_lines(documents(spark, rows), batches=2)
    expected_changes = {row: (row[0], row[1][0]) for row in boilerplate_rows} | {
        large_row: (21, "d\n" * 20_000)
    }
    assert_rows(
        result.select("doc_id", "text"),
        [expected_changes.get(row, row) for row in rows],
    )
    assert_preserves_other_columns(result, "n_lines")


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_new_batches_are_deduplicated_against_compacted_runs_after_crash(
    spark, tmp_path
):
    (tmp_path / "run-0-9-3-8-unfinished").mkdir()
    texts, levels = [], []
    for doc_id in range(5):
        index = LineHashIndex(spark, str(tmp_path), fan_in=2)
        batch_df = documents(
            spark, [(doc_id, f"{BOILERPLATE_LINE}\n{str(doc_id) * 50}")]
        )
        texts.append(dedup_new_batch(batch_df, index, min_documents=3).first().text)
        levels.append([run.level for run in index.runs()])
    assert [BOILERPLATE_LINE in text for text in texts] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    entries = index.entries().select("documents", "keeper.doc_id")
    assert_rows(entries, [(5, 0), *((1, doc_id) for doc_id in range(5))])
