"""Check that streaming jobs match the batch result despite out-of-order input and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import EDGE_CASE_ROWS, make_order
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_report,
    write_rows,
    write_tables,
)
from tillsight.jobs import orders_sql, shared_sql, streams, streams_sql
from tillsight.sources.merged_table import MergeOnReadTable


@pytest.fixture
def crash_once_in_batch_one(monkeypatch):
    """Fail once, after the first upsert of the second micro-batch and before it is committed."""
    original_upsert = MergeOnReadTable.upsert
    pending_errors = [OSError("made-up crash")]

    def upsert_and_crash(table, rows, batch):
        original_upsert(table, rows, batch)
        if batch == 1 and pending_errors:
            raise pending_errors.pop()

    monkeypatch.setattr(MergeOnReadTable, "upsert", upsert_and_crash)


@pytest.mark.usefixtures("crash_once_in_batch_one")
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            streams.stream_daily_order_counts,
            "trade_orders",
            orders_sql.DAILY_RECORD_COUNTS,
        ),
        (streams.stream_current_orders, "trade_orders", shared_sql.CURRENT_ORDERS),
        (streams.stream_shop_item_totals, "order_items", streams_sql.SHOP_ITEM_TOTALS),
        (streams.stream_term_idf, "articles", streams_sql.TERM_STATISTICS),
    ],
    ids=["daily counts", "current orders", "shop totals", "term idf"],
)
def test_stream_resumes_after_crash_and_processes_late_files(
    spark, tmp_path, job, table, sql
):
    data_dir = write_tables(tmp_path / "data", lexicon=EDGE_CASE_ROWS["lexicon"])
    source_dir = tmp_path / f"data/{table}.parquet"
    output = tmp_path / "out"
    rows = EDGE_CASE_ROWS[table]
    for file_index in (2, 1):
        write_rows(source_dir / f"{file_index}.parquet", table, rows[file_index::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, data_dir, output=str(output))

    write_rows(source_dir / "late.parquet", table, rows[::3])
    assert_matches_sql(job(spark, data_dir, output=str(output)), data_dir, sql)
    assert read_report(output)["batches"] == 2
    assert_matches_sql(job(spark, data_dir, output=str(output)), data_dir, sql)
    assert read_report(output)["batches"] == 0


@pytest.mark.usefixtures("crash_once_in_batch_one")
def test_loan_stream_reuses_saved_model_on_restart(spark, odd_dir, tmp_path):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        streams.stream_loan_scores(spark, odd_dir, output=str(tmp_path))
    model_files = set((tmp_path / "model").rglob("*"))
    scores = streams.stream_loan_scores(spark, odd_dir, output=str(tmp_path))
    assert_rows(scores.select("line_id", "uid"), [(53, 8), (54, 8), (55, -9)])
    assert set((tmp_path / "model").rglob("*")) == model_files
    assert read_report(tmp_path)["malformed_lines"] == 7
