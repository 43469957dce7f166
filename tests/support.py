"""Helpers for building test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.sources.outputs import REPORT_FILE
from tillsight.sources.tables import SCHEMAS


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of a platform table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given platform tables as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection.execute(sql)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query result."""
    expected = query(data_dir, sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall())


def read_report(output_dir: Path) -> dict:
    """Read the JSON report containing a job's status and metrics."""
    return json.loads((output_dir / REPORT_FILE).read_text(encoding="utf-8"))


def read_output_lines(folder: Path) -> list[str]:
    """Read all lines from the part files of a text dataset."""
    contents = (
        part_file.read_bytes().decode() for part_file in sorted(folder.rglob("part-*"))
    )
    return [line for text in contents for line in text.split("\n")[:-1]]


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected
