"""Scans over an exported wide-column store, which has one row per cell version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import get_latest_records

CELL_KEY = ("row_key", "col_family", "qualifier")


def scan_cells(
    cells_df: DataFrame,
    family: str,
    qualifier: str | None = None,
    start_key: str | None = None,
    stop_key: str | None = None,
) -> DataFrame:
    """Return the latest version of each cell in a column family, optionally for one qualifier.

    Row keys range from ``start_key`` (inclusive) to ``stop_key`` (exclusive) in UTF-8 byte order.
    All predicates are pushed down, so files sorted by key can be skipped using their statistics.
    """
    predicate = F.col("col_family") == family
    if qualifier is not None:
        predicate &= F.col("qualifier") == qualifier
    if start_key is not None:
        predicate &= F.col("row_key") >= start_key
    if stop_key is not None:
        predicate &= F.col("row_key") < stop_key
    return get_latest_records(cells_df.filter(predicate), CELL_KEY, "written_at")
