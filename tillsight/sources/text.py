"""Read and write plain text files with one record per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import union_all
from tillsight.functions.parsing import cast_or_fail, split_fields
from tillsight.operators.ranking import with_row_index

_POSITION_COLUMNS = ("_file", "_split", "_order")


def read_lines(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Read a file, or a directory recursively, into the ``line`` column.

    If ``id_column`` is set, add a 0-based line index ordered by file path and position.
    """
    scan_df = _scan(spark, path)
    lines_df = with_record_ids(scan_df, id_column) if id_column else scan_df
    return lines_df.withColumnRenamed("value", "line")


def read_named_files(spark: SparkSession, paths: Mapping[str, str | None]) -> DataFrame:
    """Union text inputs into a DataFrame with a unique ``line_id``, ``source_file`` and ``raw_line``.

    ``paths`` maps each input name to a file or directory. Inputs without a path are skipped.
    """
    scan_dfs = [
        _with_file_position(_scan(spark, path)).withColumn("source_file", F.lit(name))
        for name, path in paths.items()
        if path
    ]
    indexed_df = with_row_index(
        union_all(scan_dfs), ["source_file", *_POSITION_COLUMNS], "line_id"
    )
    return indexed_df.select("line_id", "source_file", F.col("value").alias("raw_line"))


def with_record_ids(scan_df: DataFrame, id_column: str) -> DataFrame:
    """Add 0-based record IDs to a file scan, independent of how the files were split."""
    return with_row_index(
        _with_file_position(scan_df), _POSITION_COLUMNS, id_column
    ).drop(*_POSITION_COLUMNS)


def write_lines(lines_df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a single-column DataFrame as text, overwriting any existing output.

    ``single_file`` writes all lines in one task, so use it only for small results.
    """
    (lines_df.repartition(1) if single_file else lines_df).write.mode("overwrite").text(
        path
    )


def read_vectors(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Read lines of space-separated numbers into ``vector``. Fail on malformed numbers."""
    lines_df = read_lines(spark, path, id_column)
    vector = F.transform(
        split_fields(F.col("line"), " "),
        lambda field: cast_or_fail(field, "double", "vector"),
    )
    return lines_df.withColumn("vector", vector).drop("line")


def write_vectors(df: DataFrame, path: str) -> None:
    """Write the ``vector`` column as space-separated numbers that round-trip losslessly."""
    write_lines(
        df.select(F.array_join(F.col("vector").cast("array<string>"), " ")), path
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(path)


def _with_file_position(scan_df: DataFrame) -> DataFrame:
    expressions = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    return scan_df.withColumns(
        dict(zip(_POSITION_COLUMNS, map(F.expr, expressions), strict=True))
    )
