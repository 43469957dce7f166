"""Hive-style delimited text: no header, no quoting, ``\\N`` for null.

Fields are separated by tabs or Ctrl-A, and text is read verbatim. Datasets written by this library
use backslash escapes, so that any text survives a round trip, and have an ``_ESCAPED`` marker file.
Daily data is partitioned into ``dt=YYYYMMDD`` directories.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.frames import from_rows
from tillsight.functions.formatting import (
    NULL_CELL,
    escape_cell,
    escape_characters,
    join_cells,
    unescape_cell,
)
from tillsight.functions.parsing import cast_or_fail
from tillsight.sources import files
from tillsight.sources.text import read_lines, write_lines

TAB = "\t"
ESCAPE_MARKER = "_ESCAPED"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = TAB,
    *,
    escaped: bool = False,
) -> DataFrame:
    """Read a file, or a directory recursively, into typed columns.

    Extra fields are ignored. A missing field or a malformed number fails the read. Backslashes are
    treated literally unless ``escaped`` is set or the dataset is marked as escaped.
    """
    escaped = escaped or _has_escape_marker(spark, path)
    struct_type = StructType.fromDDL(schema)
    cells = F.split("line", re.escape(separator))
    error_message = F.concat(
        F.lit(f"Expected {len(struct_type)} fields in line: "), "line"
    )
    validated_cells = F.when(F.size(cells) >= len(struct_type), cells).otherwise(
        F.raise_error(error_message)
    )
    typed_cols = (
        _cast_cell(F.col("cells")[index], field, escaped)
        for index, field in enumerate(struct_type)
    )
    return (
        read_lines(spark, path)
        .select(validated_cells.alias("cells"))
        .select(*typed_cols)
    )


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = TAB,
    *,
    single_file: bool = False,
    escaped: bool = True,
) -> None:
    """Write all columns as delimited text, overwriting any existing dataset.

    Disable ``escaped`` for consumers that read text verbatim. In that case, only line breaks and
    the tab or Ctrl-A separator are escaped, since they would corrupt the record.
    """
    lines_df = df.select(_format_line(df.schema.fields, separator, escaped))
    write_lines(lines_df, path, single_file=single_file)
    if escaped:
        mark_escaped(df.sparkSession, path)


def mark_escaped(spark: SparkSession, path: str) -> None:
    """Write a marker file indicating that all text under ``path`` uses backslash escapes."""
    files.write_small_file(spark, f"{path}/{ESCAPE_MARKER}", "")


def write_partitioned(
    df: DataFrame,
    base_path: str,
    partition_cols: Sequence[str] = ("dt",),
    separator: str = TAB,
    *,
    keep_other_folders: bool = True,
) -> None:
    """Write delimited text partitioned by ``partition_cols`` into ``column=value`` directories.

    By default, only the partitions present in ``df`` are replaced (dynamic partition overwrite).
    """
    data_fields = [field for field in df.schema if field.name not in partition_cols]
    (
        df.select(_format_line(data_fields, separator, escaped=True), *partition_cols)
        # Rebalance to write few files per partition while splitting large partitions across tasks.
        .hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_folders else "static")
        .partitionBy(*partition_cols)
        .text(base_path)
    )
    mark_escaped(df.sparkSession, base_path)


def day_partition_path(base_path: str, day: str) -> str:
    """Return a day's partition path, validating ``day`` so a typo cannot point to another path."""
    if not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"A day must be written as YYYYMMDD, not {day!r}")
    return f"{base_path}/dt={day}"


def read_day_partition(
    spark: SparkSession, base_path: str, day: str, schema: str, separator: str = TAB
) -> DataFrame:
    """Read one daily partition, with its ``dt`` column, without listing the other partitions.

    A missing partition yields an empty DataFrame.
    """
    partition_path = day_partition_path(base_path, day)
    if files.exists(spark, partition_path):
        df = read_delimited(
            spark,
            partition_path,
            schema,
            separator,
            escaped=_has_escape_marker(spark, base_path),
        )
    elif files.exists(spark, base_path):
        df = from_rows(spark, [], schema)
    else:
        raise FileNotFoundError(base_path)
    return df.withColumn("dt", F.lit(day))


def _has_escape_marker(spark: SparkSession, path: str) -> bool:
    if files.exists(spark, path) and not files.is_folder(spark, path):
        path = files.qualify_path(spark, path).rpartition("/")[0]
    return files.exists(spark, f"{path}/{ESCAPE_MARKER}")


def _format_line(
    fields: Sequence[StructField], separator: str, escaped: bool
) -> Column:
    def escape_text(text: Column) -> Column:
        return (
            escape_cell(text)
            if escaped
            else escape_characters(text, f"\n\r{separator}")
        )

    cells = [
        (
            escape_text(F.col(field.name))
            if field.dataType == StringType()
            else F.col(field.name)
        )
        for field in fields
    ]
    return join_cells(cells, separator).alias("line")


def _cast_cell(cell: Column, field: StructField, escaped: bool) -> Column:
    if field.dataType == StringType():
        value = unescape_cell(cell) if escaped else cell
    else:
        value = cast_or_fail(cell, field.dataType.simpleString(), field.name)
    return F.when(cell != NULL_CELL, value).alias(field.name)
