"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small local DataFrame (e.g. model metrics) via Arrow, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name (case-insensitive) and cast them to its types."""
    fields = StructType.fromDDL(schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in fields])


def with_metric(df: DataFrame, name: str, value: float | None) -> DataFrame:
    """Add a metric as a literal column, typed as double even if the value is None."""
    return df.withColumn(name, F.lit(value).cast("double"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
