"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import unique_column_name
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a composite key that identifies documents even if ids are null or duplicated.

    The key sorts by id first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / 2**52


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if lambdas inside ``body`` reference it repeatedly."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name("record", df)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` and add the columns returned by ``build_columns``.

    ``join_key`` is matched against the ``key`` column of ``lookup_df``, which must be unique.
    ``build_columns`` receives the remaining lookup columns as a struct, or null if there is no
    match. If the lookup table is measured to be small, ``df`` is not shuffled; otherwise hot keys
    are salted.
    """
    key_col = unique_column_name("join_key", df)
    match_col = unique_column_name("join_match", df)
    value_struct = F.struct(*(name for name in lookup_df.columns if name != "key"))
    lookup_entries = lookup_df.select(
        F.col("key").alias(key_col), value_struct.alias(match_col)
    )
    joined = lookup_join(
        df.withColumn(key_col, join_key), lookup_entries, [key_col], "left"
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet on shared storage to enable column pruning later."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
