"""Joins that handle data skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillsight.frames import unique_column_name
from tillsight.plans.lineage import materialize_coalesced

BROADCAST_LIMIT_SETTING = "spark.tillsight.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_KEY_SAMPLE_FRACTION = 0.01
_HASH_TABLE_BYTES_PER_ROW = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated in-memory size of ``df`` is within the session's broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (
        df.agg(F.sum(row_bytes + _HASH_TABLE_BYTES_PER_ROW)).first()[0] or 0
    ) <= limit_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with only a few rows per key.

    The lookup table is materialized and broadcast if it is small enough. Otherwise both sides are
    shuffled and each skewed key is salted: its rows are spread over several tasks, and its lookup
    rows are replicated to each. Detecting skewed keys takes an extra pass over ``df``, unless
    ``key_source_df`` provides a cheaper source of the same keys, such as the scan behind ``df``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    lookup_df = materialize_coalesced(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    salt_col, salt_count_col = (
        unique_column_name(name, df, lookup_df) for name in ("salt", "salts")
    )
    skewed_keys_df = F.broadcast(
        _find_skewed_keys(
            df if key_source_df is None else key_source_df, keys, salt_count_col
        )
    )
    salt_count = F.coalesce(salt_count_col, F.lit(1))
    # Salt by partition ID because, unlike a row hash, it also spreads out duplicate rows.
    partition_id = F.spark_partition_id()
    # Null keys never match, so those rows can take any salt instead of skewing a single task.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    row_salt = F.when(has_null_key, partition_id).otherwise(
        F.pmod(partition_id, salt_count)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted_df, salted_lookup_df = (
        side_df.join(skewed_keys_df, keys, "left")
        .withColumn(salt_col, salt)
        .drop(salt_count_col)
        for side_df, salt in ((df, row_salt), (lookup_df, exploded_salts))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], how).drop(salt_col)


def _find_skewed_keys(df: DataFrame, keys: list[str], salt_count_col: str) -> DataFrame:
    """Return the keys that fill over a quarter of a shuffle partition, with their salt counts.

    There are fewer such keys than four times the number of partitions. They are detected from a
    sample, which affects only how rows are partitioned and never the join result.
    """
    bucket_count = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.select(keys).sample(_KEY_SAMPLE_FRACTION, seed=0)
    key_counts_df = materialize_coalesced(
        sample_df.groupBy(keys).agg(F.count("*").alias(salt_count_col))
    )
    key_fraction = (
        F.col(salt_count_col) / key_counts_df.agg(F.sum(salt_count_col)).scalar()
    )
    salt_counts_df = key_counts_df.select(
        *keys, F.ceil(key_fraction * bucket_count).cast("int").alias(salt_count_col)
    )
    return materialize_coalesced(salt_counts_df.filter(F.col(salt_count_col) > 1))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))
