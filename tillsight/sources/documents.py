"""Read and write JSON Lines documents, as used for search index imports and exports."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default format only has millisecond precision.
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per row, omitting null fields."""
    writer = df.write.options(
        ignoreNullFields=True, timestampNTZFormat=_TIMESTAMP_NTZ_FORMAT
    )
    writer.mode("overwrite").json(path)


def register_documents(
    spark: SparkSession, path: str, schema: str, view_name: str
) -> DataFrame:
    """Register the documents as a temporary view. A malformed document fails the read."""
    spark.read.schema(schema).option("mode", "FAILFAST").json(
        path
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)
