"""Read and write the LIBSVM text format: ``label index:value ...`` with 1-based indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.text import with_record_ids, write_lines


def write_sparse_lines(df: DataFrame, path: str) -> None:
    """Write ``label`` and the non-zero entries of the ``features`` array."""
    pairs = F.transform(
        "features",
        lambda value, index: F.when(value != 0, F.concat_ws(":", index + 1, value)),
    )
    write_lines(df.select(F.concat_ws(" ", "label", pairs)), path)


def read_sparse_lines(
    spark: SparkSession,
    path: str,
    feature_count: int | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Read ``label`` and the sparse vector ``features``, adding row IDs if ``id_column`` is set.

    Without ``feature_count``, Spark makes an extra pass to find the largest index.
    """
    reader = spark.read.format("libsvm")
    if feature_count:
        reader = reader.option("numFeatures", feature_count)
    scan_df = reader.load(path)
    return with_record_ids(scan_df, id_column) if id_column else scan_df
