"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import conform_to_schema
from tillsight.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents with their declared language and source."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, "documents")), DOCUMENTS_SCHEMA
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, "pages")), PAGES_SCHEMA
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors, preserving their stored precision."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
