"""Parse the comma-separated ``item_list`` column and compute item weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_integer_fields, split_fields
from tillsight.operators.term_weights import (
    idf,
    document_count_subquery,
    compute_term_statistics,
)


def parse_item_lists(baskets: DataFrame) -> DataFrame:
    """Add ``pieces`` (the raw list fields), the parsed ``item_ids`` and ``rejected_count``.

    ``pieces`` preserves order, duplicates and padding. All three columns are null for a null list.
    """
    return (
        baskets.withColumn("pieces", split_fields(F.col("item_list"), ","))
        .withColumn("item_ids", parse_integer_fields(F.col("pieces")))
        .withColumn("rejected_count", F.array_size("pieces") - F.array_size("item_ids"))
    )


def with_item_sets(baskets: DataFrame) -> DataFrame:
    """Replace ``item_list`` with ``items``, its distinct non-empty fields as raw strings.

    Rows with a null list are dropped.
    """
    items = F.array_distinct(F.array_remove(F.split("item_list", ","), ""))
    non_null_baskets = baskets.filter(F.col("item_list").isNotNull())
    return non_null_baskets.withColumn("items", items).drop("item_list")


def compute_item_weights(baskets: DataFrame) -> DataFrame:
    """Compute ``total_count``, ``basket_count`` and a TF-IDF ``weight`` for each ``item_id``.

    Baskets are the documents and the term frequency is counted over all sales, so staples that
    appear in nearly every basket get a low weight.
    """
    non_null_baskets = baskets.filter(F.col("item_list").isNotNull())
    documents = parse_item_lists(non_null_baskets).select(
        F.col("item_ids").alias("tokens")
    )
    return compute_term_statistics(documents).select(
        F.col("term").alias("item_id"),
        F.col("occurrences").alias("total_count"),
        F.col("df").alias("basket_count"),
        (
            F.col("occurrences")
            * idf(document_count_subquery(non_null_baskets), F.col("df"))
        ).alias("weight"),
    )
