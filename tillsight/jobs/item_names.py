"""TF-IDF and keyword extraction jobs for sold and catalogue item names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.jobs.articles import read_segmenter
from tillsight.operators.ranking import top_k
from tillsight.operators.term_weights import (
    compute_distinct_term_weights,
    idf,
    document_count_subquery,
    compute_term_frequency_histogram,
    compute_term_frequencies,
    with_tf_idf,
)
from tillsight.plans.joins import lookup_join
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import read_table
from tillsight.sources.text import read_lines

__all__ = ["catalogue_name_tf_idf", "shop_top_keywords", "sold_name_term_weights"]


def sold_name_term_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    names_file: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for sold item names, with one row per distinct ``(term, tf)``."""
    with JobRun(spark, "sold_name_term_weights", output) as run:
        return run.write_table(
            "term_weights", compute_sold_name_tf_idf(spark, data_dir, names_file)
        )


def catalogue_name_tf_idf(
    spark: SparkSession, data_dir: str, *, names_file: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for catalogue names, using document frequencies from sold names."""
    segmenter = read_segmenter(spark, data_dir)
    sold_names = _read_sold_names(spark, data_dir, names_file)
    doc_frequencies = (
        compute_term_frequency_histogram(sold_names, "item_name", segmenter)
        .groupBy("term")
        .agg(F.sum("documents").alias("df"))
    )
    goods = repartition_if_small(read_table(spark, data_dir, "goods"))
    term_frequencies = compute_term_frequencies(
        segmenter.with_tokens(goods, "item_name")
    )
    weight = F.col("tf") * idf(document_count_subquery(sold_names), F.col("df"))
    return (
        lookup_join(term_frequencies, doc_frequencies, ["term"], "left")
        .fillna({"df": 0})
        .select("item_id", "term", "tf", "df", weight.alias("weight"))
    )


def shop_top_keywords(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each shop's top keywords by TF-IDF, treating its sold item names as one document."""
    order_lines = read_table(spark, data_dir, "order_items").select(
        "line_id", "shop_id", "item_name"
    )
    order_lines = order_lines.dropna()
    name_counts = (
        order_lines.distinct()
        .groupBy("shop_id", "item_name")
        .agg(F.count("*").alias("line_count"))
    )
    term_frequencies = (
        compute_term_frequencies(
            read_segmenter(spark, data_dir).with_tokens(name_counts, "item_name")
        )
        .groupBy("shop_id", "term")
        .agg(F.sum(F.col("tf") * F.col("line_count")).alias("tf"))
    )
    weights = with_tf_idf(
        term_frequencies,
        document_count_subquery(order_lines.select("shop_id").distinct()),
    )
    # Round so that weights differing only by floating-point error are treated as ties.
    order_by = [F.round("weight", 6).desc(), "term"]
    keywords = top_k(weights.filter(F.col("weight") > 0), ["shop_id"], order_by, count)
    return keywords.select("shop_id", "place", "term", "tf", "weight")


def compute_sold_name_tf_idf(
    spark: SparkSession, data_dir: str, names_file: str | None
) -> DataFrame:
    """Return ``term``, ``tf`` and ``weight``, treating each line's item name as a document."""
    names = _read_sold_names(spark, data_dir, names_file)
    return compute_distinct_term_weights(
        names, "item_name", read_segmenter(spark, data_dir)
    )


def _read_sold_names(
    spark: SparkSession, data_dir: str, names_file: str | None
) -> DataFrame:
    """Read item names from a file with one name per line, or from the ``order_items`` table."""
    if names_file:
        return read_lines(spark, names_file).toDF("item_name")
    order_lines = read_table(spark, data_dir, "order_items")
    return order_lines.filter(F.col("item_name").isNotNull()).select("item_name")
