"""Jobs that identify best-selling items and their keywords.

The "hot" threshold is adaptive per shop: values are clustered with k-means, and those at or above
the highest centroid qualify. See :mod:`tillsight.operators.thresholds`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import DECIMAL_PATTERN, is_full_match
from tillsight.functions.vectors import is_finite
from tillsight.jobs.articles import read_segmenter
from tillsight.jobs.baskets import read_baskets
from tillsight.jobs.item_names import compute_sold_name_tf_idf
from tillsight.operators.baskets import compute_item_weights
from tillsight.operators.orders import countable_lines, paid_lines, shop_item_totals
from tillsight.operators.ranking import top_k
from tillsight.operators.term_weights import (
    compute_distinct_term_weights,
    compute_term_statistics,
)
from tillsight.operators.thresholds import (
    NUM_CLUSTERS,
    filter_hot_rows,
    compute_hot_thresholds,
)
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.delimited import TAB, read_delimited, write_delimited
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import SCHEMAS, read_table
from tillsight.sources.text import read_lines

__all__ = [
    "hot_basket_item_terms",
    "hot_item_keywords",
    "hot_words",
    "paid_order_hot_items",
    "sales_file_import",
    "shop_hot_items",
    "shop_hot_thresholds",
    "shop_top_items",
]


def shop_top_items(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    totals_file: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return each shop's top ``count`` item names by quantity sold."""
    order_by = [F.desc("qty"), F.asc_nulls_last("item_name")]
    ranked = top_k(
        _read_shop_totals(spark, data_dir, totals_file), ["shop_id"], order_by, count
    )
    return ranked.select("shop_id", "place", "item_name", "qty")


def shop_hot_thresholds(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    totals_file: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Compute each shop's minimum quantity for an item to qualify as a best seller."""
    totals = _read_shop_totals(spark, data_dir, totals_file)
    return compute_hot_thresholds(totals, "shop_id", "qty", clusters).select(
        "shop_id", F.col("value_count").alias("item_count"), "threshold"
    )


def shop_hot_items(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    totals_file: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return each shop's best sellers along with the shop's threshold."""
    return filter_hot_rows(
        _read_shop_totals(spark, data_dir, totals_file), "qty", "shop_id", clusters
    )


def paid_order_hot_items(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = NUM_CLUSTERS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate paid order lines by shop and item, then return each shop's best sellers.

    All totals are written to ``shop_totals``, which other jobs accept as ``totals_file``.
    """
    order_lines = countable_lines(read_table(spark, data_dir, "order_items"))
    with JobRun(spark, "paid_order_hot_items", output) as run:
        paid_order_lines = paid_lines(
            order_lines, read_table(spark, data_dir, "trade_orders")
        )
        totals = materialize(shop_item_totals(paid_order_lines).drop("line_count"))
        write_delimited(totals, run.path("shop_totals"))
        return filter_hot_rows(totals, "total_qty", "shop_id", clusters)


def sales_file_import(spark: SparkSession, sales_file: str) -> DataFrame:
    """Parse external TSV records of shop, item name and quantity, flagging malformed lines.

    ``sales_file`` is a file or directory. A line is valid if its third field is a plain decimal;
    extra fields are ignored. Shop and item name are read verbatim. Malformed lines keep
    ``raw_line`` and have nulls in the parsed columns.
    """
    fields = F.split("line", TAB)
    is_valid = F.coalesce(
        is_full_match(F.get(fields, 2), DECIMAL_PATTERN), F.lit(False)
    )
    parsed_cols = {
        "shop_id": fields[0],
        "item_name": fields[1],
        "qty": fields[2].cast("double"),
    }
    return read_lines(spark, sales_file).select(
        F.col("line").alias("raw_line"),
        is_valid.alias("is_valid"),
        *(F.when(is_valid, value).alias(name) for name, value in parsed_cols.items()),
    )


def hot_item_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    totals_file: str | None = None,
    clusters: int = NUM_CLUSTERS,
    output: str | None = None,
) -> DataFrame:
    """Compute TF-IDF weights over all shops' best-seller names, treated as a single corpus."""
    with JobRun(spark, "hot_item_keywords", output) as run:
        hot_items = shop_hot_items(
            spark, data_dir, totals_file=totals_file, clusters=clusters
        )
        names = materialize(hot_items.select("item_name"))
        weights = compute_distinct_term_weights(
            names, "item_name", read_segmenter(spark, data_dir)
        )
        return run.write_table("term_weights", weights)


def hot_words(
    spark: SparkSession,
    data_dir: str,
    *,
    names_file: str | None = None,
    clusters: int = NUM_CLUSTERS,
    output: str | None = None,
) -> DataFrame:
    """Return the terms in sold item names whose TF-IDF weight meets the global hot threshold."""
    with JobRun(spark, "hot_words", output) as run:
        weights = materialize(compute_sold_name_tf_idf(spark, data_dir, names_file))
        return run.write_table(
            "hot_words", filter_hot_rows(weights, "weight", clusters=clusters)
        )


def hot_basket_item_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    baskets_file: str | None = None,
    clusters: int = NUM_CLUSTERS,
    output: str | None = None,
) -> DataFrame:
    """Count the terms in the names of items whose basket weight meets the global hot threshold."""
    with JobRun(spark, "hot_basket_item_terms", output) as run:
        weights = materialize(
            compute_item_weights(
                repartition_if_small(read_baskets(spark, data_dir, baskets_file))
            )
        )
        hot_items = run.write_table(
            "hot_items", filter_hot_rows(weights, "weight", clusters=clusters)
        )
        names = read_table(spark, data_dir, "goods").join(
            hot_items, "item_id", "left_semi"
        )
        tokenized = read_segmenter(spark, data_dir).with_tokens(names, "item_name")
        return run.write_table(
            "term_counts", compute_term_statistics(tokenized).drop("df")
        )


def _read_shop_totals(
    spark: SparkSession, data_dir: str | None, totals_file: str | None
) -> DataFrame:
    """Read valid totals from a TSV file of shop, item name and quantity, or from the table."""
    if totals_file:
        totals = read_delimited(spark, totals_file, SCHEMAS["shop_totals"])
    else:
        totals = read_table(spark, data_dir, "shop_totals")
    return totals.filter(F.col("shop_id").isNotNull() & is_finite("qty"))
