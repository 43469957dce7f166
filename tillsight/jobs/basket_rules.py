"""Frequent itemset and association rule mining jobs, global and per merchant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formatting import CTRL_A, format_array
from tillsight.jobs.baskets import ARCHIVE_SCHEMA, cells_to_baskets, read_baskets
from tillsight.operators.baskets import with_item_sets
from tillsight.operators.grouped_itemsets import mine_frequent_itemsets_by_group
from tillsight.operators.itemsets import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    generate_association_rules,
    mine_frequent_itemsets,
    mine_sampled_itemsets,
    recommend_items,
)
from tillsight.operators.ranking import with_duplicate_index
from tillsight.plans.lineage import materialize
from tillsight.sources.delimited import read_delimited, write_delimited
from tillsight.sources.outputs import JobRun
from tillsight.sources.rcfile import read_rcfile_cells
from tillsight.sources.tables import read_table

__all__ = [
    "approx_frequent_itemsets",
    "basket_association_rules",
    "basket_frequent_itemsets",
    "basket_rule_suggestions",
    "merchant_association_rules",
    "merchant_frequent_itemsets",
    "merchant_rule_suggestions",
]


def basket_frequent_itemsets(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    baskets_file: str | None = None,
    min_support: float = MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """Mine the itemsets that appear in at least a ``min_support`` fraction of all baskets."""
    baskets = with_item_sets(read_baskets(spark, data_dir, baskets_file))
    with JobRun(spark, "basket_frequent_itemsets", output) as run:
        itemsets = mine_frequent_itemsets(baskets, min_support)
        run.report(itemsets=itemsets.count())
    return _format_itemset(
        itemsets.select("items", F.size("items").alias("item_count"), "freq"), "items"
    )


def approx_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    max_error: float = 0.005,
) -> DataFrame:
    """Mine frequent itemsets from a sample sized by ``max_error``, independent of table size."""
    baskets = _read_table_baskets(spark, data_dir)
    return _format_itemset(
        mine_sampled_itemsets(baskets, min_support, max_error), "items"
    )


def basket_association_rules(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    baskets_file: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    output: str | None = None,
) -> DataFrame:
    """Mine association rules with a single-item consequent across all baskets."""
    baskets = with_item_sets(read_baskets(spark, data_dir, baskets_file))
    with JobRun(spark, "basket_association_rules", output) as run:
        itemsets = mine_frequent_itemsets(baskets, min_support)
        rules = run.write_table(
            "rules", generate_association_rules(itemsets, min_confidence)
        )
        run.report(rules=rules.count())
    return _format_itemset(rules, "antecedent")


def basket_rule_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend additional items for each basket using rules mined from all baskets."""
    baskets = _read_table_baskets(spark, data_dir)
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets, min_support), min_confidence
    )
    return recommend_items(baskets, rules)


def merchant_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_count: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets per merchant, with support relative to that merchant's baskets."""
    baskets = _read_table_baskets(spark, data_dir)
    itemsets = mine_frequent_itemsets_by_group(
        baskets, "business_id", min_support, min_count=min_count, max_size=max_size
    )
    return _format_itemset(itemsets, "items")


def merchant_association_rules(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    rcfile: bool = False,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_count: int = 1,
    max_size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Mine association rules per merchant and write them to ``rules`` as Ctrl-A-delimited text.

    If ``archive_dir`` is set, it is read recursively instead of the table. It must contain TSV
    files of merchant ID and item list or, with ``rcfile``, RCFiles whose rows have a merchant ID
    followed by any number of item cells.
    """
    with JobRun(spark, "merchant_association_rules", output) as run:
        if archive_dir:
            baskets = with_item_sets(_read_archive(spark, archive_dir, rcfile))
        else:
            baskets = _read_table_baskets(spark, data_dir)
        itemsets = mine_frequent_itemsets_by_group(
            baskets, "business_id", min_support, min_count=min_count, max_size=max_size
        )
        rules = materialize(
            generate_association_rules(itemsets, min_confidence, ["business_id"])
        )
        formatted_rules = rules.select(
            "business_id",
            format_array(F.col("antecedent")).alias("antecedent"),
            format_array(F.array("consequent")).alias("consequent"),
            "confidence",
        )
        write_delimited(formatted_rules, run.path("rules"), CTRL_A, escaped=False)
    return _format_itemset(rules, "antecedent")


def merchant_rule_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_count: int = 1,
) -> DataFrame:
    """Recommend additional items for each basket using its merchant's association rules."""
    baskets = _read_table_baskets(spark, data_dir)
    itemsets = mine_frequent_itemsets_by_group(
        baskets, "business_id", min_support, min_count=min_count
    )
    rules = generate_association_rules(itemsets, min_confidence, ["business_id"])
    return recommend_items(baskets, rules, ["business_id"])


def _read_table_baskets(spark: SparkSession, data_dir: str | None) -> DataFrame:
    return with_item_sets(read_table(spark, data_dir, "sold_baskets"))


def _read_archive(spark: SparkSession, archive_dir: str, rcfile: bool) -> DataFrame:
    """Read archived baskets, which have no IDs, keying each by its content and duplicate index."""
    if rcfile:
        baskets = cells_to_baskets(read_rcfile_cells(spark, archive_dir)).select(
            "business_id", F.array_join("items", ",").alias("item_list")
        )
    else:
        baskets = read_delimited(spark, archive_dir, ARCHIVE_SCHEMA)
    indexed = materialize(with_duplicate_index(baskets, "copy"))
    return indexed.select(
        F.struct(*indexed.columns).alias("basket_id"), *baskets.columns
    )


def _format_itemset(rows: DataFrame, itemset_col: str) -> DataFrame:
    return rows.withColumn(itemset_col, F.array_join(itemset_col, ","))
