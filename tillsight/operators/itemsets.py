"""Frequent itemsets, association rules and recommendations for a single basket dataset.

A basket is a row with an ``items`` array, which must not contain duplicates. Itemsets are stored
as sorted arrays so that equal sets compare equal.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sampling import is_sampled
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.3

# Per-itemset probability that a sampled support estimate falls outside its error bound.
_SAMPLING_FAILURE_PROBABILITY = 1e-9

# A cube doubles in size with every column.
_MAX_CUBE_COLUMNS = 6


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return ``items`` and ``freq`` for every itemset with support of at least ``min_support``."""
    # FP-growth rounds support * baskets up in floating point, where 0.07 * 100 exceeds 7.
    fp_growth = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-15))
    itemsets = fp_growth.fit(baskets.select("items")).freqItemsets
    return materialize(itemsets.select(F.sort_array("items").alias("items"), "freq"))


def mine_attribute_itemsets(
    df: DataFrame, columns: Sequence[str], min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of ``column=value`` items, treating each row as a basket.

    Null and empty values are ignored. With few columns, the itemsets are computed as the cells of
    a cube over the distinct rows, which takes one pass and needs no caching.
    """
    items_df = df.select(
        *(F.when(F.col(c) != "", F.concat(F.lit(f"{c}="), c)).alias(c) for c in columns)
    )
    itemset = F.sort_array(F.array_compact(F.array(*columns))).alias("items")
    if len(columns) > _MAX_CUBE_COLUMNS:
        return mine_frequent_itemsets(items_df.select(itemset), min_support)

    row_counts = items_df.groupBy(*columns).agg(F.count("*").alias("freq"))
    cube_df = row_counts.cube(*columns).agg(
        F.sum("freq").alias("freq"), F.bit_count(F.grouping_id()).alias("summed_over")
    )
    # A cell that groups on a null value, rather than rolling the column up, is not an itemset.
    is_itemset = (F.size("items") + F.col("summed_over") == len(columns)) & (
        F.size("items") > 0
    )
    is_frequent = meets_support(
        F.col("freq"), df.agg(F.count("*")).scalar(), min_support
    )
    return (
        cube_df.select("*", itemset)
        .filter(is_itemset & is_frequent)
        .select("items", "freq")
    )


def mine_sampled_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    max_error: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return frequent ``items`` with a ``support_estimate`` within ``max_error`` of true support.

    Baskets are sampled by ``basket_id``. The sample size comes from Hoeffding's inequality and is
    independent of the number of baskets; smaller inputs are mined in full.
    """
    sample_size = math.log(2 / _SAMPLING_FAILURE_PROBABILITY) / (2 * max_error**2)
    fraction = min(1.0, sample_size / max(1, baskets.count()))
    sample_df = materialize(
        baskets.filter(is_sampled("basket_id", share=fraction, seed=seed)).select(
            "items"
        )
    )
    support = F.try_divide(F.col("freq"), F.lit(sample_df.count()))
    return mine_frequent_itemsets(sample_df, min_support).select(
        "items", support.alias("support_estimate")
    )


def generate_association_rules(
    itemsets: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return rules as an ``antecedent`` set, one ``consequent``, ``freq`` and ``confidence``.

    Every subset of a frequent itemset is frequent, so antecedent counts come from a self-join
    within each group. ``itemsets`` is read twice, so pass a materialized or stored result.
    """
    candidate_rules = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    antecedents = itemsets.select(
        *keys,
        F.col("items").alias("antecedent"),
        F.col("freq").alias("antecedent_freq"),
    )
    confidence = (F.col("freq") / F.col("antecedent_freq")).alias("confidence")
    return (
        candidate_rules.join(antecedents, [*keys, "antecedent"])
        .select(*keys, "antecedent", "consequent", "freq", confidence)
        .filter(F.col("confidence") >= min_confidence)
    )


def recommend_items(
    baskets: DataFrame, rules: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each new ``item`` recommended for a ``basket_id``, with its highest ``confidence``.

    Each rule uses the first item of its antecedent as a join key, so a basket is only compared
    with rules in its group whose key item it contains. The join explodes baskets to one row per
    item, so they are first pruned to the few frequent items that appear in any rule.
    """
    rules = materialize(rules)
    rule_itemset = F.array_append("antecedent", F.col("consequent"))
    rule_items = (
        rules.select(*keys, F.explode(rule_itemset).alias("item"))
        .groupBy(*keys)
        .agg(F.collect_set("item").alias("rule_items"))
    )
    if keys:
        baskets = lookup_join(baskets, rule_items, keys)
    else:
        baskets = baskets.withColumn("rule_items", rule_items.scalar())
    pruned_baskets = baskets.withColumn(
        "items", F.array_intersect("rule_items", "items")
    )

    keyed_rules = rules.drop("freq").withColumn("cue", F.col("antecedent")[0])
    exploded_baskets = pruned_baskets.withColumn("cue", F.explode_outer("items"))
    contains_antecedent = F.size(F.array_except("antecedent", "items")) == 0
    return (
        lookup_join(exploded_baskets, keyed_rules, [*keys, "cue"])
        .filter(contains_antecedent & ~F.array_contains("items", F.col("consequent")))
        .groupBy(*keys, "basket_id", F.col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
    )


def meets_support(freq: Column, basket_count: Column, min_support: float) -> Column:
    """Check ``freq / basket_count >= min_support`` using exact arithmetic."""
    support = Fraction(str(min_support))
    freq = freq.cast("decimal(19)")
    basket_count = basket_count.cast("decimal(19)")
    return freq * support.denominator >= basket_count * support.numerator
