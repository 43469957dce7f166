"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first contributes two full copies of every document.
The remaining 0.4 is a fixed-size sample. Each document is ranked by its random odds
``u / (1 - u)`` divided by its inclusion odds, and documents are selected in rank order until the
sample size is reached. That size is measured in the same unit as the targets, such as words; with a
size of 1 per document this is standard sampling of a fixed number of units.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import from_rows, unique_column_name
from tillsight.llm.columns import join_lookup_columns, uniform
from tillsight.operators.ranking import with_running_total
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

type Source = str | None
type Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

_PLAN_SCHEMA = """
    key struct<source: string>, source_size long, target double, certain int, sample_size double,
    unit_odds double"""
_MIN_PREFERENCE = 1e-12


def mix_sources(
    rows: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    size: Column,
    identity: Column,
    preference: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``copies`` in the mix, and the ``source_size`` and ``target`` of its source.

    ``budget`` times the total ``size`` is allocated across the values of the ``source`` column by
    ``weights``: either a mapping, or a function that builds one from the sources sorted by code
    point, nulls last. Targets are capped at ``max_copies`` times the source size, and no row gets
    more than ``max_copies`` copies. Each source is within half a document of its target. Within a
    source, inclusion odds are proportional to ``preference``. Sampling hashes ``identity`` and
    ``seed``, so it is deterministic regardless of partitioning.

    A null source is treated as a separate source, and a source without a weight is not sampled. A
    null or negative size counts as 0; a null or non-positive preference ranks last. Duplicate rows
    are each counted, but tie in rank and are sampled together. Empty input gives empty output.
    Other columns are preserved unless they share a name with an output column. Raises
    ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = rows.sparkSession
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    sampling_weight = F.greatest(
        F.lit(1.0) if preference is None else preference, F.lit(_MIN_PREFERENCE)
    )
    uniform_draw = uniform(F.lit(seed), identity)
    units_df = materialize(
        rows.select(
            source_key.alias("key"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            sampling_weight.alias("liking"),
            uniform_draw.alias("draw"),
        )
    )
    plan_df = from_rows(
        spark, _build_sampling_plan(units_df, weights, budget, max_copies), _PLAN_SCHEMA
    )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        is_sampled = (
            _pareto_rank(uniform_draw, sampling_weight * source_plan["unit_odds"])
            <= source_plan["last_rank"]
        )
        copies = source_plan["certain"] + F.when(is_sampled, 1).otherwise(0)
        return {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": copies,
        }

    return join_lookup_columns(
        rows,
        source_key,
        plan_df.join(_compute_cutoff_ranks(units_df, plan_df), "key", "left"),
        build_output_columns,
    )


def repeat_rows(rows: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row by the count in ``copies_col``; rows with a count of 0 are dropped."""
    temp_col = unique_column_name("copy", rows)
    return rows.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(temp_col)


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_copies: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = total * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_copies * sizes[source]))
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _build_sampling_plan(
    units_df: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float,
    max_copies: int,
) -> list[tuple]:
    """Compute each source's number of full copies, sample size and inclusion odds."""
    source_stats_df = units_df.groupBy("key.source").agg(F.sum("size"), F.avg("liking"))
    source_stats = source_stats_df.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES} sources; merge them first"
        )
    sizes = {source: size for source, size, _ in source_stats}
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    targets = compute_capped_targets(
        sizes, weights, Fraction(budget) * sum(sizes.values()), max_copies
    )

    plan = []
    for source, size, mean_preference in source_stats:
        full_copies, sample_size = divmod(targets[source], size or 1)
        unit_odds = (
            float(sample_size / (size - sample_size)) / mean_preference
            if sample_size
            else None
        )
        plan.append(
            (
                (source,),
                size,
                float(targets[source]),
                full_copies,
                float(sample_size),
                unit_odds,
            )
        )
    return plan


def _pareto_rank(uniform_draw: Column, inclusion_odds: Column) -> Column:
    return uniform_draw / (1 - uniform_draw) / inclusion_odds


def _compute_cutoff_ranks(units_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Find the rank at which each source reaches its sample size.

    The running total of a large source is distributed across many tasks.
    """
    rank = _pareto_rank(F.col("draw"), F.col("liking") * F.col("unit_odds"))
    candidates_df = lookup_join(
        units_df, plan_df.filter(F.col("sample_size") > 0), ["key"]
    )
    ranked_df = candidates_df.groupBy("key", "sample_size", rank.alias("rank")).agg(
        F.sum("size").alias("size")
    )
    cumulative_df = with_running_total(ranked_df, ["key"], ["rank"], F.col("size"))
    sampled_df = cumulative_df.filter(
        F.col("weight_before") + F.col("size") / 2 <= F.col("sample_size")
    )
    return sampled_df.groupBy("key").agg(F.max("rank").alias("last_rank"))
