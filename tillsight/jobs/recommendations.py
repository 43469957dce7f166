"""Item recommendations for members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.jobs.clusters import EMBEDDING_DIMENSIONS, read_embeddings
from tillsight.jobs.members import SNAPSHOT_DAY, member_key_range_scan, read_snapshot
from tillsight.jobs.ratings import TRAIN, of_file, read_ratings
from tillsight.operators.factorization import (
    FACTOR_TABLE,
    RANK,
    REGULARIZATION,
    Factors,
    RatingMatrix,
    score_maps,
)
from tillsight.operators.inner_products import LIST_LENGTH, approx_top_items
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.outputs import JobRun
from tillsight.sources.text import write_lines

__all__ = [
    "approx_top_items_by_factors",
    "rating_factors",
    "recommend_all_members",
    "recommend_card_holders",
    "recommend_one_member",
    "top_items_by_factors",
]


def recommend_all_members(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    purchases_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    rating_column: str = "num",
    count: int = LIST_LENGTH,
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Train on one day's purchase counts and write the top-k items for every member.

    ``purchases_dir`` optionally holds ``dt=YYYYMMDD`` TSV partitions to read instead of the table.
    Each line of ``recommendations`` has the format ``(member,{item=score, ...})``.
    """
    with JobRun(spark, "recommend_all_members", output) as run:
        factors = _fit_purchase_factors(
            read_snapshot(spark, data_dir, day, purchases_dir), rating_column
        )
        return _write_recommendations(run, factors.recommend(count), single_file)


def recommend_card_holders(
    spark: SparkSession,
    data_dir: str,
    *,
    purchases_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    rating_column: str = "num",
    count: int = LIST_LENGTH,
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write the top-k items for every card holder.

    Cold-start holders, who are absent from the model, get no recommendations and are written to
    ``unknown_holders``.
    """
    cards = member_key_range_scan(spark, data_dir, start_key=None, stop_key=None)
    holders = materialize(cards.select("member_id").dropna().distinct())
    with JobRun(spark, "recommend_card_holders", output) as run:
        factors = _fit_purchase_factors(
            read_snapshot(spark, data_dir, day, purchases_dir), rating_column
        )
        unknown_holders = holders.join(factors.members, "member_id", "left_anti")
        run.report(
            unknown_holders=run.write_table("unknown_holders", unknown_holders).count()
        )
        return _write_recommendations(
            run, factors.recommend(count, holders), single_file
        )


def recommend_one_member(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    train_file: str | None = None,
    member_id: int | None = None,
    count: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Train on a ratings file and return the top-k items for one member (default: lowest ID)."""
    with JobRun(spark, "recommend_one_member", output) as run:
        factors = RatingMatrix(
            of_file(read_ratings(run, data_dir, train_file), TRAIN)
        ).factorize()
    if member_id is None:
        member_df = factors.members.agg(F.min("member_id").alias("member_id"))
    else:
        member_df = from_rows(spark, [(member_id,)], "member_id bigint")
    return factors.recommend(count, member_df)


def rating_factors(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    train_file: str | None = None,
    rank: int = RANK,
    regularization: float = REGULARIZATION,
    output: str | None = None,
) -> DataFrame:
    """Factorize ratings into member and item vectors, write them to ``factors`` and read them back.

    The predicted rating for a member-item pair is the dot product of their vectors.
    """
    with JobRun(spark, "rating_factors", output) as run:
        matrix = RatingMatrix(of_file(read_ratings(run, data_dir, train_file), TRAIN))
        return run.write_table(
            "factors", matrix.factorize(rank, regularization).as_table()
        )


def top_items_by_factors(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    factors_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top-k items for every member from precomputed factors, without training.

    ``factors_dir`` points to a table written by ``rating_factors``. If omitted, the vectors in the
    ``embeddings`` table are used as both member and item factors.
    """
    return _load_factors(spark, data_dir, factors_dir).recommend(count)


def approx_top_items_by_factors(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    factors_dir: str | None = None,
    count: int = LIST_LENGTH,
    recall: float = 0.95,
) -> DataFrame:
    """Return approximate top-k items from precomputed factors, searching a subset of the catalogue.

    ``recall`` is the target fraction of the exact top-k items to retrieve.
    """
    factors = _load_factors(spark, data_dir, factors_dir)
    return approx_top_items(factors.members, factors.items, count, recall)


def _fit_purchase_factors(snapshot: DataFrame, rating_column: str) -> Factors:
    ratings = snapshot.select(
        "member_id", "item_id", F.col(rating_column).alias("rating")
    )
    return RatingMatrix(ratings.dropna()).factorize()


def _load_factors(
    spark: SparkSession, data_dir: str | None, factors_dir: str | None
) -> Factors:
    if factors_dir:
        factors = Factors.from_table(
            spark.read.schema(FACTOR_TABLE).parquet(factors_dir)
        )
        return Factors(repartition_if_small(factors.members), factors.items)
    vectors = read_embeddings(spark, data_dir, EMBEDDING_DIMENSIONS).select(
        "vec_id", "vector"
    )
    return Factors(
        repartition_if_small(vectors).toDF("member_id", "factors"),
        vectors.toDF("item_id", "factors"),
    )


def _write_recommendations(
    run: JobRun, recommendations: DataFrame, single_file: bool
) -> DataFrame:
    recommendations = materialize(recommendations)
    entries = F.transform(
        F.map_entries("scores"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    line = F.format_string("(%d,{%s})", "member_id", F.array_join(entries, ", "))
    lines = score_maps(recommendations).select(line)
    write_lines(lines, run.path("recommendations"), single_file=single_file)
    return recommendations
