"""Tests for the recommender jobs: member coverage, output files and prediction quality."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import BIG_ID
from tests.support import (
    assert_rows,
    read_output_lines,
    query,
    read_report,
    write_text_file,
)
from tillsight.jobs import recommendations
from tillsight.jobs.ratings_sql import PARSED_RATING_LINES
from tillsight.jobs.recommendations_sql import TOP_ITEMS_BY_INNER_PRODUCT

MEMBER_ITEM_KEY = ["member_id", "item_id"]


def load_purchase_snapshot(data_dir: str, day: str) -> pd.DataFrame:
    not_null_filter = (
        "member_id IS NOT NULL AND item_id IS NOT NULL AND num IS NOT NULL"
    )
    return query(
        data_dir, f"FROM member_purchases WHERE dt = '{day}' AND {not_null_filter}"
    ).df()


def rating_lines(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = query(data_dir, f"FROM ({PARSED_RATING_LINES}) WHERE is_valid").df()
    return (
        ratings[ratings.source_file == "train"],
        ratings[ratings.source_file == "test"],
    )


def has_known_member_and_item(pairs: pd.DataFrame, training: pd.DataFrame) -> pd.Series:
    return pairs.member_id.isin(training.member_id) & pairs.item_id.isin(
        training.item_id
    )


def mse(actual: pd.Series, predicted: pd.Series | float) -> float:
    return float(((actual - predicted) ** 2).mean())


def assert_complete_recommendations(
    recs: pd.DataFrame, member_ids: set[int], length: int = 10
) -> None:
    assert set(recs.member_id) == member_ids
    for _, member_recs in recs.groupby("member_id"):
        ranked = member_recs.sort_values(["score", "item_id"], ascending=[False, True])
        assert list(ranked.place) == list(range(1, length + 1))
        assert member_recs.item_id.is_unique


def assert_recommendations_fit_training(
    recs: pd.DataFrame, training: pd.DataFrame
) -> None:
    observed = recs.merge(training, on=MEMBER_ITEM_KEY)
    assert (
        mse(observed.num, observed.score) < mse(observed.num, training.num.mean()) / 2
    )


def test_returns_and_writes_recommendations_for_every_member(
    spark, sample_dir, tmp_path
):
    result = recommendations.recommend_all_members(
        spark, sample_dir, output=str(tmp_path)
    )
    recs = result.toPandas()
    training = load_purchase_snapshot(sample_dir, "20151218")
    assert_complete_recommendations(recs, set(training.member_id))
    assert_recommendations_fit_training(recs, training)

    written_rows = [
        (int(member_id), rank, int(entry.split("=")[0]), float(entry.split("=")[1]))
        for line in read_output_lines(tmp_path / "recommendations")
        for member_id, entries in re.findall(r"^\((\d+),\{(.*)\}\)$", line)
        for rank, entry in enumerate(entries.split(", "), start=1)
    ]
    assert_rows(written_rows, recs.itertuples(index=False))


def test_reads_date_partitions_and_overwrites_output_on_rerun(spark, tmp_path):
    write_text_file(
        tmp_path / "in/dt=20150101/a", [f"1\t{item}\t1\t{item}" for item in (1, 2)]
    )
    write_text_file(
        tmp_path / "in/dt=20150102/a",
        [f"{BIG_ID}\t{item}\t1\t{item}" for item in (4, 9, 2)],
    )
    for day in ("20150101", "20150102"):
        recs = recommendations.recommend_all_members(
            spark,
            purchases_dir=str(tmp_path / "in"),
            day=day,
            rating_column="max_num",
            single_file=True,
            output=str(tmp_path / "out"),
        )
    assert_rows(recs.drop("score"), [(BIG_ID, 1, 9), (BIG_ID, 2, 4), (BIG_ID, 3, 2)])
    assert len(list((tmp_path / "out/recommendations").glob("part-*"))) == 1
    (line,) = read_output_lines(tmp_path / "out/recommendations")
    assert line.startswith(f"({BIG_ID},")


def test_reports_cold_start_card_holders(spark, odd_dir, tmp_path):
    recs = recommendations.recommend_card_holders(
        spark, odd_dir, output=str(tmp_path)
    ).toPandas()
    assert_complete_recommendations(recs, {-3, 1, 2, 8}, length=5)
    assert read_report(tmp_path)["unknown_holders"] == 1
    assert_rows(spark.read.parquet(str(tmp_path / "unknown_holders")), [(404,)])


def test_card_holder_recommendations_fit_training_data(spark, sample_dir):
    recs = recommendations.recommend_card_holders(spark, sample_dir).toPandas()
    assert_recommendations_fit_training(
        recs, load_purchase_snapshot(sample_dir, "20151218")
    )


def test_member_without_shared_items_gets_full_recommendations(spark, sample_dir):
    training, _ = rating_lines(sample_dir)
    recs = recommendations.recommend_one_member(spark, sample_dir).toPandas()
    assert_complete_recommendations(recs, {training.member_id.min()})


def test_recommend_one_member_reads_ratings_file(spark, tmp_path):
    path = write_text_file(
        tmp_path / "ratings", ["1,7,10", "2,7,10", "2,8,90", "broken"]
    )
    recs = recommendations.recommend_one_member(
        spark, train_file=path, member_id=2, output=str(tmp_path / "out")
    )
    assert_rows(recs.drop("score"), [(2, 1, 8), (2, 2, 7)])
    assert read_report(tmp_path / "out")["malformed_lines"] == 1


def test_saved_factors_fit_ratings_and_produce_recommendations(
    spark, sample_dir, tmp_path
):
    factors = recommendations.rating_factors(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    member_factors, item_factors = (
        factors[factors.side == side].set_index("entity_id").factors
        for side in ("member", "item")
    )
    training, _ = rating_lines(sample_dir)
    assert (set(member_factors.index), set(item_factors.index)) == (
        set(training.member_id),
        set(training.item_id),
    )
    predicted = np.vecdot(
        np.stack(member_factors[training.member_id]),
        np.stack(item_factors[training.item_id]),
    )
    assert mse(training.rating, predicted) < training.rating.var() / 2

    recs = recommendations.top_items_by_factors(
        spark, factors_dir=str(tmp_path / "factors"), count=1
    )
    top_item_ids = item_factors.index[
        (np.stack(member_factors) @ np.stack(item_factors).T).argmax(axis=1)
    ]
    assert_rows(
        recs.select(*MEMBER_ITEM_KEY),
        zip(member_factors.index, top_item_ids, strict=True),
    )


def test_approximate_top_items_have_high_recall(spark, sample_dir):
    recs = recommendations.approx_top_items_by_factors(spark, sample_dir).toPandas()
    exact_recs = query(sample_dir, TOP_ITEMS_BY_INNER_PRODUCT).df()
    assert_complete_recommendations(recs, set(exact_recs.member_id))
    cutoff_scores = exact_recs.groupby("member_id").score.min()
    assert (recs.score >= recs.member_id.map(cutoff_scores) - 1e-12).mean() >= 0.9
