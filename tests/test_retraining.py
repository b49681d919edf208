from datetime import datetime, timezone

import numpy as np
import pytest

from playlens.jobs.retraining import retrain, split_by_time
from playlens.plans.training import recommender_retrain
from playlens.recommender.model import FactorModel, Settings
from playlens.recommender.training import fit_recommender
from playlens.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows, vectors_by_id


def day(day_of_month):
    return datetime(2024, 3, day_of_month, tzinfo=timezone.utc)


def test_time_split_holds_out_latest_20_percent_of_deduplicated_ratings(spark):
    timestamps = [day(9), None, day(9), day(9), *[day(1)] * 10]
    rows = [
        (play_id, play_id, 1, 3, timestamp)
        for play_id, timestamp in enumerate(timestamps)
    ]
    unrated_rows = [(99, 99, 1, None, day(30))]
    train_df, holdout_df = split_by_time(
        spark.createDataFrame(rows * 2 + unrated_rows, SCHEMAS["play_feed"])
    )
    assert (train_df.count(), collect_sorted_rows(holdout_df)) == (
        12,
        [(2, 1, 3), (3, 1, 3)],
    )


@pytest.mark.parametrize(("newest", "winner"), [(1, "retrained"), (5, "current")])
def test_retrain_persists_best_model(spark, tmp_path, newest, winner):
    history_df = spark.createDataFrame([(1, 1, 5), (2, 1, 3)], SCHEMAS["plays"])
    ratings = [*[(1, 1, 1)] * 8, (1, 1, newest), (7, 1, 2)]
    feed_rows = [(play_id, *rating, day(1)) for play_id, rating in enumerate(ratings)]
    fit_recommender(history_df, Settings(rank=2, max_iter=2)).save(str(tmp_path))
    (tmp_path / "revision-000001" / "users").mkdir(parents=True)
    metrics_df = retrain(
        str(tmp_path),
        history_df,
        spark.createDataFrame(feed_rows, SCHEMAS["play_feed"]),
    )
    assert [row[:4] for row in collect_sorted_rows(metrics_df)] == [
        ("current", 2, 2, 1),
        ("retrained", 10, 2, 1),
    ]
    [chosen_row], saved_model = metrics_df.filter("chosen").collect(), FactorModel.load(
        spark, str(tmp_path)
    )
    assert (chosen_row.model, chosen_row.train_rows) == (
        winner,
        saved_model.rating_count,
    )
    residual = (
        newest
        - vectors_by_id(saved_model.users)[1] @ vectors_by_id(saved_model.songs)[1]
    )
    overall_rmse = np.sqrt((residual**2 + (2 - saved_model.mean_rating) ** 2) / 2)
    assert chosen_row[4:7] == pytest.approx(
        (abs(newest - saved_model.mean_rating), abs(residual), overall_rmse)
    )


def test_both_models_outperform_mean_baseline(spark, data_dir):
    current, retrained = recommender_retrain(spark, data_dir).orderBy("model").collect()
    assert current.scored_rows <= retrained.scored_rows <= retrained.test_rows
    assert all(row.rmse < 0.8 * row.baseline_rmse for row in (current, retrained))


def test_selects_retrained_model_on_empty_input(spark, empty_dir):
    empty_metrics = (0, 0, 0, None, None, None)
    expected = [("current", *empty_metrics, False), ("retrained", *empty_metrics, True)]
    assert collect_sorted_rows(recommender_retrain(spark, empty_dir)) == expected
