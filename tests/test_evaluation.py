import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from playlens.operators.splits import train_test_split
from playlens.plans import training as plans
from playlens.recommender import evaluation, selection
from playlens.recommender.model import PAIR_KEY, Settings
from playlens.recommender.training import fit_recommender
from tests.comparing import collect_sorted_rows, vectors_by_id


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    ratings_pdf = plans.read_ratings(spark, data_dir).toPandas()
    keys = (
        f"42:{user}:{song}".encode()
        for user, song in zip(ratings_pdf.user_id, ratings_pdf.song_id)
    )
    return ratings_pdf.assign(
        bucket=[int(hashlib.md5(key).hexdigest()[:8], 16) % 100 for key in keys]
    )


def filter_scorable(train, test):
    return test[test.user_id.isin(train.user_id) & test.song_id.isin(train.song_id)]


def compute_baseline_metrics(train, test):
    """Return the scorable test row count and the RMSE of predicting the training mean for those rows."""
    errors = filter_scorable(train, test).rating - train.rating.mean()
    return len(errors), pytest.approx(np.sqrt((errors**2).mean()))


def test_holdout_predictions_beat_mean_baseline(spark, data_dir, ratings):
    train = ratings[ratings.bucket < 80]
    test = ratings[ratings.bucket >= 80]
    predictions_df = plans.holdout_predictions(spark, data_dir)
    expected = (
        filter_scorable(train, test)
        .drop(columns="bucket")
        .itertuples(index=False, name=None)
    )
    assert collect_sorted_rows(predictions_df.drop("prediction")) == sorted(expected)
    rmse = evaluation.rmse(predictions_df).first().rmse
    assert rmse == pytest.approx(
        RegressionEvaluator(labelCol="rating").evaluate(predictions_df)
    )
    assert rmse < 0.8 * test.rating.std()


def test_rmse_by_user_activity_segment(spark, data_dir, ratings):
    train = ratings[ratings.bucket < 80]
    test = ratings[ratings.bucket >= 80]
    activity = test.user_id.map(train.user_id.value_counts())
    segments = {
        "all": test,
        "heavy": test[activity >= 100],
        "light": test[activity < 10],
        "medium": test[activity.between(10, 99)],
    }
    actual = collect_sorted_rows(plans.holdout_rmse(spark, data_dir))
    expected = [
        (name, *compute_baseline_metrics(train, segment_pdf))
        for name, segment_pdf in segments.items()
    ]
    assert [row[:3] for row in actual] == expected
    assert actual[0][3] < 0.8 * actual[0][2]


def test_cross_validation(spark, data_dir, ratings):
    actual = collect_sorted_rows(plans.recommender_cross_validation(spark, data_dir))
    assert len(actual) == 5
    for fold, row in enumerate(actual):
        train = ratings[ratings.bucket // 20 != fold]
        test = ratings[ratings.bucket // 20 == fold]
        assert row[:5] == (
            fold,
            len(train),
            len(test),
            *compute_baseline_metrics(train, test),
        )
        assert row[5] < 0.8 * row[4]


def test_tuning_flags_lowest_validation_rmse_as_best(spark, data_dir, ratings):
    expected = compute_baseline_metrics(
        ratings[ratings.bucket < 60], ratings[ratings.bucket.between(60, 79)]
    )
    actual = sorted(collect_sorted_rows(plans.recommender_tuning(spark, data_dir)))
    assert [row[:4] for row in actual] == [
        (rank, reg, *expected) for rank in (5, 10) for reg in (0.01, 0.1)
    ]
    assert all(row[4] < 0.8 * row[3] for row in actual)
    assert [row for row in actual if row[5]] == [min(actual, key=lambda row: row[4])]


def test_tuning_returns_model_flagged_as_best(spark, tiny_dir):
    param_grid = [Settings(rank=2, reg_param=50.0), Settings(rank=3, reg_param=0.1)]
    metrics_df, best_model = selection.tune(
        plans.read_ratings(spark, tiny_dir), param_grid
    )
    assert best_model.settings == param_grid[1]
    assert (
        metrics_df.where("best").first().factor_rank
        == len(best_model.users.first().features)
        == 3
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_ranking_metrics_match_brute_force(spark, request, folder):
    ratings_df = plans.read_ratings(spark, request.getfixturevalue(folder))
    train_df, test_df = train_test_split(ratings_df, key=PAIR_KEY)
    model = fit_recommender(train_df, Settings(max_iter=1))
    user_factors = vectors_by_id(model.users)
    song_factors = vectors_by_id(model.songs)
    train_pairs, test_pairs = (
        collect_sorted_rows(df.select(*PAIR_KEY)) for df in (train_df, test_df)
    )
    popularity = Counter(song for _, song in train_pairs)

    user_metrics = []
    for user in user_factors.keys() & {user for user, _ in test_pairs}:
        candidates = song_factors.keys() - {
            song for rater, song in train_pairs if rater == user
        }
        relevant_songs = {song for rater, song in test_pairs if rater == user}
        user_metrics.append([])
        for scores in (
            popularity,
            {song: user_factors[user] @ song_factors[song] for song in song_factors},
        ):
            hits = len(
                relevant_songs
                & set(sorted(candidates, key=lambda song: (-scores[song], song))[:10])
            )
            user_metrics[-1] += [hits / 10, hits / len(relevant_songs)]
    [actual] = collect_sorted_rows(
        evaluation.compute_ranking_metrics(model, train_df, test_df)
    )
    assert actual == pytest.approx((len(user_metrics), *np.mean(user_metrics, axis=0)))


def test_reports_preserve_shape_on_empty_input(spark, empty_dir):
    def run_query(query):
        return sorted(collect_sorted_rows(query(spark, empty_dir)))

    assert run_query(plans.holdout_predictions) == []
    assert [row[1:] for row in run_query(plans.holdout_rmse)] == [(0, None, None)] * 4
    assert run_query(plans.recommender_cross_validation) == [
        (i, 0, 0, 0, None, None) for i in range(5)
    ]
    assert [row[-1] for row in run_query(plans.recommender_tuning)] == [
        True,
        False,
        False,
        False,
    ]
    assert run_query(plans.recommender_ranking_quality) == [(0, None, None, None, None)]
