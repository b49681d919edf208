import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from playlens.plans import training as plans
from playlens.recommender.evaluation import compute_holdout_error
from playlens.recommender.homes import BlockSolver
from playlens.recommender.least_squares import alternate, refit, weighted_pairs
from playlens.recommender.model import (
    FactorModel,
    Settings,
    drop_cold_start,
    predict_ratings,
)
from playlens.recommender.training import (
    compute_training_history,
    fit_recommender,
    fold_in_users,
)
from playlens.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_sorted_rows, vectors_by_id


@pytest.fixture(scope="module")
def ratings(spark, tiny_dir):
    return plans.read_ratings(spark, tiny_dir)


@pytest.fixture(scope="module")
def model(ratings):
    return fit_recommender(ratings)


def assert_vectors_close(actual, expected):
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(expected[key], abs=1e-4) for key in actual)


@pytest.mark.parametrize("implicit", [False, True])
def test_half_step_matches_mllib(ratings, implicit):
    settings = Settings(rank=4, max_iter=1, reg_param=0.1, implicit=implicit)
    positive_ratings = ratings.where(F.col("rating") > 0)
    mllib_als = ALS(rank=4, maxIter=2, regParam=0.1, implicitPrefs=implicit)
    mllib_model = mllib_als.fit(positive_ratings.toDF("user", "item", "rating"))
    playlens_model = fit_recommender(positive_ratings, settings)
    for users, songs in (
        (mllib_model.userFactors, mllib_model.itemFactors),
        (playlens_model.users, playlens_model.songs),
    ):
        fixed_factors = songs.toDF("song_id", "features")
        refitted = refit(
            "user_id",
            weighted_pairs(positive_ratings, settings),
            fixed_factors,
            settings,
        )
        assert_vectors_close(vectors_by_id(refitted), vectors_by_id(users))


def test_factors_are_unaffected_by_repartitioning_and_unrelated_rating(
    spark, ratings, model
):
    unrelated_rating = spark.createDataFrame(
        [(3_000_000_000, -(2**62), 50_000)], SCHEMAS["plays"]
    )
    retrained = fit_recommender(ratings.union(unrelated_rating).repartition(7))
    users = vectors_by_id(retrained.users.where("user_id != 3000000000"))
    assert_vectors_close(users, vectors_by_id(model.users))
    songs = vectors_by_id(retrained.songs.where("song_id >= 0"))
    assert_vectors_close(songs, vectors_by_id(model.songs))


def test_skewed_keys_are_split_across_blocks_without_changing_factors(
    spark, monkeypatch
):
    uniform_rows = [
        (u, s, 5 if u % 2 == s % 2 else 1) for u in range(40) for s in range(30)
    ]
    hot_song_rows = [(user, 0, 1 + user % 5) for user in range(1200)]
    hot_user_rows = [(0, song, 1 + song % 4) for song in range(1200)]
    train = spark.createDataFrame(
        uniform_rows + hot_song_rows + hot_user_rows, SCHEMAS["plays"]
    )
    settings = Settings(rank=3, max_iter=2, reg_param=0.1)
    baseline_model = fit_recommender(train, settings)
    original_outbox = BlockSolver._outbox

    def outbox_with_size_check(solver, pairs, *args):
        assert len(pairs) < 900
        return original_outbox(solver, pairs, *args)

    monkeypatch.setattr(BlockSolver, "_outbox", outbox_with_size_check)
    split_model = fit_recommender(train, settings, home_pairs=600)
    assert_vectors_close(
        vectors_by_id(split_model.users), vectors_by_id(baseline_model.users)
    )
    assert_vectors_close(
        vectors_by_id(split_model.songs), vectors_by_id(baseline_model.songs)
    )


def test_long_training_run_recovers_synthetic_preferences(spark):
    synthetic_ratings = [
        (u, s, 5 if u % 2 == s % 2 else 1) for u in range(60) for s in range(40)
    ]
    held_out = synthetic_ratings[::7]
    train, test = (
        spark.createDataFrame(rows, SCHEMAS["plays"])
        for rows in (sorted(set(synthetic_ratings) - set(held_out)), held_out)
    )
    errors = compute_holdout_error(
        fit_recommender(train, Settings(max_iter=7)), test
    ).first()
    assert errors.scored_rows == len(held_out)
    assert errors.rmse < 0.5 * errors.baseline_rmse


def test_prediction_is_dot_product_or_null_for_cold_start(spark, model):
    users = vectors_by_id(model.users)
    songs = vectors_by_id(model.songs)
    user, song = min(users), min(songs)
    rows = [
        (user, song, 1),
        (user, song, 1),
        (user, -1, 2),
        (-1, song, 3),
        (None, song, 4),
    ]
    predictions = predict_ratings(model, spark.createDataFrame(rows, SCHEMAS["plays"]))
    assert predictions.count() == len(rows)
    expected = (user, song, 1, pytest.approx(users[user] @ songs[song]))
    assert collect_sorted_rows(drop_cold_start(predictions)) == [expected] * 2


def test_save_load_round_trip_preserves_predictions(spark, model, ratings, tmp_path):
    model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.mean_rating) == (model.settings, model.mean_rating)
    assert collect_sorted_rows(predict_ratings(loaded, ratings)) == collect_sorted_rows(
        predict_ratings(model, ratings)
    )


def test_factors_cover_every_user_and_song_and_fit_the_ratings(
    spark, any_dir, data_dir
):
    ratings_pdf = plans.read_ratings(spark, any_dir).toPandas()
    factors = plans.recommender_factors(spark, any_dir).toPandas()
    factor_matrices = []
    for kind in ("user", "song"):
        factors_by_id = factors[factors.kind == kind].set_index("id")
        assert (
            factors_by_id.rating_count.to_dict()
            == ratings_pdf[f"{kind}_id"].value_counts().to_dict()
        )
        factor_matrices.append(
            np.array(
                factors_by_id.features[ratings_pdf[f"{kind}_id"]].tolist()
            ).reshape(len(ratings_pdf), 10)
        )
    errors = ratings_pdf.rating - (factor_matrices[0] * factor_matrices[1]).sum(axis=1)
    assert np.isfinite(errors).all()
    if any_dir == data_dir:
        assert np.sqrt((errors**2).mean()) < 0.6 * ratings_pdf.rating.std()


@pytest.mark.parametrize("rating", [0, -10_000, 2**31 - 1])
def test_extreme_ratings_produce_finite_factors(spark, rating):
    rows = [
        (user, song, rating if user < 2 else 3)
        for user in range(4)
        for song in range(3)
    ]
    fitted = fit_recommender(
        spark.createDataFrame(rows, SCHEMAS["plays"]), Settings(max_iter=2)
    )
    assert np.isfinite([row.features for row in fitted.factors().collect()]).all()


def test_training_history_matches_errors_computed_from_factors(spark, awkward_dir):
    ratings = plans.read_ratings(spark, awkward_dir)
    settings = Settings(max_iter=2)
    ratings_pdf = ratings.toPandas()
    expected = []
    pairs = weighted_pairs(ratings, settings)
    for iteration, factor_dfs in enumerate(
        alternate(pairs, settings, trace=True), start=1
    ):
        users, songs = (
            np.array([vectors[key] for key in keys])
            for vectors, keys in zip(
                map(vectors_by_id, factor_dfs),
                (ratings_pdf.user_id, ratings_pdf.song_id),
            )
        )
        mse = ((ratings_pdf.rating - (users * songs).sum(axis=1)) ** 2).mean()
        penalty = 0.01 * (users**2 + songs**2).sum(axis=1).mean()
        expected.append(
            pytest.approx((iteration, len(ratings_pdf), mse**0.5, mse + penalty))
        )
    assert collect_sorted_rows(compute_training_history(ratings, settings)) == expected


def test_training_converges(spark, data_dir):
    history = collect_sorted_rows(plans.recommender_convergence(spark, data_dir))
    iterations, _, errors, objectives = zip(*history)
    rating_stddev = (
        plans.read_ratings(spark, data_dir).agg(F.stddev("rating")).first()[0]
    )
    assert iterations == (1, 2, 3, 4, 5)
    assert list(objectives) == sorted(objectives, reverse=True)
    assert errors[-1] < min(errors[0], 0.6 * rating_stddev)


def test_empty_input_returns_empty_training_history(spark, empty_dir):
    assert collect_sorted_rows(plans.recommender_convergence(spark, empty_dir)) == []


def test_fold_in_matches_ridge_regression_on_known_songs(spark, model):
    songs = vectors_by_id(model.songs)
    original_factors = model.factors().toArrow()
    first_song, second_song = sorted(songs)[:2]
    eligible_rows = [(-5, first_song, 5), (-5, first_song, 4), (-5, second_song, 1)]
    ignored_rows = [
        (-5, -1, 3),
        (-6, -1, 3),
        (model.users.first().user_id, first_song, 1),
    ]
    new_users = fold_in_users(
        model, spark.createDataFrame(eligible_rows + ignored_rows, SCHEMAS["plays"])
    )
    design = np.array([songs[song] for _, song, _ in eligible_rows])
    expected = np.linalg.solve(
        design.T @ design + 0.03 * np.eye(10), design.T @ [5, 4, 1]
    )
    assert collect_sorted_rows(new_users) == [
        (-5, 3, pytest.approx(expected, abs=1e-5))
    ]
    assert_same_rows(model.factors(), original_factors)
