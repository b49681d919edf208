"""Queries that split the ratings in ``plays`` and train and evaluate models on them."""

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs.retraining import retrain
from playlens.operators.raters import filter_rated_plays
from playlens.operators.splits import train_test_split, assign_split
from playlens.recommender import baselines, evaluation, selection
from playlens.recommender.model import (
    PAIR_KEY,
    FactorModel,
    filter_complete_ratings,
    drop_cold_start,
    predict_ratings,
    count_ratings,
    union_users_and_songs,
)
from playlens.recommender.training import compute_training_history, fit_recommender
from playlens.sources.tables import read_table
from playlens.storage.scratch import scratch_path

_KEYED_SPLIT_SQL = """
sided AS (
    SELECT *, if(('0x' || md5('42:' || user_id || ':' || song_id)[:8])::BIGINT % 100 < 80,
                 'train', 'test') AS side
    FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test')
"""


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``plays`` with a non-null user, song and rating."""
    return filter_complete_ratings(read_table(spark, data_dir, "plays"))


def train_and_reload_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Train a model on all ratings, save it and reload it as a downstream job would."""
    model_path = scratch_path(spark, "model")
    fit_recommender(read_ratings(spark, data_dir), stored=True).save(model_path)
    return FactorModel.load(spark, model_path)


def _split_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(read_ratings(spark, data_dir), key=PAIR_KEY)


def ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each rated play a split in ``side``: about 80% train and 20% test."""
    return assign_split(filter_rated_plays(read_table(spark, data_dir, "plays")))


def ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic split in ``side``, shared by all ratings of a user-song pair."""
    return assign_split(read_ratings(spark, data_dir), key=PAIR_KEY)


RATINGS_KEYED_SPLIT_SQL = f"WITH {_KEYED_SPLIT_SQL} SELECT * FROM sided"


def recommender_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's latent factors and the rating count for each user and song."""
    rating_counts = count_ratings(read_ratings(spark, data_dir))
    return rating_counts.join(
        train_and_reload_model(spark, data_dir).factors(), ["kind", "id"]
    )


def recommender_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved model to one retrained with ``play_feed`` and keep the better model."""
    history = read_ratings(spark, data_dir)
    model_path = scratch_path(spark, "model")
    fit_recommender(history, stored=True).save(model_path)
    return retrain(
        model_path, history, read_table(spark, data_dir, "play_feed"), stored=True
    )


def recommender_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training error and objective per iteration to check if five iterations suffice."""
    return compute_training_history(read_ratings(spark, data_dir), stored=True)


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted mean ratings for users and songs, separating user bias from song quality."""
    return union_users_and_songs(
        *baselines.fit_bias_model(read_ratings(spark, data_dir))
    )


_BIAS_ITERATION_SQL = """
songs{now} AS (
    SELECT song_id, count(*) AS n, sum(centred - shift) / (1.01 * count(*)) AS shift
    FROM centred JOIN users{before} USING (user_id) GROUP BY song_id),
users{now} AS (
    SELECT user_id, count(*) AS n, sum(centred - shift) / (1.01 * count(*)) AS shift
    FROM centred JOIN songs{now} USING (song_id) GROUP BY user_id)
"""
RATING_BIAS_MODEL_SQL = f"""
WITH {_KEYED_SPLIT_SQL},
overall AS (SELECT avg(rating) FROM sided),
centred AS (SELECT user_id, song_id, rating - (FROM overall) AS centred FROM sided),
users0 AS (SELECT DISTINCT user_id, 0 AS shift FROM sided),
{",".join(_BIAS_ITERATION_SQL.format(now=i + 1, before=i) for i in range(5))}
SELECT 'user' AS kind, user_id AS id, n AS rating_count, (FROM overall) + shift AS adjusted_rating
FROM users5
UNION ALL SELECT 'song', song_id, n, (FROM overall) + shift FROM songs5
"""


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error by rank and regularisation; save the best model and its settings."""
    validation_errors, best_model = selection.tune(read_ratings(spark, data_dir))
    best_model.save(scratch_path(spark, "best-model"))
    return validation_errors


def recommender_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to show how hold-out error varies across folds."""
    return selection.cross_validate(read_ratings(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out ratings with their predictions, excluding cold-start users and songs."""
    train, test = _split_holdout(spark, data_dir)
    return drop_cold_start(predict_ratings(fit_recommender(train, stored=True), test))


def holdout_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings by cold-start status; unseen users and songs cannot be scored."""
    return evaluation.summarize_cold_start(*_split_holdout(spark, data_dir))


HOLDOUT_COLD_START_SQL = f"""
WITH {_KEYED_SPLIT_SQL}
SELECT if(user_id IN (SELECT user_id FROM train),
          if(song_id IN (SELECT song_id FROM train), 'scored', 'new_song'),
          if(song_id IN (SELECT song_id FROM train), 'new_user', 'new_both')) AS status,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT song_id) AS song_count
FROM test GROUP BY 1
"""


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out RMSE, overall and by the user's number of training ratings."""
    train, test = _split_holdout(spark, data_dir)
    return evaluation.compute_error_by_activity(
        fit_recommender(train, stored=True), train, test
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out RMSE for the mean-rating baselines the recommender should outperform."""
    return baselines.evaluate_mean_baselines(*_split_holdout(spark, data_dir))


BASELINE_RMSE_SQL = f"""
WITH {_KEYED_SPLIT_SQL},
errors AS (
    SELECT rating - (SELECT avg(rating) FROM train) AS g, rating - by_user AS u,
           rating - by_song AS s
    FROM test
    JOIN (SELECT user_id, avg(rating) AS by_user FROM train GROUP BY 1) USING (user_id)
    JOIN (SELECT song_id, avg(rating) AS by_song FROM train GROUP BY 1) USING (song_id))
SELECT unnest(['global_mean', 'user_mean', 'song_mean']) AS predictor, count(*) AS scored_rows,
       sqrt(unnest([avg(g * g), avg(u * u), avg(s * s)])) AS rmse
FROM errors
"""


def recommender_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-ten ranking metrics on held-out songs for the model and a popularity baseline."""
    train, test = _split_holdout(spark, data_dir)
    return evaluation.compute_ranking_metrics(fit_recommender(train), train, test)
