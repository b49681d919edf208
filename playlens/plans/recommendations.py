"""Queries that train the recommender on ``plays`` and generate ranked recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.deliveries import deduplicate_plays
from playlens.operators.songs import count_plays_by_user_and_song
from playlens.operators.splits import train_test_split
from playlens.plans.training import read_ratings
from playlens.recommender import serving, training
from playlens.recommender.evaluation import (
    compute_exposure_by_popularity,
    flag_held_out,
)
from playlens.recommender.model import PAIR_KEY, FactorModel, filter_complete_ratings
from playlens.recommender.training import fit_from_play_counts, fold_in_users
from playlens.sources.tables import read_table
from playlens.storage.scratch import scratch_path, write_table

# These queries all train on a stored table, so the input does not need to be materialized again.
fit_recommender = partial(training.fit_recommender, stored=True)


def _fit_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return fit_recommender(read_ratings(spark, data_dir))


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten songs for each distinct known user in ``listener_requests``."""
    requests = read_table(spark, data_dir, "listener_requests")
    return serving.serve_requests(_fit_model(spark, data_dir), requests)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten songs per request, falling back to the most played songs for unknown users."""
    requests = read_table(spark, data_dir, "listener_requests")
    plays = read_table(spark, data_dir, "plays")
    return serving.serve_requests_with_fallback(
        _fit_model(spark, data_dir), requests, plays
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten songs for each known user to a table and return it."""
    recs = serving.recommend(_fit_model(spark, data_dir))
    return write_table(recs, scratch_path(spark, "recommendations"))


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten songs for each known user by scoring only likely candidates."""
    return serving.recommend_approximately(_fit_model(spark, data_dir))


def recommend_unheard_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten songs for each known user, excluding songs they have already played."""
    return serving.recommend(
        _fit_model(spark, data_dir), heard=read_table(spark, data_dir, "plays")
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation exposure by song rating count to check for popularity bias."""
    return compute_exposure_by_popularity(
        serving.recommend(_fit_model(spark, data_dir)), read_ratings(spark, data_dir)
    )


def song_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest predicted rating for each known song."""
    return serving.recommend_users_for_songs(_fit_model(spark, data_dir))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among songs with at least ten ratings, find the ten most similar to each by latent factors."""
    return serving.find_similar_songs(
        _fit_model(spark, data_dir), read_ratings(spark, data_dir)
    )


def play_count_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new songs per user from play counts alone and flag those in the test set."""
    train, test = train_test_split(
        count_plays_by_user_and_song(read_table(spark, data_dir, "plays")), key=PAIR_KEY
    )
    return flag_held_out(
        serving.recommend(fit_from_play_counts(train), heard=train), test
    )


def new_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users' ``play_feed`` ratings and recommend ten songs each, without retraining."""
    model = _fit_model(spark, data_dir)
    feed_ratings = filter_complete_ratings(read_table(spark, data_dir, "play_feed"))
    new_users = fold_in_users(
        model, deduplicate_plays(feed_ratings, *PAIR_KEY, "rating")
    )
    ratings_used = F.col("rating_count").alias("ratings_used")
    recs = serving.recommend_top_songs(new_users, model.songs).join(
        new_users, "user_id"
    )
    return recs.select("user_id", "place", ratings_used, "song_id", "score")
