"""Approximate statistics over ``plays`` using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import sketches
from playlens.sources.tables import read_table
from playlens.storage.scratch import scratch_path


def approx_log_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, songs and user-song pairs to size a recommender before training."""
    return sketches.estimate_log_cardinalities(read_table(spark, data_dir, "plays"))


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per song from stored sketches updated with ``play_feed``."""
    listener_sketches = sketches.ListenerSketches(
        spark, scratch_path(spark, "listeners")
    )
    listener_sketches.add(read_table(spark, data_dir, "plays"))
    listener_sketches.add(read_table(spark, data_dir, "play_feed"))
    return listener_sketches.estimates()


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.5% of all plays (heavy hitters) without counting every song."""
    return sketches.find_frequent_songs(read_table(spark, data_dir, "plays"))


def approx_rater_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-user rating counts and means to assess the ten-rating threshold."""
    return sketches.estimate_rater_quantiles(read_table(spark, data_dir, "plays"))
