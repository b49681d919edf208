"""Song play counts and rankings. Every row counts as one play, even if unrated or repeated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordering import top_k_per_group, top_k_with_ties
from playlens.operators.raters import MIN_RATINGS, filter_rated_plays
from playlens.storage.scratch import materialize


def filter_plays_with_song(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null ``song_id``."""
    return plays.filter(F.col("song_id").isNotNull())


def filter_plays_with_user_and_song(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null ``user_id`` and ``song_id``."""
    return filter_plays_with_song(plays).filter(F.col("user_id").isNotNull())


def count_plays_by_song(plays: DataFrame) -> DataFrame:
    """Return ``(song_id, play_count)``; plays with a null ``song_id`` form one group."""
    return plays.groupBy("song_id").agg(F.count("*").alias("play_count"))


def count_plays_by_user_and_song(plays: DataFrame) -> DataFrame:
    """Return ``(user_id, song_id, play_count)`` for each user-song pair in ``plays``."""
    pairs = filter_plays_with_user_and_song(plays).groupBy("user_id", "song_id")
    return pairs.agg(F.count("*").alias("play_count"))


def compute_song_activity(plays: DataFrame) -> DataFrame:
    """Count plays, ratings and exact distinct listeners per song.

    Spark shuffles the distinct count by song *and* user, so popular songs do not cause skew.
    """
    return plays.groupBy("song_id").agg(
        F.count("*").alias("play_count"),
        F.count("rating").alias("rating_count"),
        F.count_distinct("user_id").alias("listener_count"),
    )


def max_play_count(counts: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``play_count``."""
    return counts.agg(F.max("play_count").alias("max_play_count"))


def flag_most_played(counts: DataFrame) -> DataFrame:
    """Add a ``most_played`` flag that is true for every song with the maximum play count."""
    return counts.withColumn(
        "most_played", F.col("play_count") == max_play_count(counts).scalar()
    )


def get_most_played_songs(plays: DataFrame) -> DataFrame:
    """Return all songs tied for the maximum play count. Both join sides reuse one shuffle."""
    counts = count_plays_by_song(plays)
    max_count = F.broadcast(max_play_count(counts))
    return counts.join(
        max_count, F.col("play_count") == F.col("max_play_count"), "left_semi"
    )


def build_song_chart(plays: DataFrame, size: int = 100) -> DataFrame:
    """Return the top ``size`` songs by play count, including ties, with their share of plays."""
    counts = materialize(count_plays_by_song(filter_plays_with_song(plays)))
    share = F.col("play_count") / counts.agg(F.sum("play_count")).scalar()
    return top_k_with_ties(counts, size, "play_count").select(
        "song_id", "place", "play_count", share.alias("play_share")
    )


def get_top_rated_songs(
    plays: DataFrame, size: int = 100, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top ``size`` songs by average rating; ties go to the smaller id.

    Songs with fewer than ``min_ratings`` ratings are excluded.
    """
    averages = (
        filter_rated_plays(filter_plays_with_song(plays))
        .groupBy("song_id")
        .agg(
            F.count("*").alias("rating_count"),
            (F.sum("rating") / F.count("*")).alias("avg_rating"),
        )
        .filter(F.col("rating_count") >= min_ratings)
    )
    return top_k_per_group(averages, size, [F.desc("avg_rating"), "song_id"]).select(
        "song_id", "place", "rating_count", "avg_rating"
    )


def get_most_played_songs_per_user(plays: DataFrame) -> DataFrame:
    """Return each user's most played songs, including ties, with the user's total play count.

    Uses an aggregate and a join because a window would put all of a user's songs in one task.
    """
    pair_counts = materialize(count_plays_by_user_and_song(plays))
    user_stats = pair_counts.groupBy("user_id").agg(
        F.max("play_count").alias("play_count"),
        F.sum("play_count").alias("user_play_count"),
    )
    return pair_counts.join(materialize(user_stats), ["user_id", "play_count"]).select(
        "user_id", "song_id", "play_count", "user_play_count"
    )
