"""User and song statistics over the play history in the ``plays`` table."""

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import raters, songs
from playlens.operators.user_totals import UserTotals
from playlens.sources.tables import read_table
from playlens.storage.scratch import scratch_path


def user_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's play count and the count, sum and mean of their ratings."""
    return raters.with_avg_rating(
        raters.compute_user_rating_totals(read_table(spark, data_dir, "plays"))
    )


USER_RATING_TOTALS_SQL = """
SELECT user_id, count(*) AS play_count, count(rating) AS rating_count,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum, avg(rating) AS avg_rating
FROM plays WHERE user_id IS NOT NULL GROUP BY user_id
"""


def active_rater_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users with at least ten ratings by their mean rating."""
    averages = raters.compute_active_rater_averages(
        read_table(spark, data_dir, "plays")
    )
    return raters.rank_raters(averages).select(
        "user_id", "place", "rating_count", "avg_rating"
    )


ACTIVE_RATER_RANKING_SQL = """
SELECT user_id, row_number() OVER (ORDER BY sum(rating) / count(rating) DESC, user_id) AS place,
       count(rating) AS rating_count, avg(rating) AS avg_rating
FROM plays WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(rating) >= 10
"""


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, ratings and distinct listeners per song."""
    return songs.compute_song_activity(read_table(spark, data_dir, "plays"))


SONG_PLAY_COUNTS_SQL = """
SELECT song_id, count(*) AS play_count, count(rating) AS rating_count,
       count(DISTINCT user_id) AS listener_count
FROM plays GROUP BY song_id
"""


def song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs, including ties, with each song's share of plays."""
    return songs.build_song_chart(read_table(spark, data_dir, "plays"))


SONG_CHART_SQL = """
SELECT song_id, (rank() OVER (ORDER BY count(*) DESC))::INT AS place, count(*) AS play_count,
       count(*) / sum(count(*)) OVER () AS play_share
FROM plays WHERE song_id IS NOT NULL GROUP BY song_id QUALIFY place <= 100
"""


def top_rated_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs by mean rating among those with at least ten ratings."""
    return songs.get_top_rated_songs(read_table(spark, data_dir, "plays"))


TOP_RATED_SONGS_SQL = """
SELECT song_id,
       (row_number() OVER (ORDER BY sum(rating) / count(rating) DESC, song_id))::INT AS place,
       count(rating) AS rating_count, avg(rating) AS avg_rating
FROM plays WHERE song_id IS NOT NULL
GROUP BY song_id HAVING count(rating) >= 10 QUALIFY place <= 100
"""


def user_most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most played songs, including ties."""
    return songs.get_most_played_songs_per_user(read_table(spark, data_dir, "plays"))


USER_MOST_PLAYED_SONGS_SQL = """
SELECT user_id, song_id, count(*) AS play_count,
       (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS user_play_count
FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY user_id, song_id QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC) = 1
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating values, since the scale is not declared or validated."""
    return raters.compute_rating_distribution(read_table(spark, data_dir, "plays"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS play_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT song_id) AS song_count, count(*) / sum(count(*)) OVER () AS play_share
FROM plays GROUP BY rating
"""


def user_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-user totals from ``plays``, merge in ``play_feed`` and return the result."""
    totals = UserTotals(spark, scratch_path(spark, "user-totals"))
    totals.create(read_table(spark, data_dir, "plays"))
    totals.merge(read_table(spark, data_dir, "play_feed"))
    return totals.read()


USER_TOTALS_MERGE_SQL = """
SELECT user_id, count(*) AS play_count, count(rating) AS rating_count,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum, avg(rating) AS avg_rating,
       CASE WHEN bool_and(fed) THEN 'inserted' WHEN bool_or(fed) THEN 'updated' ELSE 'kept' END
           AS action
FROM (SELECT user_id, rating, false AS fed FROM plays
      UNION ALL SELECT user_id, rating, true FROM (SELECT DISTINCT * FROM play_feed))
WHERE user_id IS NOT NULL GROUP BY user_id
"""
