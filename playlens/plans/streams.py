"""Queries that backfill a streaming job from a stored table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from playlens.plans.images import RGB_IMAGES_SQL
from playlens.plans.play_log import LOG_READINGS_SQL
from playlens.plans.training import train_and_reload_model
from playlens.sources.tables import SCHEMAS, read_table, table_path
from playlens.storage.scratch import scratch_path
from playlens.streaming import ingest, play_feed
from playlens.streaming.job import StreamJob

_DEDUPLICATED_FEED_SQL = "(SELECT DISTINCT * FROM play_feed)"


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    return job.backfill(table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_play_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play logs and count blank, accepted and quarantined lines per file."""
    job = ingest.LogIngest(spark, scratch_path(spark, "log-ingest"))
    return _backfill(job, data_dir, "play_lines")


STREAM_PLAY_LOG_INGEST_SQL = f"""
WITH {LOG_READINGS_SQL}
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT filled) AS blank_count,
       count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (filled AND NOT accepted) AS quarantined_count,
       count(rating) FILTER (accepted) AS rated_count,
       coalesce(sum(rating) FILTER (accepted), 0)::BIGINT AS rating_sum
FROM (SELECT *, user_id IS NOT NULL AND song_id IS NOT NULL AS accepted FROM readings)
GROUP BY file_name
"""


def stream_song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-song play counts and flag the most played songs."""
    job = play_feed.SongPlayCounts(spark, scratch_path(spark, "song-counts"))
    return _backfill(job, data_dir, "play_feed")


STREAM_SONG_PLAY_COUNTS_SQL = f"""
SELECT song_id, count(*) AS play_count, count(*) = max(count(*)) OVER () AS most_played
FROM {_DEDUPLICATED_FEED_SQL} WHERE song_id IS NOT NULL GROUP BY song_id
"""


def stream_top_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each active rater's mean rating and flag the top rater."""
    job = play_feed.RaterTotals(spark, scratch_path(spark, "rater-totals"))
    return _backfill(job, data_dir, "play_feed")


STREAM_TOP_RATER_SQL = f"""
SELECT user_id, count(rating) AS rating_count, sum(rating)::BIGINT AS rating_sum,
       avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY sum(rating) / count(rating) DESC, user_id) = 1 AS top_rater
FROM {_DEDUPLICATED_FEED_SQL} WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(rating) >= 10
"""


def stream_daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most played songs per day, accounting for late-arriving plays."""
    job = play_feed.DailyChart(spark, scratch_path(spark, "daily-chart"))
    return _backfill(job, data_dir, "play_feed")


STREAM_DAILY_SONG_CHART_SQL = f"""
SELECT play_date, song_id,
       (rank() OVER (PARTITION BY play_date ORDER BY count(*) DESC))::INT AS place,
       count(*) AS play_count
FROM (SELECT song_id, make_timestamp(epoch_us(played_at))::DATE AS play_date FROM {_DEDUPLICATED_FEED_SQL})
WHERE song_id IS NOT NULL AND play_date IS NOT NULL GROUP BY 1, 2 QUALIFY place <= 10
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user-song pair for the next training run."""
    job = play_feed.LatestRatings(spark, scratch_path(spark, "latest-ratings"))
    return _backfill(job, data_dir, "play_feed")


STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, song_id, rating, played_at, play_id
FROM play_feed WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, song_id ORDER BY played_at DESC NULLS LAST, play_id DESC) = 1
"""


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily error and coverage on new ratings to decide when to retrain."""
    model = train_and_reload_model(spark, data_dir)
    job = play_feed.PredictionError(
        spark, scratch_path(spark, "prediction-error"), model
    )
    return _backfill(job, data_dir, "play_feed")


def stream_image_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled RGB sample for each catalog record with a valid bitmap in the stream."""
    catalog = read_table(spark, data_dir, "catalog_rows")
    job = ingest.SampleIngest(spark, scratch_path(spark, "samples"), catalog)
    return _backfill(job, data_dir, "image_bitmaps")


STREAM_IMAGE_SAMPLES_SQL = f"""
WITH {RGB_IMAGES_SQL}
SELECT row_id, split, image_id, article_type_id AS target, height, width,
       list_sum(bytes[1:-1:3])::BIGINT AS red_sum, list_sum(bytes[2:-1:3])::BIGINT AS green_sum,
       list_sum(bytes[3:-1:3])::BIGINT AS blue_sum
FROM catalog_rows JOIN rgb_forms USING (image_id)
"""
