"""Streaming jobs that incrementally update tables from play events.

Events may be out of order, duplicated or arbitrarily late, so no watermark is used. The
micro-batch ID is stored as the table version, which makes batch retries idempotent.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlens.functions.keys import utc_date
from playlens.operators import raters, songs
from playlens.operators.deliveries import deduplicate_plays
from playlens.operators.ordering import top_k_per_group, top_k_with_ties
from playlens.recommender.model import (
    PAIR_KEY,
    FactorModel,
    filter_complete_ratings,
    predict_ratings,
)
from playlens.storage.keyed_table import KeyedTable
from playlens.storage.scratch import stored_briefly
from playlens.streaming.job import StreamJob


class FeedJob(StreamJob):
    """Base job that derives updates from a play stream and writes each micro-batch to a table."""

    schema: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = KeyedTable(
            spark, self.table_path, self.schema, self.key, self.precedence
        )

    @abstractmethod
    def updates(self, plays_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Upsert one micro-batch of updates into the table."""
        self.table.upsert(batch_df, version)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.updates(stream_df).writeStream.outputMode("update")
        return writer.foreachBatch(self._apply_once)

    def result(self) -> DataFrame:
        return self.table.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.table.version()
        if batch_id > version:
            self.apply(batch_df, batch_id)
        elif batch_id == version:
            # This batch was committed to the table before a crash; replay it to update stream state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.checkpoint_path} does not belong to {self.table_path}"
            )


class SongPlayCounts(FeedJob):
    """Maintains ``play_count`` per song and flags the ``most_played`` songs."""

    schema = "song_id bigint, play_count bigint"
    key = ("song_id",)

    def updates(self, plays_df: DataFrame) -> DataFrame:
        return songs.count_plays_by_song(
            deduplicate_plays(songs.filter_plays_with_song(plays_df), "song_id")
        )

    def result(self) -> DataFrame:
        return songs.flag_most_played(self.table.read())


class RaterTotals(FeedJob):
    """Maintains rating totals per user; the result lists active raters and flags the ``top_rater``."""

    schema = "user_id bigint, rating_count bigint, rating_sum bigint"
    key = ("user_id",)

    def updates(self, plays_df: DataFrame) -> DataFrame:
        ratings_df = deduplicate_plays(
            raters.filter_rated_plays(plays_df), "user_id", "rating"
        )
        return raters.compute_user_rating_totals(ratings_df).drop("play_count")

    def result(self) -> DataFrame:
        avg_ratings_df = raters.with_avg_rating(
            raters.filter_active_raters(self.table.read())
        )
        top_rater_id = raters.top_rater(avg_ratings_df).select("user_id").scalar()
        return avg_ratings_df.withColumn("top_rater", F.col("user_id") == top_rater_id)


class DailyChart(FeedJob):
    """Maintains the top songs per UTC day, including ties, and re-ranks when late events arrive."""

    schema = "play_date date, song_id bigint, place int, play_count bigint"
    key = ("play_date", "song_id")

    def __init__(self, spark: SparkSession, base_dir: str, size: int = 10):
        super().__init__(spark, base_dir)
        self.size = size

    def updates(self, plays_df: DataFrame) -> DataFrame:
        timestamped_df = songs.filter_plays_with_song(plays_df).filter(
            F.col("played_at").isNotNull()
        )
        deduplicated_df = deduplicate_plays(timestamped_df, "song_id", "played_at")
        by_date_and_song = deduplicated_df.groupBy(
            utc_date("played_at").alias("play_date"), "song_id"
        )
        return by_date_and_song.agg(F.count("*").alias("play_count"))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Re-rank charted and updated songs. Counts never decrease, so no other song can qualify."""
        # The ranking reads its input twice; materialize it so the stateful operators run only once.
        with stored_briefly(batch_df, self.spark) as updates_df:
            candidates_df = (
                updates_df.unionByName(self.table.read().drop("place"))
                .groupBy(*self.key)
                .agg(F.max("play_count").alias("play_count"))
            )
            chart_df = top_k_with_ties(
                candidates_df, self.size, "play_count", within=["play_date"]
            )
            self.table.replace(chart_df, version)


class LatestRatings(FeedJob):
    """Maintains the latest rating per user and song, by ``played_at`` (nulls oldest), then ``play_id``.

    The table's precedence columns resolve late and duplicate events, so the stream is stateless.
    """

    schema = "user_id bigint, song_id bigint, rating int, played_at timestamp, play_id bigint"
    key = PAIR_KEY
    precedence = ("played_at", "play_id")

    def updates(self, plays_df: DataFrame) -> DataFrame:
        return filter_complete_ratings(plays_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        latest_first = [F.desc_nulls_last(column) for column in self.precedence]
        self.table.upsert(
            top_k_per_group(batch_df, 1, latest_first, within=self.key), version
        )


class PredictionError(FeedJob):
    """Tracks a model's prediction coverage and RMSE on incoming ratings per UTC day."""

    schema = (
        "play_date date, rated_rows bigint, scored_rows bigint, "
        "baseline_squares double, model_squares double"
    )
    key = ("play_date",)

    def __init__(self, spark: SparkSession, base_dir: str, model: FactorModel):
        super().__init__(spark, base_dir)
        self.model = model

    def updates(self, plays_df: DataFrame) -> DataFrame:
        timestamped_df = filter_complete_ratings(plays_df).filter(
            F.col("played_at").isNotNull()
        )
        play_date = utc_date("played_at").alias("play_date")
        return deduplicate_plays(
            timestamped_df, *PAIR_KEY, "rating", "played_at"
        ).select(play_date, *PAIR_KEY, "rating")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # AQE is off in a stateful stream's own session, so it cannot handle join skew from popular songs.
        with stored_briefly(batch_df, self.spark) as ratings_df:
            increments_df = self._additions(ratings_df)
            sum_exprs = [
                F.sum(name).alias(name)
                for name in increments_df.drop("play_date").columns
            ]
            daily_totals_df = (
                increments_df.unionByName(self.table.read())
                .groupBy("play_date")
                .agg(*sum_exprs)
            )
            self.table.replace(daily_totals_df, version)

    def _additions(self, ratings_df: DataFrame) -> DataFrame:
        rating = F.col("rating").cast("double")
        is_scored = F.col("prediction").isNotNull()
        return predict_ratings(self.model, ratings_df).select(
            "play_date",
            F.lit(1).alias("rated_rows"),
            is_scored.cast("int").alias("scored_rows"),
            F.when(is_scored, (rating - self.model.mean_rating) ** 2).alias(
                "baseline_squares"
            ),
            ((rating - F.col("prediction")) ** 2).alias("model_squares"),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "play_date",
            "rated_rows",
            "scored_rows",
            F.sqrt(F.try_divide("baseline_squares", "scored_rows")).alias(
                "baseline_rmse"
            ),
            F.sqrt(F.try_divide("model_squares", "scored_rows")).alias("rmse"),
        )
