"""The trained recommender: user and song factor tables whose dot product predicts a rating."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.vectors import dot
from playlens.storage.files import list_names_descending
from playlens.storage.scratch import literal_table

PAIR_KEY = ("user_id", "song_id")


def filter_complete_ratings(plays: DataFrame) -> DataFrame:
    """Return the plays usable for training: those with a non-null user, song and rating."""
    has_user, has_song, has_rating = (
        F.col(name).isNotNull() for name in (*PAIR_KEY, "rating")
    )
    return plays.filter(has_user & has_song & has_rating)


def union_users_and_songs(users: DataFrame, songs: DataFrame) -> DataFrame:
    """Union user and song rows into one DataFrame keyed by ``kind`` and ``id``."""
    tagged_dfs = [
        df.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(f"{kind}_id", "id")
        for kind, df in (("user", users), ("song", songs))
    ]
    return DataFrame.unionByName(*tagged_dfs)


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, rating_count)`` for every user and song."""
    return union_users_and_songs(
        *[
            ratings.groupBy(key).agg(F.count("*").alias("rating_count"))
            for key in PAIR_KEY
        ]
    )


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters. ``reg_param`` is scaled by each user's and song's rating count.

    With ``implicit``, a rating is the confidence that the user likes the song rather than a value
    to predict, and every unobserved pair is treated as a low-confidence negative.
    """

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    implicit: bool = False
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0:
            raise ValueError(f"rank, max_iter and reg_param must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """Materialized ``(user_id, features)`` and ``(song_id, features)``, with training metadata."""

    users: DataFrame
    songs: DataFrame
    settings: Settings
    rating_count: int
    mean_rating: float | None

    def factors(self) -> DataFrame:
        """Return ``(kind, id, features)`` for every known user and song."""
        return union_users_and_songs(self.users, self.songs)

    def save(self, path: str) -> None:
        """Write the model to a new directory. Metadata is written last, as a commit marker."""
        self.users.write.parquet(f"{path}/users")
        self.songs.write.parquet(f"{path}/songs")
        metadata = {
            "settings": asdict(self.settings),
            "rating_count": self.rating_count,
            "mean_rating": self.mean_rating,
        }
        metadata_df = literal_table(
            self.users.sparkSession, [(json.dumps(metadata),)], "value string"
        )
        metadata_df.write.text(f"{path}/description")

    def save_over(self, path: str) -> None:
        """Save this model as the next revision of the model at ``path``.

        Earlier revisions are kept, so running readers are unaffected and a failed write is safe.
        """
        latest = next(
            list_names_descending(self.users.sparkSession, f"{path}/revision-*"),
            "revision-0",
        )
        self.save(f"{path}/revision-{int(latest.rpartition('-')[2]) + 1:06d}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the latest complete revision of a saved model. Factors are read lazily."""
        revisions = (
            f"{path}/{name}"
            for name in list_names_descending(spark, f"{path}/revision-*")
        )
        committed = (
            r
            for r in revisions
            if any(list_names_descending(spark, f"{r}/description/part*"))
        )
        path = next(committed, path)
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)
        users, songs = (
            spark.read.schema(f"{kind}_id bigint, features array<float>").parquet(
                f"{path}/{kind}s"
            )
            for kind in ("user", "song")
        )
        return cls(users, songs, Settings(**metadata.pop("settings")), **metadata)


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add an unclipped ``prediction`` column, null where the model lacks the user or the song."""
    return (
        pairs.join(
            model.users.withColumnRenamed("features", "_user"), "user_id", "left"
        )
        .join(model.songs.withColumnRenamed("features", "_song"), "song_id", "left")
        .select(
            *pairs.columns,
            dot("_user", "_song", model.settings.rank).alias("prediction"),
        )
    )


def drop_cold_start(predictions: DataFrame) -> DataFrame:
    """Drop the rows whose user or song did not occur in training."""
    return predictions.filter(F.col("prediction").isNotNull())
