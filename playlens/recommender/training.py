"""Recommender training. Ratings are ``(user_id, song_id, rating)`` rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.recommender.least_squares import (
    PAIRS_PER_BLOCK,
    alternate,
    refit,
    weighted_pairs,
    compute_rating_weights,
)
from playlens.recommender.model import (
    PAIR_KEY,
    FactorModel,
    Settings,
    filter_complete_ratings,
)
from playlens.storage.scratch import materialize, release


def _prepare_ratings(ratings: DataFrame, stored: bool) -> DataFrame:
    complete_ratings = filter_complete_ratings(ratings).select(*PAIR_KEY, "rating")
    return complete_ratings if stored else materialize(complete_ratings)


def fit_recommender(
    ratings: DataFrame,
    settings: Settings = Settings(),
    home_pairs: int = PAIRS_PER_BLOCK,
    cores: int | None = None,
    stored: bool = False,
) -> FactorModel:
    """Fit an alternating least squares (ALS) model, dropping null rows and keeping duplicates.

    The factors depend on the ratings and the settings, not on partitioning or cluster size. When
    running fits concurrently, set ``cores`` to this fit's share to reduce shuffling. Ratings are
    read several times, so they are materialized first. Set ``stored`` to skip that step if they
    come from persisted tables and are identical on every read.
    """
    ratings = _prepare_ratings(ratings, stored)
    pairs = compute_rating_weights(ratings, settings)
    rating_sum = F.sum("weight" if settings.implicit else "target")
    count, mean = pairs.agg(
        F.sum("rating_count"), rating_sum / F.sum("rating_count")
    ).first()
    [factors] = alternate(pairs, settings, home_pairs=home_pairs, cores=cores)
    release(ratings)
    users, songs = (df.select(key, "features") for key, df in zip(PAIR_KEY, factors))
    return FactorModel(users, songs, settings, count or 0, mean)


def fit_from_play_counts(
    counts: DataFrame, settings: Settings = Settings()
) -> FactorModel:
    """Fit an implicit-feedback model on ``play_count`` per user and song, including unrated plays.

    Confidence grows with the logarithm of the count, so a heavily repeated song does not dominate.
    """
    implicit_ratings = counts.select(*PAIR_KEY, F.log1p("play_count").alias("rating"))
    return fit_recommender(implicit_ratings, replace(settings, implicit=True))


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, rating_count, features)`` for new users from their ratings of known songs.

    Runs one least-squares step against the song factors without modifying the model.
    """
    # Existing users account for most ratings, so filter them out before aggregating.
    ratings = filter_complete_ratings(ratings).select(*PAIR_KEY, "rating")
    new_ratings = materialize(ratings.join(model.users, "user_id", "left_anti"))
    fitted = refit(
        "user_id",
        weighted_pairs(new_ratings, model.settings),
        model.songs,
        model.settings,
    )
    new_users = materialize(fitted.select("user_id", "rating_count", "features"))
    release(new_ratings)
    return new_users


def compute_training_history(
    ratings: DataFrame, settings: Settings = Settings(), stored: bool = False
) -> DataFrame:
    """Train once and return ``(iteration, rating_count, train_rmse, objective)`` per iteration.

    ``objective`` is the training loss: squared error plus regularization penalty, per rating.
    ``stored`` skips materializing the ratings, as in ``fit_recommender``.
    """
    ratings = _prepare_ratings(ratings, stored)
    [(users, songs)] = alternate(
        compute_rating_weights(ratings, settings), settings, tally=True
    )
    release(ratings)
    count = F.sum("rating_count")
    error = F.sum("squared_error")
    return (
        users.withColumnRenamed("user_id", "iteration")
        .unionByName(
            songs.selectExpr("song_id AS iteration", "penalty"),
            allowMissingColumns=True,
        )
        .groupBy(F.col("iteration").cast("int").alias("iteration"))
        .agg(
            count.alias("rating_count"),
            F.sqrt(error / count).alias("train_rmse"),
            ((error + F.sum("penalty")) / count).alias("objective"),
        )
    )
