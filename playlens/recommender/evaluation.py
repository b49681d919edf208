"""Evaluation metrics for a recommender model on held-out ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.recommender.model import (
    PAIR_KEY,
    FactorModel,
    drop_cold_start,
    predict_ratings,
)
from playlens.recommender.serving import NUM_RECOMMENDATIONS, recommend_top_songs
from playlens.storage.scratch import materialize, materialize_all

# Minimum number of training ratings for a user to count as a medium or a heavy rater.
MEDIUM_RATER, HEAVY_RATER = 10, 100


def root_mean_square_error(prediction: Column) -> Column:
    """Return an RMSE aggregate over rows with a non-null ``prediction``; null if there are none."""
    error = F.col("rating") - prediction
    return F.sqrt(F.avg(error * error))


def rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``rmse`` of ``prediction`` against ``rating``."""
    return predictions.agg(root_mean_square_error(F.col("prediction")).alias("rmse"))


def _build_error_metrics(model: FactorModel, condition: Column) -> list[Column]:
    mean = F.lit(model.mean_rating).cast("double")
    return [
        F.count_if(condition).alias("scored_rows"),
        root_mean_square_error(F.when(condition, mean)).alias("baseline_rmse"),
        root_mean_square_error(F.when(condition, F.col("prediction"))).alias("rmse"),
    ]


def compute_holdout_error(model: FactorModel, test: DataFrame) -> DataFrame:
    """Return one row with ``scored_rows``, ``baseline_rmse`` and the model's ``rmse``.

    Cold-start rows are excluded. The baseline always predicts the mean training rating.
    """
    return drop_cold_start(predict_ratings(model, test)).agg(
        *_build_error_metrics(model, F.lit(True))
    )


def compute_overall_error(model: FactorModel, test: DataFrame) -> DataFrame:
    """Return ``test_rows``, the ``compute_holdout_error`` metrics and ``overall_rmse``.

    ``overall_rmse`` falls back to the mean training rating for cold-start rows.
    """
    prediction_or_mean = F.coalesce(
        "prediction", F.lit(model.mean_rating).cast("double")
    )
    return predict_ratings(model, test).agg(
        F.count("*").alias("test_rows"),
        *_build_error_metrics(model, F.col("prediction").isNotNull()),
        root_mean_square_error(prediction_or_mean).alias("overall_rmse"),
    )


def compute_error_by_activity(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute the holdout error for ``all``, ``light``, ``medium`` and ``heavy`` raters."""
    rating_count = F.col("count")
    segments = {
        "all": F.lit(True),
        "light": rating_count < MEDIUM_RATER,
        "medium": rating_count.between(MEDIUM_RATER, HEAVY_RATER - 1),
        "heavy": rating_count >= HEAVY_RATER,
    }
    segment_metrics = [
        F.struct(F.lit(name).alias("segment"), *_build_error_metrics(model, condition))
        for name, condition in segments.items()
    ]
    return (
        drop_cold_start(predict_ratings(model, test))
        .join(materialize(train.groupBy("user_id").count()), "user_id")
        .agg(F.array(*segment_metrics).alias("segments"))
        .select(F.inline("segments"))
    )


def summarize_cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows, users and songs by whether ``train`` has the user, song, both or neither."""
    for key, known_ids in zip(
        PAIR_KEY, materialize_all(*[train.select(key).distinct() for key in PAIR_KEY])
    ):
        test = test.join(known_ids.withColumn(f"known_{key}", F.lit(True)), key, "left")
    is_known_user = F.col("known_user_id")
    is_known_song = F.col("known_song_id")
    status = (
        F.when(is_known_user & is_known_song, "scored")
        .when(is_known_song, "new_user")
        .when(is_known_user, "new_song")
        .otherwise("new_both")
    )
    return test.groupBy(status.alias("status")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("song_id").alias("song_count"),
    )


def flag_held_out(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Add a ``held_out`` column that is true if the user-song pair appears in ``test``."""
    test_pairs = test.select(*PAIR_KEY).distinct().withColumn("held_out", F.lit(True))
    joined = recommendations.join(test_pairs, list(PAIR_KEY), "left")
    return joined.select(
        *recommendations.columns, F.col("held_out").isNotNull().alias("held_out")
    )


def compute_exposure_by_popularity(
    recommendations: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count recommendations by song popularity bucket (1-9 ratings, 10-99 and so on).

    A weakly regularised model gives rarely rated songs extreme factors, so those songs dominate
    the recommendations.
    """
    rating_counts = ratings.groupBy("song_id").count()
    recommendation_counts = recommendations.groupBy("song_id").agg(
        F.count("*").alias("entries")
    )
    power_of_ten = F.rpad(
        F.lit("1"), F.length(F.col("count").cast("string")), F.lit("0")
    )
    return (
        rating_counts.join(recommendation_counts, "song_id", "left")
        .groupBy(power_of_ten.cast("bigint").alias("min_ratings"))
        .agg(
            F.count("*").alias("song_count"),
            F.count("entries").alias("listed_songs"),
            F.coalesce(F.sum("entries"), F.lit(0)).alias("list_entries"),
        )
    )


def compute_ranking_metrics(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Compute mean precision and recall at ``k`` for a popularity baseline and for the model.

    Both rankings exclude the user's training songs. Only users with ratings in both the training
    and test sets are evaluated.
    """
    # Popularity is a model with one factor: 1 for every user, the rating count for every song.
    popularity_factors, test_users = materialize_all(
        train.groupBy("song_id").agg(F.array(F.count("*")).alias("features")),
        model.users.join(test.select("user_id").distinct(), "user_id"),
    )
    rankers = {
        "popular": (
            test_users.withColumn("features", F.array(F.lit(1))),
            popularity_factors,
        ),
        "model": (test_users, model.songs),
    }
    tagged_pairs = test.select(*PAIR_KEY, F.lit("test").alias("source"))
    for name, (users, songs) in rankers.items():
        tagged_pairs = tagged_pairs.union(
            recommend_top_songs(users, songs, k, train).select(*PAIR_KEY, F.lit(name))
        )

    hits_per_user = (
        tagged_pairs.groupBy(*PAIR_KEY)
        .agg(
            *[
                F.bool_or(F.col("source") == name).alias(name)
                for name in ("test", *rankers)
            ]
        )
        .filter("test")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("test_songs"),
            *[F.count_if(name).alias(name) for name in rankers],
        )
        .join(test_users, "user_id", "left_semi")
    )
    metrics = [
        F.avg(F.col(name) / denominator).alias(f"{name}_{metric}")
        for name in rankers
        for metric, denominator in (("precision", k), ("recall", F.col("test_songs")))
    ]
    return hits_per_user.agg(F.count("*").alias("user_count"), *metrics)
