"""Baseline rating predictors for benchmarking the recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.songs import filter_plays_with_user_and_song
from playlens.recommender.evaluation import root_mean_square_error
from playlens.recommender.model import PAIR_KEY
from playlens.storage.scratch import materialize, materialize_all

_ITERATIONS_PER_PLAN = 5


def _totals(ratings: DataFrame, *key: str) -> DataFrame:
    return ratings.groupBy(*key).agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def evaluate_mean_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``(predictor, scored_rows, rmse)`` for the global, user and song training means.

    All three are evaluated on the rows the recommender can score, so the errors are comparable.
    """
    mean_rating = F.col("rating_sum") / F.col("rating_count")
    user_totals, song_totals = materialize_all(
        *[_totals(train, key) for key in PAIR_KEY]
    )
    global_mean = song_totals.agg(F.sum("rating_sum") / F.sum("rating_count")).scalar()
    predictors = ["global_mean", "user_mean", "song_mean"]
    return (
        test.join(
            user_totals.select("user_id", mean_rating.alias("user_mean")), "user_id"
        )
        .join(song_totals.select("song_id", mean_rating.alias("song_mean")), "song_id")
        .withColumn("global_mean", global_mean)
        .agg(
            F.count("*").alias("scored_rows"),
            *[root_mean_square_error(F.col(name)).alias(name) for name in predictors],
        )
        .unpivot("scored_rows", predictors, "predictor", "rmse")
        .select("predictor", "scored_rows", "rmse")
    )


def fit_bias_model(
    ratings: DataFrame,
    sweeps: int = 5,
    reg_param: float = 0.01,
    broadcast_ids: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Fit a bias model and return users and songs with ``rating_count`` and ``adjusted_rating``.

    A rating is modelled as the global mean plus a user bias and a song bias. Each of the ``sweeps``
    iterations fits the song biases and then the user biases to the residuals, holding the other
    set fixed. The adjusted rating is the global mean plus the bias; for a song, this estimates its
    quality after controlling for user bias.

    A bias table with at most ``broadcast_ids`` IDs is broadcast. Otherwise the user-song pairs are
    shuffled by the join key. Lineage is truncated only every few iterations, so those iterations
    reuse the shuffle.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be positive")
    # Filter null keys up front. Otherwise each join infers its own null filter, and the differing
    # scans prevent shuffle reuse.
    pair_totals = filter_plays_with_user_and_song(
        materialize(_totals(ratings, *PAIR_KEY))
    )
    count = F.sum("rating_count")
    cardinalities = [F.approx_count_distinct(key).alias(key) for key in PAIR_KEY]
    stats = pair_totals.agg(
        (F.sum("rating_sum") / count).alias("mean"), *cardinalities
    ).first()
    global_mean = F.lit(stats["mean"]).cast("double")
    residual = F.col("rating_sum") - F.col("rating_count") * (
        global_mean + F.col("offset")
    )
    bias_aggs = count.alias("rating_count"), (
        F.sum(residual) / ((1 + reg_param) * count)
    ).alias("offset")

    def join_biases(biases: DataFrame, key: str) -> DataFrame:
        bias_lookup = biases.select(key, "offset")
        if stats[key] <= broadcast_ids:
            return pair_totals.join(F.broadcast(bias_lookup), key)
        # Adaptive query execution splits a skewed partition only if both sides are shuffled for
        # the join, so the biases must not already be partitioned by the join key.
        return pair_totals.join(bias_lookup.repartition(F.xxhash64(key)), key)

    pairs_with_user_bias = pair_totals.withColumn("offset", F.lit(0.0))
    for iteration in range(1, sweeps + 1):
        song_biases = pairs_with_user_bias.groupBy("song_id").agg(*bias_aggs)
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == sweeps:
            song_biases = materialize(song_biases)
        user_biases = (
            join_biases(song_biases, "song_id").groupBy("user_id").agg(*bias_aggs)
        )
        pairs_with_user_bias = join_biases(user_biases, "user_id")

    adjusted_rating = (global_mean + F.col("offset")).alias("adjusted_rating")
    return (
        user_biases.select("user_id", "rating_count", adjusted_rating),
        song_biases.select("song_id", "rating_count", adjusted_rating),
    )
