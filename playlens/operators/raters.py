"""Per-user rating counts, averages and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordering import with_row_number

MIN_RATINGS = 10


def filter_rated_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null rating."""
    return plays.filter(F.col("rating").isNotNull())


def compute_user_rating_totals(plays: DataFrame) -> DataFrame:
    """Return ``(user_id, play_count, rating_count, rating_sum)`` for each non-null user."""
    return (
        plays.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("play_count"),
            F.count("rating").alias("rating_count"),
            F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"),
        )
    )


def filter_active_raters(
    totals: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the users with at least ``min_ratings`` ratings; unrated plays do not count."""
    return totals.filter(F.col("rating_count") >= min_ratings)


def with_avg_rating(totals: DataFrame) -> DataFrame:
    """Add the unrounded ``avg_rating``, which is null for users with no ratings."""
    return totals.withColumn("avg_rating", F.try_divide("rating_sum", "rating_count"))


def compute_active_rater_averages(
    plays: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return ``(user_id, rating_count, rating_sum, avg_rating)`` for each active rater."""
    totals = compute_user_rating_totals(filter_rated_plays(plays)).drop("play_count")
    return with_avg_rating(filter_active_raters(totals, min_ratings))


def get_any_top_rater(averages: DataFrame) -> DataFrame:
    """Return the user with the highest average rating, if any; ties are broken arbitrarily."""
    return averages.orderBy(F.desc("avg_rating")).limit(1)


def top_rater(averages: DataFrame) -> DataFrame:
    """Return the user with the highest average rating, if any; ties go to the smallest id."""
    return averages.orderBy(F.desc("avg_rating"), "user_id").limit(1)


def rank_raters(averages: DataFrame) -> DataFrame:
    """Add each user's rank (``place``) by descending average rating; ties go to the smaller id."""
    return with_row_number(
        averages, "place", [F.desc("avg_rating"), "user_id"], start=1
    )


def get_distinct_raters(plays: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` with at least one rating."""
    return (
        filter_rated_plays(plays)
        .filter(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def get_first_n_raters(plays: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` raters with the smallest ids, as a deterministic sample for spot checks."""
    return get_distinct_raters(plays).orderBy("user_id").limit(n)


def compute_rating_distribution(plays: DataFrame) -> DataFrame:
    """Compute plays, distinct users, distinct songs and play share per rating, including null."""
    total_plays = plays.agg(F.count("*")).scalar()
    return (
        plays.groupBy("rating")
        .agg(
            F.count("*").alias("play_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("song_id").alias("song_count"),
        )
        .withColumn("play_share", F.col("play_count") / total_plays)
    )
