"""Top-k recommendations from a trained model. ``place`` is the 1-based rank by descending score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import dot
from playlens.operators.ordering import top_k_per_group
from playlens.operators.raters import MIN_RATINGS
from playlens.operators.songs import count_plays_by_song, filter_plays_with_song
from playlens.recommender.model import FactorModel
from playlens.search.matching import near_matches, top_matches
from playlens.search.scoring import Metric
from playlens.search.visits import merge_top_k
from playlens.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

_RECOMMENDATION_COLUMNS = ("user_id", "place", "song_id", "score")


def _to_queries(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(key, "features").toDF("query_id", "vector")


def _to_candidates(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(key, "features").toDF("match_id", "vector")


def recommend_top_songs(
    users: DataFrame,
    songs: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    heard: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top ``k`` songs for each row of user factors, excluding ``heard`` pairs."""
    if heard is not None:
        heard = heard.select("user_id", "song_id").toDF("query_id", "match_id")
    queries = _to_queries(users, "user_id")
    candidates = _to_candidates(songs, "song_id")
    return top_matches(queries, candidates, k, Metric.DOT, heard).toDF(
        *_RECOMMENDATION_COLUMNS
    )


def recommend(
    model: FactorModel,
    users: DataFrame | None = None,
    k: int = NUM_RECOMMENDATIONS,
    heard: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, place, song_id, score)`` for the given users, or all users by default.

    Unknown users get no rows. Every known song is a candidate, including those already rated,
    unless the user-song pair is in ``heard``.
    """
    user_factors = model.users
    if users is not None:
        # A large search reads its queries twice, so materialize to avoid recomputing the join.
        user_factors = materialize(
            user_factors.join(users.select("user_id").distinct(), "user_id")
        )
    return recommend_top_songs(user_factors, model.songs, k, heard)


def recommend_approximately(
    model: FactorModel, k: int = NUM_RECOMMENDATIONS, recall: float = 0.95
) -> DataFrame:
    """Return approximate top ``k`` songs per user, targeting ``recall`` against exact search."""
    queries = _to_queries(model.users, "user_id")
    candidates = _to_candidates(model.songs, "song_id")
    return near_matches(queries, candidates, k, Metric.DOT, recall).toDF(
        *_RECOMMENDATION_COLUMNS
    )


def group_recommendations(recommendations: DataFrame, *key: str) -> DataFrame:
    """Collect a ``recommendations`` array of ``(song_id, score)`` per ``key``, in rank order."""
    entries = F.sort_array(F.collect_list(F.struct("place", "song_id", "score")))
    entries = F.transform(entries, lambda entry: entry.dropFields("place"))
    return recommendations.groupBy(*key).agg(entries.alias("recommendations"))


def serve_requests(
    model: FactorModel, requests: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ``(user_id, request_count, recommendations)`` for each known user in ``requests``."""
    request_counts = requests.groupBy("user_id").agg(
        F.count("*").alias("request_count")
    )
    return request_counts.join(
        group_recommendations(recommend(model, requests, k), "user_id"), "user_id"
    )


def serve_requests_with_fallback(
    model: FactorModel,
    requests: DataFrame,
    plays: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend songs for every request, falling back to the most played for unknown users."""
    most_played = top_k_per_group(
        count_plays_by_song(filter_plays_with_song(plays)),
        k,
        [F.desc("play_count"), "song_id"],
    )
    fallback = group_recommendations(
        most_played.withColumn("score", F.lit(None).cast("double"))
    ).scalar()
    user_recommendations = materialize(
        group_recommendations(recommend(model, requests, k), "user_id")
    )
    source = F.when(F.col("recommendations").isNull(), "most_played").otherwise("model")
    return (
        requests.join(user_recommendations, "user_id", "left")
        .withColumns(
            {"source": source, "answer": F.coalesce("recommendations", fallback)}
        )
        .select(
            "request_id",
            "user_id",
            "source",
            F.posexplode("answer").alias("index", "entry"),
        )
        .select(
            "request_id",
            (F.col("index") + 1).alias("place"),
            "user_id",
            "source",
            "entry.*",
        )
    )


def recommend_users_for_songs(
    model: FactorModel, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ``(song_id, place, user_id, score)`` for each song's top users by predicted rating."""
    queries = _to_queries(model.songs, "song_id")
    candidates = _to_candidates(model.users, "user_id")
    matches = top_matches(queries, candidates, k, Metric.DOT)
    return matches.toDF("song_id", "place", "user_id", "score")


def find_similar_songs(
    model: FactorModel,
    ratings: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return ``(song_id, place, similar_song_id, similarity)``, ranked by cosine similarity.

    Only songs with at least ``min_ratings`` ratings are included. For unit vectors, cosine
    similarity is one minus half the squared distance. Zero vectors map to one extra dimension as
    queries and another as candidates, which gives them a similarity of 0 to every song.
    """
    eligible_songs = (
        ratings.groupBy("song_id").count().filter(F.col("count") >= min_ratings)
    )
    norm = F.sqrt(dot("features", "features", model.settings.rank))
    songs = materialize(
        model.songs.join(eligible_songs, "song_id", "left_semi").withColumn(
            "length", norm
        )
    )
    unit_vector = F.transform(
        "features", lambda value: F.zeroifnull(F.try_divide(value, "length"))
    )
    zero_norm_flag = (F.col("length") == 0).cast("double")
    zero = F.lit(0.0)
    queries = songs.withColumn(
        "features", F.concat(unit_vector, F.array(zero_norm_flag, zero))
    )
    candidates = songs.withColumn(
        "features", F.concat(unit_vector, F.array(zero, zero_norm_flag))
    )
    # Fetching k + 1 matches and dropping the self-match is cheaper than excluding it in the search.
    matches = top_matches(
        _to_queries(queries, "song_id"),
        _to_candidates(candidates, "song_id"),
        k + 1,
        Metric.DISTANCE,
    )
    matches = merge_top_k(matches.filter(F.col("query_id") != F.col("match_id")), k)
    cosine = F.greatest(F.least(1 + F.col("score") / 2, F.lit(1.0)), F.lit(-1.0))
    return matches.withColumn("score", cosine).toDF(
        "song_id", "place", "similar_song_id", "similarity"
    )
