"""Approximate aggregates from fixed-size sketches, for logs too large to count exactly each run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.raters import (
    MIN_RATINGS,
    filter_rated_plays,
    with_avg_rating,
    compute_user_rating_totals,
)
from playlens.operators.songs import (
    filter_plays_with_song,
    filter_plays_with_user_and_song,
)
from playlens.storage.keyed_table import KeyedTable

# A HyperLogLog sketch with 2^b registers has a standard error of about 1.04 / sqrt(2^b).
_LOG_SKETCH_BITS = 14
_SONG_SKETCH_BITS = 12

PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_log_cardinalities(plays: DataFrame) -> DataFrame:
    """Estimate distinct users, songs and user-song pairs, for all plays and for rated plays.

    Returns ``(measure, estimate)``. One scan builds six sketches, and only those are shuffled.
    """
    user = F.col("user_id")
    song = F.col("song_id")
    is_rated = F.col("rating").isNotNull()
    pair_hash = F.when(user.isNotNull() & song.isNotNull(), F.xxhash64(user, song))
    measures = {
        "users": user,
        "songs": song,
        "pairs": pair_hash,
        "rating_users": F.when(is_rated, user),
        "rated_songs": F.when(is_rated, song),
        "rated_pairs": F.when(is_rated, pair_hash),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(value, _LOG_SKETCH_BITS)).alias(name)
        for name, value in measures.items()
    ]
    return plays.agg(*estimates).unpivot([], list(measures), "measure", "estimate")


def find_frequent_songs(
    plays: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(song_id, estimated_plays)`` for songs with at least ``share`` of the plays.

    Songs below ``share - tolerance`` are never returned. A frequent-items sketch with m counters
    has an error below 4/m of all plays, so 8/tolerance counters keep every estimate within half
    the tolerance. The threshold is the midpoint between ``share - tolerance`` and ``share``.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    max_songs = math.ceil(1 / (share - tolerance))
    num_counters = max(math.ceil(8 / tolerance), max_songs)
    return (
        filter_plays_with_song(plays)
        .agg(
            F.expr(f"approx_top_k(song_id, {max_songs}, {num_counters})").alias(
                "leaders"
            ),
            F.count("*").alias("all_plays"),
        )
        .select("all_plays", F.inline("leaders").alias("song_id", "estimated_plays"))
        .filter(
            F.col("estimated_plays") >= F.col("all_plays") * (share - tolerance / 2)
        )
        .drop("all_plays")
    )


def estimate_rater_quantiles(
    plays: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return ``(measure, percentile, estimate)`` for rating counts and active raters' averages."""
    raters = with_avg_rating(compute_user_rating_totals(filter_rated_plays(plays)))
    measures = {
        "rating_count": F.col("rating_count").cast("double"),
        "avg_rating": F.when(F.col("rating_count") >= min_ratings, F.col("avg_rating")),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        raters.agg(
            *[F.percentile_approx(v, fractions).alias(n) for n, v in measures.items()]
        )
        .unpivot([], list(measures), "measure", "estimates")
        .select("measure", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "measure",
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "estimate",
        )
    )


class ListenerSketches:
    """Persisted HyperLogLog sketches of distinct listeners, at most 4 KB per song.

    Merging sketches is a set union, so adding plays is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "song_id bigint, sketch binary", key=["song_id"]
        )

    def add(self, plays: DataFrame) -> None:
        """Merge the listeners in ``plays`` into the corresponding songs' sketches."""
        new_sketches = (
            filter_plays_with_user_and_song(plays)
            .groupBy("song_id")
            .agg(F.hll_sketch_agg("user_id", _SONG_SKETCH_BITS).alias("added"))
        )
        merged = F.coalesce(F.hll_union("added", "sketch"), "added").alias("sketch")
        self._table.upsert(
            new_sketches.join(self._table.read(), "song_id", "left").select(
                "song_id", merged
            )
        )

    def estimates(self) -> DataFrame:
        """Return ``(song_id, listeners)`` with each stored song's estimated distinct listeners."""
        listeners = F.hll_sketch_estimate("sketch").alias("listeners")
        return self._table.read().select("song_id", listeners)
