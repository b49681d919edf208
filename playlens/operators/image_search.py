"""Image similarity search based on the distance between thumbnails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.pixels import map_image_batches
from playlens.functions.transforms import resize
from playlens.operators.catalog import filter_splits
from playlens.operators.images import filter_valid_bitmaps
from playlens.search.matching import near_matches, top_matches
from playlens.search.scoring import Metric
from playlens.storage.scratch import materialize, materialize_all


def thumbnails(bitmaps: DataFrame, height: int = 8, width: int = 6) -> DataFrame:
    """Return ``(image_id, vector)`` with the RGB bytes of each valid bitmap's thumbnail."""
    vector = map_image_batches(resize(height, width))
    return filter_valid_bitmaps(bitmaps).select("image_id", vector.alias("vector"))


def find_similar_images(
    catalog: DataFrame,
    bitmaps: DataFrame,
    query_split: str = "merged_test",
    candidate_split: str = "merged_support",
    k: int = 5,
    exact: bool = True,
) -> DataFrame:
    """Return ``(image_id, place, match_image_id, distance)`` for each query's nearest neighbours.

    ``distance`` is the exact sum of squared thumbnail differences; ties go to the smaller id.
    With ``exact=False`` the search is approximate, with a recall of about 95%.
    """
    split_flags = (
        filter_splits(catalog, query_split, candidate_split)
        .groupBy("image_id")
        .agg(
            F.bool_or(F.col("split") == query_split).alias("is_query"),
            F.bool_or(F.col("split") == candidate_split).alias("is_candidate"),
        )
    )
    images = materialize(
        split_flags.join(thumbnails(bitmaps).hint("merge"), "image_id")
    )
    queries = images.filter("is_query").select(
        F.col("image_id").alias("query_id"), "vector"
    )
    candidates = images.filter("is_candidate").select(
        F.col("image_id").alias("match_id"), "vector"
    )
    search = top_matches if exact else near_matches
    return search(queries, candidates, k, Metric.DISTANCE).select(
        F.col("query_id").alias("image_id"),
        "place",
        F.col("match_id").alias("match_image_id"),
        (-F.col("score")).cast("bigint").alias("distance"),
    )


def compute_match_precision(
    matches: DataFrame,
    catalog: DataFrame,
    query_split: str = "merged_test",
    candidate_split: str = "merged_support",
) -> DataFrame:
    """Compute the article type and category precision of the matches at each ``place``.

    Each image uses the labels of its first row in its split. Null labels are excluded from the
    precision.
    """

    def get_image_labels(split: str, id_alias: str, labels_alias: str) -> DataFrame:
        first_labels = F.min_by(
            F.struct("article_type_id", "category_id"), "row_id"
        ).alias(labels_alias)
        return (
            filter_splits(catalog, split)
            .groupBy(F.col("image_id").alias(id_alias))
            .agg(first_labels)
        )

    def compute_precision(column: str) -> Column:
        return F.avg((F.col("wanted")[column] == F.col("found")[column]).cast("int"))

    query_labels, candidate_labels = materialize_all(
        get_image_labels(query_split, "image_id", "wanted"),
        get_image_labels(candidate_split, "match_image_id", "found"),
    )
    return (
        matches.join(query_labels, "image_id")
        .join(candidate_labels, "match_image_id")
        .groupBy("place")
        .agg(
            F.count("*").alias("match_count"),
            compute_precision("article_type_id").alias("type_precision"),
            compute_precision("category_id").alias("category_precision"),
        )
    )
