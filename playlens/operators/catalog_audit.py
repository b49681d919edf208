"""Data quality checks to run on a catalog before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.pixels import is_valid_bitmap
from playlens.operators.catalog import (
    MERGED_SPLITS,
    NEW_CLASSES,
    SPLITS,
    relabel_as_merged_splits,
    filter_splits,
)
from playlens.storage.scratch import materialize


def find_merge_mismatches(
    catalog: DataFrame, merges: Mapping[str, Sequence[str]] = MERGED_SPLITS
) -> DataFrame:
    """Return records whose counts differ between a stored merged split and its source splits."""
    combined = relabel_as_merged_splits(catalog, merges).unionByName(
        filter_splits(catalog, *merges), allowMissingColumns=True
    )
    return (
        combined.groupBy("split", "image_id", "article_type_id", "category_id")
        .agg(
            F.count("part").alias("expected_count"),
            F.count_if(F.col("part").isNull()).alias("merged_count"),
        )
        .filter(F.col("expected_count") != F.col("merged_count"))
    )


def find_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Return all names of each class that has several within a split. Null counts as a name."""
    name_counts = (
        catalog.filter(F.col("article_type_id").isNotNull())
        .groupBy("split", "article_type_id", "article_type_name")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )
    conflicts = (
        name_counts.groupBy("split", "article_type_id")
        .agg(
            F.count("*").alias("spellings"), F.min("first_row_id").alias("class_row_id")
        )
        .filter(F.col("spellings") > 1)
    )
    return name_counts.join(
        materialize(conflicts), ["split", "article_type_id"]
    ).select(
        *name_counts.columns,
        (F.col("first_row_id") == F.col("class_row_id")).alias("is_first"),
    )


def count_by_class_and_split(
    catalog: DataFrame,
    class_count: int = NEW_CLASSES.stop,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Return ``<split>_rows`` counts per class, including empty and unexpected classes."""
    expected_classes = catalog.sparkSession.range(class_count, numPartitions=1).select(
        F.col("id").cast("int").alias("article_type_id")
    )
    return (
        catalog.select("article_type_id", "split")
        .unionByName(expected_classes, allowMissingColumns=True)
        .groupBy("article_type_id")
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(f"{split}_rows")
                for split in splits
            ]
        )
    )


def audit_images(catalog: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``missing``, ``broken`` and ``unlisted`` images with their catalog reference counts.

    Uses a union and an aggregation instead of a join, so frequently referenced images do not cause
    skew and no pixel data is shuffled.
    """
    image_refs = catalog.select("image_id", "split").unionByName(
        bitmaps.select("image_id", is_valid_bitmap().alias("whole")),
        allowMissingColumns=True,
    )
    image_stats = image_refs.groupBy("image_id").agg(
        F.max("whole").alias("whole"),
        F.count("split").alias("row_count"),
        F.count_distinct("split").alias("split_count"),
    )
    problem = (
        F.when(F.col("whole").isNull(), "missing")
        .when(~F.col("whole"), "broken")
        .when(F.col("row_count") == 0, "unlisted")
    )
    audit_results = image_stats.select(
        "image_id", problem.alias("problem"), "row_count", "split_count"
    )
    return audit_results.filter(F.col("problem").isNotNull())
