"""Build datasets from a catalog: rows with a ``split`` and a ``row_id`` increasing in file order."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.errors import raise_if_any_rows
from playlens.functions.keys import seeded_hash
from playlens.operators.ordering import top_k_per_group, with_row_number
from playlens.storage.scratch import materialize

SPLITS = (
    "train",
    "main_test",
    "new_test",
    "main_support",
    "new_support",
    "merged_test",
    "merged_support",
)
# Maps each merged split to its source splits, in concatenation order.
MERGED_SPLITS = {
    "merged_test": ("main_test", "new_test"),
    "merged_support": ("main_support", "new_support"),
}
# The splits that also serve as datasets with the category as target.
CATEGORY_SPLITS = ("main_test", "main_support")
MAIN_CLASSES = range(0, 39)
NEW_CLASSES = range(39, 69)
IMAGE_SUFFIX = ".jpg"


def filter_splits(catalog: DataFrame, *splits: str) -> DataFrame:
    """Filter the catalog to the given splits."""
    return catalog.filter(F.col("split").isin(*splits))


def filter_classes(catalog: DataFrame, class_ids: Iterable[int]) -> DataFrame:
    """Filter the catalog to the given article types."""
    return catalog.filter(F.col("article_type_id").isin(*class_ids))


def with_row_idx(catalog: DataFrame) -> DataFrame:
    """Add ``row_idx``, each row's 0-based position in its split."""
    return with_row_number(catalog, "row_idx", ["row_id"], within=["split"])


def select_target(catalog: DataFrame, column: str = "article_type_id") -> DataFrame:
    """Add ``target``, the training label, as a copy of ``column``."""
    if column not in catalog.columns:
        raise ValueError(
            f"unknown target column {column!r}; the catalog has {catalog.columns}"
        )
    return catalog.withColumn("target", F.col(column))


def compute_split_sizes(catalog: DataFrame) -> DataFrame:
    """Return each split's row count and exact distinct image, class and category counts."""
    return catalog.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("image_id").alias("image_count"),
        F.count_distinct("article_type_id").alias("class_count"),
        F.count_distinct("category_id").alias("category_count"),
    )


def catalog_head(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each split with their ``row_idx``."""
    first_rows = top_k_per_group(catalog, n, ["row_id"], within=["split"])
    return first_rows.withColumn("row_idx", F.col("place").cast("bigint") - 1).drop(
        "place"
    )


def lookup_rows(
    indexed_catalog: DataFrame, positions: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up the catalog row for each ``(split, row_idx)`` in ``positions``.

    Unmatched positions have ``found`` set to false, or raise an error if ``strict`` is true.
    """
    joined = positions.join(
        indexed_catalog.withColumn("found", F.lit(True)), ["split", "row_idx"], "left"
    )
    joined = joined.withColumn("found", F.col("found").isNotNull())
    if strict:
        raise_if_any_rows(
            joined.filter(~F.col("found")).select("split", "row_idx"),
            "no such position",
        )
    return joined


def sample_rows(indexed_catalog: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """Deterministically sample exactly ``n`` rows per split by ``row_idx``, with replacement."""
    sampled_positions = (
        indexed_catalog.groupBy("split")
        .agg(F.count("*").alias("size"))
        .select(
            "split",
            "size",
            F.posexplode(F.array_repeat(F.lit(0), n)).alias("draw", "_"),
        )
        .select(
            "split",
            "draw",
            (seeded_hash(seed, "draw") % F.col("size")).alias("row_idx"),
        )
    )
    return indexed_catalog.join(materialize(sampled_positions), ["split", "row_idx"])


def relabel_as_merged_splits(
    catalog: DataFrame, merges: Mapping[str, Sequence[str]] = MERGED_SPLITS
) -> DataFrame:
    """Return source split rows relabelled as their merged split; ``part`` is the source's index."""
    memberships = [
        F.when(
            F.col("split") == split,
            F.struct(F.lit(merged_split).alias("to"), F.lit(part_idx).alias("part")),
        )
        for merged_split, splits in merges.items()
        for part_idx, split in enumerate(splits)
    ]
    source_rows = filter_splits(
        catalog, *(split for splits in merges.values() for split in splits)
    )
    exploded = source_rows.select("*", F.inline(F.array_compact(F.array(*memberships))))
    return exploded.withColumn("split", F.col("to")).drop("to")


def merge_splits(
    catalog: DataFrame, merges: Mapping[str, Sequence[str]] = MERGED_SPLITS
) -> DataFrame:
    """Build each merged split by concatenating its source splits and recomputing ``row_idx``."""
    merged = relabel_as_merged_splits(catalog, merges)
    return with_row_number(
        merged, "row_idx", ["part", "row_id"], within=["split"]
    ).drop("part")


def expand_to_datasets(catalog: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``target``: article type for each split, category for ``<split>_cat``."""
    split = F.col("split")
    by_type = F.struct(split.alias("dataset"), F.col("article_type_id").alias("target"))
    by_category = F.struct(
        F.concat(split, F.lit("_cat")).alias("dataset"),
        F.col("category_id").alias("target"),
    )
    datasets = F.array(by_type, F.when(split.isin(*CATEGORY_SPLITS), by_category))
    return catalog.select("*", F.inline(F.array_compact(datasets)))


def image_file_name() -> Column:
    """Return a row's image file name, or null if ``image_id`` is null."""
    return F.concat(F.col("image_id").cast("string"), F.lit(IMAGE_SUFFIX))


def with_image_paths(catalog: DataFrame, image_dir: str) -> DataFrame:
    """Add the ``file_name`` of each row's image and its ``path`` under ``image_dir``."""
    path = F.concat(F.lit(f"{image_dir.rstrip('/')}/"), image_file_name())
    return catalog.withColumns({"file_name": image_file_name(), "path": path})


def with_captions(catalog: DataFrame) -> DataFrame:
    """Add ``caption``, formatted as ``<class name> (<target>)``, or null if either is null."""
    target = F.col("target").cast("string")
    return catalog.withColumn(
        "caption", F.concat("article_type_name", F.lit(" ("), target, F.lit(")"))
    )
