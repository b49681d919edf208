"""Image classification by linear discriminant analysis of a grid of mean colours.

Several independent classifiers, keyed by ``scenario``, are trained and applied together.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.pixels import map_image_batches
from playlens.functions.transforms import resize
from playlens.operators.discriminant import apply_classifiers, fit_classifiers
from playlens.operators.images import filter_valid_bitmaps
from playlens.storage.scratch import materialize

# Feature grid size as (rows, columns). An image's features are the mean colour of each cell.
_GRID_SHAPE = (12, 9)


class Scenario(NamedTuple):
    """A training split, a test split and the ``target`` column to predict."""

    learn_from: str
    apply_to: str
    target: str = "article_type_id"


def extract_image_features(bitmaps: DataFrame) -> DataFrame:
    """Return ``(image_id, features)`` for valid bitmaps, one byte per grid cell and channel."""
    resample = resize(2 * _GRID_SHAPE[0], 2 * _GRID_SHAPE[1])

    def compute_cell_means(images: np.ndarray) -> np.ndarray:
        resized = resample(images).astype(np.uint16)
        row_pair_sums = resized[0::2] + resized[1::2]
        return (row_pair_sums[:, 0::2] + row_pair_sums[:, 1::2]) // 4

    features = map_image_batches(compute_cell_means).alias("features")
    return filter_valid_bitmaps(bitmaps).select("image_id", features)


def classify(
    catalog: DataFrame, bitmaps: DataFrame, scenarios: Mapping[str, Scenario]
) -> DataFrame:
    """Train a classifier for each scenario and predict on its test split.

    Returns ``(scenario, row_id, image_id, target, predicted, confidence)``. Rows without a valid
    bitmap are excluded. Test targets are passed through and do not affect the predictions.
    """
    roles = [
        F.when(
            F.col("split") == split,
            F.struct(
                F.lit(name).alias("scenario"),
                F.lit(is_train).alias("learns"),
                F.col(scenario.target).alias("target"),
            ),
        )
        for name, scenario in scenarios.items()
        for split, is_train in ((scenario.learn_from, True), (scenario.apply_to, False))
    ]
    rows_with_roles = catalog.select(
        "row_id", "image_id", F.array_compact(F.array(*roles)).alias("roles")
    )
    samples = materialize(
        rows_with_roles.filter(F.size("roles") > 0).join(
            extract_image_features(bitmaps).hint("merge"), "image_id"
        )
    ).select(F.inline("roles"), "row_id", "image_id", "features")
    classifiers = fit_classifiers(samples.filter("learns"))
    return apply_classifiers(classifiers, samples.filter(~F.col("learns"))).select(
        "scenario", "row_id", "image_id", "target", "predicted", "confidence"
    )


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return labelled and correct row counts and accuracy, by scenario and ``group_cols``."""
    return (
        predictions.filter(F.col("target").isNotNull())
        .groupBy("scenario", *group_cols)
        .agg(
            F.count("*").alias("labelled_rows"),
            F.count_if(F.col("predicted") == F.col("target")).alias("correct_rows"),
        )
        .withColumn("accuracy", F.col("correct_rows") / F.col("labelled_rows"))
    )


def summarize_misclassifications(predictions: DataFrame) -> DataFrame:
    """Count errors by ``(scenario, target, predicted)``, with their share of the true class."""
    error_counts = (
        predictions.filter(F.col("predicted") != F.col("target"))
        .groupBy("scenario", "target", "predicted")
        .agg(F.count("*").alias("row_count"))
    )
    class_share = (F.col("row_count") / F.col("labelled_rows")).alias("class_share")
    errors_with_totals = error_counts.join(
        accuracy(predictions, "target"), ["scenario", "target"]
    )
    return errors_with_totals.select(*error_counts.columns, class_share)
