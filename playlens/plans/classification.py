"""Queries that train classifiers on the images listed in ``catalog_rows``.

Each query writes its predictions and an accuracy report for the test split.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs import classification as jobs
from playlens.operators.catalog import filter_classes
from playlens.operators.classifier import Scenario, summarize_misclassifications
from playlens.plans.images import read_catalog_and_bitmaps
from playlens.storage.scratch import scratch_path

_ARTICLE_TYPE_RENAMES = {"target": "article_type_id", "predicted": "predicted_type_id"}


def _run_classification(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Scenario],
    class_ids: Iterable[int] | None = None,
) -> jobs.ClassificationResult:
    catalog, bitmaps = read_catalog_and_bitmaps(spark, data_dir)
    if class_ids is not None:
        catalog = filter_classes(catalog, class_ids)
    return jobs.write_classification(
        catalog, bitmaps, scratch_path(spark, "classes"), scenarios
    )


def article_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the article type of each main test image."""
    predictions = _run_classification(
        spark, data_dir, jobs.FULL_TRAINING_SCENARIOS
    ).predictions
    return predictions.drop("scenario", "confidence").withColumnsRenamed(
        _ARTICLE_TYPE_RENAMES
    )


def support_set_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run few-shot classification of test images for main, new and all classes, and categories."""
    predictions = _run_classification(
        spark, data_dir, jobs.FEW_SHOT_SCENARIOS
    ).predictions
    return predictions.select("scenario", "row_id", "target", "predicted")


def first_ten_classes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and predict on classes 0 to 9 only, returning predictions with confidence scores."""
    predictions = _run_classification(
        spark, data_dir, jobs.FULL_TRAINING_SCENARIOS, range(10)
    ).predictions
    return predictions.drop("scenario").withColumnsRenamed(_ARTICLE_TYPE_RENAMES)


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for the full-training scenario and each few-shot scenario."""
    return _run_classification(spark, data_dir, jobs.SCENARIOS).accuracy


def classifier_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's errors by class pair to find similar classes and label errors."""
    return summarize_misclassifications(
        _run_classification(spark, data_dir, jobs.SCENARIOS).predictions
    )
