from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.jobs.classification import (
    FEW_SHOT_SCENARIOS,
    FULL_TRAINING_SCENARIOS,
    SCENARIOS,
)
from playlens.operators.classifier import classify
from playlens.operators.discriminant import (
    SHRINKAGE,
    apply_classifiers,
    fit_classifiers,
)
from playlens.plans import classification as plans
from playlens.plans.images import RGB_IMAGES_SQL, read_catalog_and_bitmaps
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def samples(data_dir, split, target_col="article_type_id"):
    sql = f"""WITH {RGB_IMAGES_SQL} SELECT row_id, {target_col} FROM catalog_rows
              JOIN rgb_forms USING (image_id) WHERE split = '{split}'"""
    return collect_sorted_rows(run_sql(data_dir, sql))


def test_holdout_accuracy(spark, data_dir):
    scores = {
        row[0]: row[-1]
        for row in collect_sorted_rows(plans.classifier_accuracy(spark, data_dir))
    }
    assert scores.pop("train") > 0.75
    assert set(scores) == set(FEW_SHOT_SCENARIOS)
    assert min(scores.values()) > 0.5


def test_predicts_training_class_for_every_test_sample(spark, any_dir):
    predictions = plans.article_type_classifier(spark, any_dir).toArrow()
    labels = predictions.select(["row_id", "article_type_id"])
    assert collect_sorted_rows(labels) == samples(any_dir, "main_test")
    classes = {target for _, target in samples(any_dir, "train")} - {None}
    assert set(predictions["predicted_type_id"].to_pylist()) <= classes


def test_every_scenario_predicts_from_its_own_support_set(spark, any_dir):
    predictions = collect_sorted_rows(plans.support_set_classification(spark, any_dir))
    for scenario, (support_split, test_split, target_col) in FEW_SHOT_SCENARIOS.items():
        scenario_rows = [row for row in predictions if row[0] == scenario]
        assert [row[1:3] for row in scenario_rows] == samples(
            any_dir, test_split, target_col
        )
        classes = {
            label for _, label in samples(any_dir, support_split, target_col)
        } - {None}
        assert {row[3] for row in scenario_rows} <= classes


def test_confusion_counts_include_all_misclassifications(spark, any_dir):
    predictions_df = classify(
        *read_catalog_and_bitmaps(spark, any_dir), SCENARIOS
    ).dropna()
    rows = collect_sorted_rows(predictions_df.select("scenario", "target", "predicted"))
    class_counts = Counter(row[:2] for row in rows)
    error_counts = Counter(row for row in rows if row[1] != row[2])
    expected = [(*key, n, n / class_counts[key[:2]]) for key, n in error_counts.items()]
    assert collect_sorted_rows(plans.classifier_confusions(spark, any_dir)) == expected


def test_ten_class_model_predicts_only_first_ten_classes(spark, data_dir):
    predictions_pdf = plans.first_ten_classes_model(spark, data_dir).toPandas()
    expected = [
        row_id
        for row_id, target in samples(data_dir, "main_test")
        if target in range(10)
    ]
    assert sorted(predictions_pdf.row_id) == expected
    assert (
        predictions_pdf.predicted_type_id.between(0, 9).all()
        and predictions_pdf.confidence.between(0.1, 1).all()
    )
    assert (
        predictions_pdf.predicted_type_id == predictions_pdf.article_type_id
    ).mean() > 0.8


def test_predictions_ignore_test_labels_and_partitioning(spark, tiny_dir):
    catalog_df, bitmaps_df = read_catalog_and_bitmaps(spark, tiny_dir)
    train_label = F.when(F.col("split") == "train", F.col("article_type_id"))
    masked_df = catalog_df.withColumn("article_type_id", train_label)
    assert_same_rows(
        classify(catalog_df, bitmaps_df, FULL_TRAINING_SCENARIOS).drop("target"),
        classify(masked_df, bitmaps_df.repartition(5), FULL_TRAINING_SCENARIOS).drop(
            "target"
        ),
    )


def test_predictions_are_null_without_training_samples(spark, tiny_dir):
    catalog_df, bitmaps_df = read_catalog_and_bitmaps(spark, tiny_dir)
    predictions_df = classify(
        catalog_df.where("split != 'train'"), bitmaps_df, FULL_TRAINING_SCENARIOS
    )
    assert collect_sorted_rows(
        predictions_df.select("predicted", "confidence").distinct()
    ) == [(None, None)]


def test_distributed_fit_matches_reference_linear_discriminant(spark):
    rng = np.random.default_rng(0)
    targets = rng.choice([-1, 4, 4, 4, 70], 300)
    features = rng.integers(0, 50, (300, 6)) + targets[:, None]
    rows = [("s", int(target), row.tolist()) for target, row in zip(targets, features)]
    train_df = spark.createDataFrame(
        rows, "scenario string, target int, features array<int>"
    )
    _, classes, weights, _ = zip(
        *collect_sorted_rows(fit_classifiers(train_df.repartition(7)).table)
    )

    means = np.array([features[targets == label].mean(axis=0) for label in classes])
    residuals = features - means[np.searchsorted(classes, targets)]
    covariance = residuals.T @ residuals / (300 - 3)
    shrunk_covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.trace(
        covariance
    ) / 6 * np.eye(6)
    assert list(classes) == [-1, 4, 70]
    assert np.array(weights) @ shrunk_covariance == pytest.approx(means)


def make_one_sample_per_class(spark, num_classes):
    features_expr = "array(id % 160, id DIV 160) AS features"
    return spark.range(num_classes).selectExpr(
        "'s' AS scenario", "int(id) AS target", features_expr
    )


def test_classifier_scales_to_many_classes(spark):
    train_df = make_one_sample_per_class(spark, 25_000)
    actual = collect_sorted_rows(
        apply_classifiers(fit_classifiers(train_df), train_df.where("target % 50 = 0"))
    )
    assert [row[1:3] for row in actual] == [
        (target, target) for target in range(0, 25_000, 50)
    ]


def test_class_block_size_does_not_affect_predictions_or_tie_breaking(spark):
    train_df = make_one_sample_per_class(spark, 30)
    relabelled_df = train_df.withColumn("target", F.col("target") + 100)
    classifiers = fit_classifiers(train_df.union(relabelled_df))
    single_block_df = apply_classifiers(classifiers, relabelled_df)
    assert_same_rows(
        apply_classifiers(classifiers, relabelled_df, block_classes=7), single_block_df
    )
    assert [row[2] for row in collect_sorted_rows(single_block_df)] == list(range(30))
