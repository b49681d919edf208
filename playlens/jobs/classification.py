"""Train image classifiers and evaluate them on their test splits."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlens.operators.classifier import Scenario, accuracy, classify
from playlens.storage.scratch import write_table

FULL_TRAINING_SCENARIOS = {"train": Scenario("train", "main_test")}
FEW_SHOT_SCENARIOS = {
    "main": Scenario("main_support", "main_test"),
    "new": Scenario("new_support", "new_test"),
    "merged": Scenario("merged_support", "merged_test"),
    "category": Scenario("main_support", "main_test", target="category_id"),
}
SCENARIOS = FULL_TRAINING_SCENARIOS | FEW_SHOT_SCENARIOS


class ClassificationResult(NamedTuple):
    """A prediction for every test sample, and the accuracy of each scenario."""

    predictions: DataFrame
    accuracy: DataFrame


def write_classification(
    catalog: DataFrame,
    bitmaps: DataFrame,
    output: str,
    scenarios: Mapping[str, Scenario] = SCENARIOS,
) -> ClassificationResult:
    """Write the tables ``predictions`` and ``accuracy`` under ``output``, and return them."""
    predictions = write_table(
        classify(catalog, bitmaps, scenarios), f"{output}/predictions"
    )
    return ClassificationResult(
        predictions, write_table(accuracy(predictions), f"{output}/accuracy")
    )
