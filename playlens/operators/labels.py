"""Label dictionaries mapping each class id to the name on its first row in file order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.errors import raise_if_any_rows
from playlens.operators.catalog import (
    MAIN_CLASSES,
    NEW_CLASSES,
    filter_classes,
    filter_splits,
)
from playlens.storage.keyed_table import KeyedTable
from playlens.storage.scratch import literal_table

# The split in which each class's name is looked up.
LABEL_SOURCES = {"train": MAIN_CLASSES, "new_test": NEW_CLASSES}


def get_label_names(catalog: DataFrame, ids: Iterable[int] | None = None) -> DataFrame:
    """Return ``(split, label_id, label_name, source_row_id)``, optionally limited to ``ids``."""
    labelled = catalog.filter(F.col("article_type_id").isNotNull())
    if ids is not None:
        labelled = filter_classes(labelled, ids)
    return labelled.groupBy("split", F.col("article_type_id").alias("label_id")).agg(
        F.min_by("article_type_name", "row_id").alias("label_name"),
        F.min("row_id").alias("source_row_id"),
    )


def build_label_dictionary(
    catalog: DataFrame,
    sources: Mapping[str, Iterable[int]] = LABEL_SOURCES,
    strict: bool = False,
) -> DataFrame:
    """Return ``(label_id, label_name, found)`` for each id in ``sources``, looked up in its split.

    ``found`` is false for a class missing from its split; with ``strict``, this raises instead.
    """
    expected_labels = [
        (split, label_id) for split, ids in sources.items() for label_id in ids
    ]
    names = get_label_names(
        filter_splits(catalog, *sources), {label_id for _, label_id in expected_labels}
    )
    dictionary = (
        literal_table(
            catalog.sparkSession, expected_labels, "split string, label_id int"
        )
        .join(names, ["split", "label_id"], "left")
        .select(
            "label_id", "label_name", F.col("source_row_id").isNotNull().alias("found")
        )
    )
    if strict:
        raise_if_any_rows(
            dictionary.filter(~F.col("found")).select("label_id"), "class has no record"
        )
    return dictionary


def get_label_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``updates`` that are new or differ from ``base``, with their ``action``."""
    entry = F.struct("label_name", "source_row_id")
    existing = base.select("label_id", entry.alias("stored"))
    action = F.when(F.col("stored").isNull(), "inserted").otherwise("replaced")
    return (
        updates.join(existing, "label_id", "left")
        .filter(~entry.eqNullSafe(F.col("stored")))
        .select("label_id", "label_name", "source_row_id", action.alias("action"))
    )


def merge_label_names(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two label dictionaries on ``label_id``, giving precedence to ``updates``."""
    return base.join(updates, "label_id", "left_anti").unionByName(updates)


class LabelTable:
    """A persisted label dictionary that can be extended with labels from later splits."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "label_id int, label_name string, source_row_id bigint, action string"
        self._table = KeyedTable(spark, path, schema, key=["label_id"])

    def create(self, names: DataFrame) -> None:
        """Write the base dictionary, unless the table already exists."""
        self._table.replace(names.withColumn("action", F.lit("kept")), version=0)

    def merge(self, names: DataFrame) -> None:
        """Upsert new and changed entries, skipping unchanged ones."""
        self._table.upsert(get_label_changes(self._table.read(), names))

    def read(self) -> DataFrame:
        """Return the current entries; ``action`` records the last change to each."""
        return self._table.read()
