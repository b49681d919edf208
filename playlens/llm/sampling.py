"""Deterministic folds and bounded samples that are independent of partitioning."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key_cols``.

    Prefilters to about twice that many rows to keep the final sort small.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(1 << 53)
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels, ids and texts are dropped.
    For duplicate ids, labels are averaged and the lexicographically smallest text is used.
    """
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    targets = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    return (
        texts.join(F.broadcast(bounded_sample(targets, max_rows, "doc_id")), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def collect_features(
    sample: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's ``features`` and ``label`` columns in a deterministic order."""
    table = sample.select("features", "label").toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    labels = table["label"].to_numpy()
    order = np.lexsort([labels, *features.T])
    return features[order], labels[order]
