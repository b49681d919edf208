"""Deduplicate redelivered plays in a feed. Rows with the same ``play_id`` are exact duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_plays(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``play_id`` with the given ``columns``.

    Streaming state retains every id indefinitely, since duplicates can arrive arbitrarily late.
    Spark drops duplicates before the shuffle in batch queries but only after it in streaming ones,
    so streams are first deduplicated within each Arrow batch. Otherwise a repeatedly redelivered
    play would become a hot key and overload one task.
    """
    feed = feed.select("play_id", *columns)
    if feed.isStreaming:
        feed = feed.mapInArrow(_deduplicate_within_batches, feed.schema)
    return feed.dropDuplicates(["play_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["play_id"], return_index=True)
        yield batch.take(first_indices)
