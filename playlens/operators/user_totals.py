"""Per-user totals, updated incrementally without reprocessing the play history."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.deliveries import deduplicate_plays
from playlens.operators.raters import with_avg_rating, compute_user_rating_totals
from playlens.storage.keyed_table import KeyedTable

_TOTAL_COLUMNS = ("play_count", "rating_count", "rating_sum")


class UserTotals:
    """A persisted table of per-user totals, with a ledger of the plays ingested from feeds.

    A merge first writes new plays to the ledger, then applies all pending ledger entries to the
    totals. This prevents double counting when feeds are replayed or overlap, and data loss when a
    merge fails between the two writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            "user_id bigint, play_count bigint, rating_count bigint, rating_sum bigint, "
            "action string",
            key=["user_id"],
        )
        # Each play is written once, so the ledger needs no snapshots or deduplication on read.
        self._ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            "play_id bigint, user_id bigint, rating int",
            key=["play_id"],
            snapshot_interval=math.inf,
        )

    def create(self, history: DataFrame) -> None:
        """Write the initial totals from the play history, unless the table already exists."""
        totals = compute_user_rating_totals(history).withColumn("action", F.lit("kept"))
        self._totals.replace(totals, version=0)

    def merge(self, feed: DataFrame) -> None:
        """Add the plays in ``feed`` to the totals, skipping any that were already merged."""
        merge_id = max(self._ledger.version(), 0) + 1
        # Ids increase with arrival time, so Parquet min/max statistics prune most of the ledger.
        in_id_range = F.col("play_id").between(
            *feed.agg(F.min("play_id"), F.max("play_id")).first()
        )
        existing_plays = self._ledger.written_after(0).filter(in_id_range)
        new_plays = deduplicate_plays(feed, "user_id", "rating").join(
            existing_plays, "play_id", "left_anti"
        )
        self._ledger.upsert(new_plays, merge_id)

        pending = self._ledger.written_after(self._totals.version())
        deltas = compute_user_rating_totals(pending)
        current = self._totals.read()
        merged = deltas.join(current, "user_id", "left").select(
            "user_id",
            *[
                (deltas[name] + F.coalesce(current[name], F.lit(0))).alias(name)
                for name in _TOTAL_COLUMNS
            ],
            F.when(current["action"].isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
        )
        self._totals.upsert(merged, merge_id)

    def read(self) -> DataFrame:
        """Return the totals and average ratings; ``action`` records the last change to each row."""
        current = with_avg_rating(self._totals.read())
        return current.select("user_id", *_TOTAL_COLUMNS, "avg_rating", "action")
