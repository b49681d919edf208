"""Row numbering and ranking without moving an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.storage.scratch import materialize


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` to each ``within`` group, sorted by ``order_by``.

    A range-partitioned sort spreads even a very large group across partitions. Rows are numbered
    within each partition, then offset by a running total of the partition sizes. The sorted rows
    are materialized first, because recomputing them could change the partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_slice")
    )
    join_key = F.struct(*within, "_slice").alias("_piece")
    offsets = partition_stats.select(
        join_key, (cumulative_count - 1 - F.col("_last") + start).alias("_shift")
    )
    return (
        sorted_df.select("*", join_key)
        .join(materialize(offsets), "_piece")
        .select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col))
    )


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_k_with_ties(
    df: DataFrame, k: int, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``place`` (SQL ``RANK`` by descending ``count_col``) is at most ``k``.

    Any number of rows may tie, so the window runs over the distinct counts instead of the rows.
    Counts that sum to n have fewer than ``sqrt(2n) + 1`` distinct values.
    """
    distinct_counts = df.groupBy(*within, count_col).agg(F.count("*").alias("_tied"))
    cumulative_count = F.sum("_tied").over(
        Window.partitionBy(*within).orderBy(F.desc(count_col))
    )
    join_key = F.struct(*within, count_col).alias("_level")
    ranks = (
        top_k_per_group(distinct_counts, k, [F.desc(count_col)], within)
        .select(join_key, (cumulative_count - F.col("_tied") + 1).alias("place"))
        .filter(F.col("place") <= k)
    )
    ranked_df = df.select("*", join_key).join(ranks, "_level")
    return ranked_df.select(*df.columns, F.col("place").cast("int"))
