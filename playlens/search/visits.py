"""Join queries with the candidates in their probed cells and score them in bounded-size tasks."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordering import top_k_per_group
from playlens.search.exclusions import filter_to_probed_cells
from playlens.search.index import Index
from playlens.search.scoring import (
    MATCH_SCHEMA,
    Metric,
    best_matches,
    prune_queries_by_distance,
)
from playlens.storage.scratch import literal_table

# Below this many scores, task startup overhead exceeds the compute time.
_MIN_TASK_SCORES = 500_000
# Approximate limit on the matches a task buffers before reducing them to the top k per query.
_MATCHES_AT_ONCE = 1_000_000


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-task matches into the overall top ``k`` for each query."""
    return top_k_per_group(
        matches, k, [F.desc("score"), "match_id"], within=["query_id"]
    )


def score_broadcast(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` matches per query, broadcasting candidates that must fit in one task."""
    sc = queries.sparkSession.sparkContext
    broadcast_candidates = sc.broadcast(candidates.toArrow())
    # Query rows are small but expensive to score, so do not rely on size-based partitioning.
    num_partitions = max(sc.defaultParallelism, len(queries.inputFiles()) // 2)
    if exclusions is not None:
        excluded_pairs = exclusions.join(
            F.broadcast(candidates.select("match_id")), "match_id"
        )
        queries = _with_exclusions(queries, excluded_pairs, ["query_id"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(
                pa.table(batch), broadcast_candidates.value, k, metric
            ).to_batches()

    return queries.repartition(num_partitions, "query_id").mapInArrow(
        score_batches, MATCH_SCHEMA
    )


def score_visits(
    routes: DataFrame,
    candidates: DataFrame,
    index: Index,
    k: int,
    metric: Metric,
    task_rows: int,
    cell_exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` matches per query and shard from the cells in the query's ``route``.

    Each bundle's candidates are hash-partitioned into *shards* and its queries into *lanes*, both
    sized for at most ``task_rows`` rows. A task scores one lane against one shard and emits only
    the top matches, so skew on either side cannot overload it. ``cell_exclusions`` holds the
    excluded pairs as stored by ``assign_exclusion_cells``.
    """
    spark = routes.sparkSession
    bundle_sizes = index.bundle_sizes()
    axes = index.cells.axes
    probes = routes.select("query_id", "vector", "floor", F.inline("route"))
    cores = spark.sparkContext.defaultParallelism
    probe_counts = dict(probes.groupBy("bundle").count().collect())
    total_scores = sum(
        count * bundle_sizes[bundle] for bundle, count in probe_counts.items()
    )
    scores_per_task = max(total_scores / cores, _MIN_TASK_SCORES)

    layout_rows, num_tasks, shuffle_rows = [], 0, 0
    for bundle, count in sorted(probe_counts.items()):
        num_shards = math.ceil(bundle_sizes[bundle] / task_rows)
        num_lanes = math.ceil(
            max(
                count / task_rows,
                count * bundle_sizes[bundle] / num_shards / scores_per_task,
            )
        )
        layout_rows.append((bundle, num_shards, num_lanes, num_tasks))
        num_tasks += num_shards * num_lanes
        shuffle_rows += count * num_shards + bundle_sizes[bundle] * num_lanes
    layout = F.broadcast(
        literal_table(
            spark, layout_rows, "bundle int, shards int, lanes int, first int"
        )
    )
    num_partitions = max(min(num_tasks, max(cores, shuffle_rows // task_rows)), 1)

    candidates = candidates.join(layout, "bundle").withColumn(
        "shard", _hash_partition_id("match_id", "shards")
    )
    probes = probes.join(layout, "bundle").withColumn(
        "shard", _explode_partition_ids("shards")
    )
    if cell_exclusions is not None:
        excluded_pairs = filter_to_probed_cells(
            cell_exclusions, routes, index, task_rows
        ).join(layout, "bundle")
        excluded_pairs = excluded_pairs.withColumn(
            "shard", _hash_partition_id("match_id", "shards")
        )
        probes = _with_exclusions(
            probes, excluded_pairs, ["query_id", "bundle", "shard"]
        )

    def group_by_task(df: DataFrame, lane_id: Column):
        task_id = F.col("first") + F.col("shard") * F.col("lanes") + F.col("lane")
        df = df.withColumn("lane", lane_id).withColumn("task", task_id)
        df = df.drop("bundle", "shard", "shards", "lane", "lanes", "first")
        # New expression IDs avoid ambiguous columns when both sides of the cogroup share a source.
        return (
            df.toDF(*df.columns).repartitionById(num_partitions, "task").groupBy("task")
        )

    def score_task(queries: pa.Table, shard: pa.Table) -> pa.Table:
        results = [best_matches(queries[:0], shard[:0], k, metric)]
        if len(queries) and len(shard):
            shard, indices_by_cell = shard.combine_chunks(), _group_by_cell(
                shard["cell"], np.arange(len(shard))
            )
            candidates_by_cell = {
                cell: shard.take(indices) for cell, indices in indices_by_cell.items()
            }
            results += [
                _probe_cells(batch, candidates_by_cell, axes, k, metric)
                for batch in _iter_query_batches(queries, k)
            ]
        return pa.concat_tables(results)

    grouped_queries = group_by_task(probes, _hash_partition_id("query_id", "lanes"))
    grouped_candidates = group_by_task(candidates, _explode_partition_ids("lanes"))
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        score_task, MATCH_SCHEMA
    )


def _group_by_cell(
    cells: pa.Array | pa.ChunkedArray, row_indices: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(cells := cells.to_numpy(), kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells, np.split(row_indices[order], starts[1:])))


def _iter_query_batches(queries: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield batches of queries whose matches across all probed cells fit in memory."""
    cumulative_matches = (
        pc.list_value_length(queries["cells"]).to_numpy().cumsum(dtype=np.int64) * k
    )
    _, starts = np.unique(cumulative_matches // _MATCHES_AT_ONCE, return_index=True)
    for start, stop in pairwise([*starts, len(queries)]):
        yield queries[start:stop].combine_chunks()


def _probe_cells(
    queries: pa.Table,
    candidates_by_cell: dict[int, pa.Table],
    axes: np.ndarray,
    k: int,
    metric: Metric,
) -> pa.Table:
    """Return each query's top ``k`` across its cells, raising its score threshold cell by cell."""
    probed_cells = queries["cells"].combine_chunks()
    query_indices = np.arange(len(queries))
    thresholds = queries["floor"].to_numpy().copy()
    indexed_queries = queries.drop_columns(["query_id", "cells", "floor"])
    indexed_queries = indexed_queries.append_column("query_id", pa.array(query_indices))
    results = [best_matches(indexed_queries[:0], indexed_queries[:0], k, metric)]
    # Start with the last cells: their vectors have the largest norms and raise dot-product thresholds most.
    indices_by_cell = _group_by_cell(
        probed_cells.flatten(), query_indices.repeat(probed_cells.value_lengths())
    )
    for cell in sorted(
        indices_by_cell.keys() & candidates_by_cell.keys(), reverse=True
    ):
        cell_queries = indexed_queries.take(indices_by_cell[cell]).append_column(
            "floor", pa.array(thresholds[indices_by_cell[cell]])
        )
        if metric is Metric.DISTANCE:
            cell_queries = prune_queries_by_distance(
                cell_queries, candidates_by_cell[cell], axes
            )
        results.append(best_matches(cell_queries, candidates_by_cell[cell], k, metric))
        row_indices, ranks, _, scores = (
            column.to_numpy() for column in results[-1].columns
        )
        np.maximum.at(thresholds, row_indices[ranks == k], scores[ranks == k])

    matches = pa.concat_tables(results)
    matches = matches.filter(
        matches["score"].to_numpy() >= thresholds[matches["query_id"].to_numpy()]
    )
    row_indices, _, match_ids, scores = (
        column.to_numpy() for column in matches.columns
    )
    order = np.lexsort((match_ids, -scores, row_indices))
    row_indices = row_indices[order]
    ranks = np.arange(1, len(row_indices) + 1) - np.searchsorted(
        row_indices, row_indices
    )
    columns = [
        queries["query_id"].to_numpy()[row_indices],
        ranks,
        match_ids[order],
        scores[order],
    ]
    return pa.table([column[ranks <= k] for column in columns], schema=matches.schema)


def _with_exclusions(queries: DataFrame, pairs: DataFrame, key: list[str]) -> DataFrame:
    """Add an ``excluded`` array of match IDs, bounded in size by one task's candidate count."""
    exclusion_lists = pairs.groupBy(*key).agg(
        F.collect_set("match_id").alias("excluded")
    )
    return queries.join(exclusion_lists.hint("merge"), key, "left")


def _hash_partition_id(id_column: str, partition_count_column: str) -> Column:
    return F.pmod(
        F.hash(F.col(id_column).cast("bigint")), F.col(partition_count_column)
    )


def _explode_partition_ids(partition_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(partition_count_column) - 1))
