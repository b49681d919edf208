"""Filter excluded pairs down to those that a search would otherwise score.

The pairs may be an entire play log, of which only a small part falls in a query's probed cells. A
join would shuffle every pair as a row, by candidate and again by query. Instead, pairs are shuffled
as compressed blobs: first to a *shard* of the candidates to look up their cells, then to a *bucket*
of the queries to check their routes. Routes are never replicated, and a shard is replicated only
once per task needed for its pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.parcels import (
    coalesce_batches,
    id_changes,
    compress_arrays,
    argsort_pairs,
    group_indices_by_key,
    restored_ids,
    decompress_arrays,
)
from playlens.search.index import Index
from playlens.storage.scratch import materialize

# Row capacities as multiples of a scoring task's; these tasks hold no vectors, so more rows fit.
_TASK_CANDIDATES = 5
_TASK_STOPS = 10
_TASK_PAIRS = 100
_PAIR_BATCH_SIZE = 1_000_000
_EXCLUSION_COLUMNS = ("query_id", "match_id", "cell")


def assign_exclusion_cells(
    excluded: DataFrame, candidates: DataFrame, num_candidates: int, task_rows: int
) -> DataFrame:
    """Add cell ids to the ``excluded`` pairs and materialize them as blobs with pair counts."""
    query_col, match_col = (
        F.col(key).cast("bigint").alias(key) for key in _EXCLUSION_COLUMNS[:2]
    )
    num_shards = math.ceil(num_candidates / (_TASK_CANDIDATES * task_rows))
    num_replicas = math.ceil(
        _get_num_tasks(excluded, excluded.count() / _TASK_PAIRS / task_rows)
        / num_shards
    )
    first_task = F.pmod(F.hash("match_id"), F.lit(num_shards)) * num_replicas
    pairs = excluded.select(query_col, match_col).where(
        "query_id IS NOT NULL AND match_id IS NOT NULL"
    )
    cell_lookup = candidates.select(match_col, "cell")
    cell_lookup = cell_lookup.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + num_replicas - 1))
    )
    return materialize(
        pairs.withColumn(
            "task", first_task + F.pmod(F.hash("query_id"), F.lit(num_replicas))
        )
        .mapInArrow(_deduplicate_and_pack, "task int, pairs binary")
        .unionByName(cell_lookup, allowMissingColumns=True)
        .repartitionById(num_shards * num_replicas, "task")
        .groupBy("task")
        .applyInArrow(_attach_cells, "count bigint, pairs binary")
    )


def filter_to_probed_cells(
    exclusions: DataFrame, routes: DataFrame, index: Index, task_rows: int
) -> DataFrame:
    """Return the excluded pairs whose cell is probed by their query, with the cell's bundle."""
    probes = routes.selectExpr(
        "bigint(query_id) AS query_id", "flatten(route.cells) AS cells"
    )
    num_probes = probes.agg(F.sum(F.size("cells"))).first()[0] or 0
    num_pairs = exclusions.agg(F.sum("count")).first()[0] or 0
    num_buckets = _get_num_tasks(
        routes, max(num_probes / _TASK_STOPS, num_pairs / _TASK_PAIRS) / task_rows
    )
    bundles = index.bundles

    @F.arrow_udf("int")
    def assign_bucket(query_ids: pa.Array) -> pa.Array:
        return pa.array(_hash_to_buckets(query_ids.to_numpy(), num_buckets))

    def repack_by_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["pairs"]:
                columns = _unpack_columns(blob, len(_EXCLUSION_COLUMNS))
                yield _pack_by_task(_hash_to_buckets(columns[0], num_buckets), *columns)

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_packed_pairs(pa.Table.from_batches(batches), bundles)

    probes = probes.where(F.size("cells") > 0).withColumn(
        "task", assign_bucket("query_id")
    )
    return (
        exclusions.mapInArrow(repack_by_query, "task int, pairs binary")
        .unionByName(probes, allowMissingColumns=True)
        .repartitionById(num_buckets, "task")
        .groupBy("task")
        .applyInArrow(filter_bucket, "query_id bigint, match_id bigint, bundle int")
    )


def _get_num_tasks(df: DataFrame, min_tasks: float) -> int:
    return max(math.ceil(min_tasks), df.sparkSession.sparkContext.defaultParallelism)


def _hash_to_buckets(query_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (pd.util.hash_array(query_ids.copy()) % num_buckets).astype(np.int32)


def _unpack_columns(blob: pa.BinaryScalar, num_columns: int) -> list[np.ndarray]:
    return [
        restored_ids(deltas)
        for deltas in decompress_arrays(blob, *["i8"] * num_columns)
    ]


def _pack_by_task(task_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    blobs = {
        task_id: compress_arrays(*(id_changes(column[indices]) for column in columns))
        for task_id, indices in group_indices_by_key(task_ids)
    }
    arrays = [pa.array(list(blobs), pa.int32()), pa.array(list(blobs.values()))]
    return pa.record_batch(arrays, ["task", "pairs"])


def _get_unique_pair_indices(
    query_ids: np.ndarray, match_ids: np.ndarray
) -> np.ndarray:
    """Return one index per distinct pair, ordered by pair."""
    order = argsort_pairs(query_ids, match_ids)
    query_ids = query_ids[order]
    match_ids = match_ids[order]
    return order[
        np.append(
            True, (query_ids[1:] != query_ids[:-1]) | (match_ids[1:] != match_ids[:-1])
        )
    ]


def _deduplicate_and_pack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        query_ids, match_ids, task_ids = (column.to_numpy() for column in batch.columns)
        indices = _get_unique_pair_indices(query_ids, match_ids)
        yield _pack_by_task(task_ids[indices], query_ids[indices], match_ids[indices])


def _unpack_in_batches(blobs: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Unpack small blobs and yield their query ids and match ids in larger batches."""
    buffer, num_pairs = [], 0
    for blob in blobs:
        buffer.append(_unpack_columns(blob, 2))
        if (num_pairs := num_pairs + len(buffer[-1][0])) >= _PAIR_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield np.concatenate(buffer, axis=1)


def _attach_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    cell_lookup = table.select(["match_id", "cell"]).drop_null()
    candidate_index = pd.Index(cell_lookup["match_id"].to_numpy())
    cell_ids = cell_lookup["cell"].to_numpy()
    for query_ids, match_ids in _unpack_in_batches(table["pairs"].drop_null()):
        indices = _get_unique_pair_indices(query_ids, match_ids)
        positions = candidate_index.get_indexer(match_ids[indices])
        if len(indices := indices[positions >= 0]):
            columns = (
                query_ids[indices],
                match_ids[indices],
                cell_ids[positions[positions >= 0]].astype(np.int64),
            )
            blob = compress_arrays(*map(id_changes, columns))
            yield pa.record_batch({"count": [len(indices)], "pairs": [blob]})


def _filter_packed_pairs(
    table: pa.Table, bundles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    probes = table.select(["query_id", "cells"]).drop_null()
    if not len(probes):
        return
    query_index = pd.Index(probes["query_id"].to_numpy())
    probed_cells = probes["cells"].combine_chunks()
    query_rows = np.arange(len(probed_cells)).repeat(probed_cells.value_lengths())
    probe_keys = pd.Index(query_rows << 32 | probed_cells.flatten().to_numpy())
    for blob in table["pairs"].drop_null():
        query_ids, match_ids, cell_ids = _unpack_columns(blob, len(_EXCLUSION_COLUMNS))
        positions = query_index.get_indexer(query_ids)
        is_probed = (positions >= 0) & (
            probe_keys.get_indexer(positions << 32 | cell_ids) >= 0
        )
        if is_probed.any():
            columns = [
                query_ids[is_probed],
                match_ids[is_probed],
                bundles[cell_ids[is_probed]],
            ]
            yield pa.record_batch(columns, ["query_id", "match_id", "bundle"])
