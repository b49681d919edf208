"""Exact top-k search by inner product over quantised vectors.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair forms a tile, which computes a local top-k list per query. A tree aggregation
merges the lists. Nothing is broadcast, and only pairs in a local top-k list are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.embeddings import fingerprint, is_finite
from playlens.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    positions_within_runs,
    to_lists,
)
from playlens.storage.scratch import materialize

_QUERY_BATCH_SIZE = 128
_INT64_MAX = 2**63 - 1
# Each top-k list is sorted by ``loss`` (the negated score), then by id.
_TOP_K_SCHEMA = "query long, query_id long, shard long, best array<struct<loss: long, vec_id: long>>"


def _quantise(table: pa.Table, scale: int) -> np.ndarray:
    values, _ = from_lists(table["embedding"].combine_chunks())
    dim = len(values) // max(len(table), 1)
    return np.floor(values.astype(np.float64).clip(-1e290, 1e290) * scale).reshape(
        len(table), dim
    )


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, or in Python ints where sums could exceed 2^53."""
    max_safe = math.sqrt(2**53 / max(queries.shape[1], 1))
    is_large_query, is_large_candidate = (
        np.abs(matrix).max(axis=1, initial=0) > max_safe
        for matrix in (queries, candidates)
    )
    products = (
        (queries * ~is_large_query[:, None])
        @ (candidates * ~is_large_candidate[:, None]).T
    ).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    for row_mask, column_mask in (
        (is_large_query, np.ones_like(is_large_candidate)),
        (~is_large_query, is_large_candidate),
    ):
        if row_mask.any() and column_mask.any():
            exact_products = (
                to_python_int(queries[row_mask])
                @ to_python_int(candidates[column_mask]).T
            )
            products[np.ix_(row_mask, column_mask)] = exact_products.clip(
                -_INT64_MAX, _INT64_MAX
            )
    return products


def _compute_tile_top_k(
    queries: pa.Table, shard: pa.Table, k: int, scale: int
) -> pa.Table:
    """Return the top ``k`` candidates in a shard for each query in a block."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_matrix = _quantise(queries, scale)
    candidate_matrix = _quantise(shard, scale)
    batch_results = [np.empty((3, 0), np.int64)]
    for start in range(
        0, len(query_matrix) if len(candidate_ids) else 0, _QUERY_BATCH_SIZE
    ):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        losses = -_compute_inner_products(query_matrix[batch_slice], candidate_matrix)
        is_self_match = query_ids[batch_slice, None] == candidate_ids
        losses[is_self_match] = _INT64_MAX
        kth = min(k, len(candidate_ids)) - 1
        rows, columns = np.nonzero(
            (losses <= np.partition(losses, kth)[:, [kth]]) & ~is_self_match
        )
        matches = np.stack(
            [rows + start, losses[rows, columns], candidate_ids[columns]]
        )
        batch_results.append(
            matches[:, np.lexsort((matches[1], rows))][
                :, positions_within_runs(rows) < k
            ]
        )
    rows, losses, top_ids = np.concatenate(batch_results, axis=1)
    entries = pa.StructArray.from_arrays([losses, top_ids], ["loss", "vec_id"])
    top_k_lists = to_lists(
        entries, lengths_to_offsets(np.bincount(rows, minlength=len(query_matrix)))
    )
    return pa.table(
        [queries["query"], query_ids, queries["shard"], top_k_lists],
        ["query", "query_id", "shard", "best"],
    )


def _merge_top_k(
    top_k_lists: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Tree-aggregate per-shard lists into one per query, merging at most ``fan_in`` at a time."""
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        parent_shard = (F.col("shard") % num_shards).alias("shard")
        top_k_lists = top_k_lists.groupBy("query", "query_id", parent_shard).agg(
            merged_top_k
        )
    return top_k_lists


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"), fingerprint("embedding"))
        .agg(F.first("embedding").alias("embedding"))
        .select("vec_id", "embedding", F.size("embedding").alias("width"))
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_rows: int = 16_384,
    shard_rows: int = 8_192,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each component x is quantised to ``floor(scale * x)``. The score is the exact inner product,
    clamped to the int64 range, and ties are broken by ascending id. A query is compared with every
    vector that has the same dimension and a different id. Duplicate rows are dropped; distinct
    vectors that share an id are all retained, and each such query gets its own top-k list. Rows
    with a null id, a null vector, or a null or non-finite component are excluded.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = materialize(
        _deduplicate_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    candidates = materialize(_deduplicate_vectors(candidates))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def group_by_tile(df, bucket_col, num_buckets, replica_col, num_replicas):
        bucket_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets))
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        tiled = df.withColumn(bucket_col, bucket_id).withColumn(replica_col, replica_id)
        return tiled.groupBy("width", "block", "shard")

    top_k_lists = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _compute_tile_top_k(block, shard, k, scale),
            _TOP_K_SCHEMA,
        )
    )
    return (
        _merge_top_k(top_k_lists, num_shards, k, fan_in)
        .select("query_id", F.posexplode("best").alias("place", "match"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "match.vec_id",
            (-F.col("match.loss")).alias("score"),
        )
    )
