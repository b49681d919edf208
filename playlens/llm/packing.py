"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on its tokens, segments and loss tokens. Examples are split into chunks
that each fit in a sequence. The dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011)
then fills one sequence at a time, choosing the chunk that best matches the remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.splitting import TOKEN_DTYPE
from playlens.storage.scratch import materialize


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def split_into_chunks(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_tokens_col: str | None = None,
) -> DataFrame:
    """Split each example's ``ids`` into the fewest chunks that each fit in a sequence.

    ``prompt_tokens_col`` names the column with the number of leading tokens excluded from the loss;
    null means zero. Each chunk has ``doc_id``, ``start``, ``length``, ``loss_tokens``,
    ``doc_tokens`` and its slice of ``ids``. Examples with null or empty ids produce no chunks.
    Examples are not deduplicated.
    """
    doc_tokens = F.col("doc_tokens")
    prompt_tokens = F.col("prompt")
    start = F.col("start")
    with_lengths = examples.select(
        "doc_id",
        "ids",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("doc_tokens"),
        F.greatest(prompt_tokens_col or F.lit(0), F.lit(0))
        .cast("long")
        .alias("prompt"),
    ).filter(doc_tokens > 0)

    def get_chunk_end(chunk_start):
        return F.least(
            doc_tokens,
            chunk_start + limits.tokens,
            F.greatest(chunk_start, prompt_tokens) + limits.loss_tokens,
        )

    prompt_starts = F.sequence(
        F.lit(0), F.least(prompt_tokens, doc_tokens - 1), F.lit(limits.tokens)
    )
    next_start = get_chunk_end(F.array_max(prompt_starts))
    completion_starts = F.sequence(
        next_start, doc_tokens - 1, F.lit(min(limits.tokens, limits.loss_tokens))
    )
    starts = F.when(
        next_start < doc_tokens, F.concat(prompt_starts, completion_starts)
    ).otherwise(prompt_starts)
    length = get_chunk_end(start) - start
    byte_offset, byte_count = (
        (n * TOKEN_DTYPE.itemsize).cast("int") for n in (start, length)
    )
    return with_lengths.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        length.alias("length"),
        F.greatest(
            get_chunk_end(start) - F.greatest(start, prompt_tokens), F.lit(0)
        ).alias("loss_tokens"),
        "doc_tokens",
        F.col("ids").substr(byte_offset + 1, byte_count).alias("ids"),
    )


def bin_pack_sequences(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of ``demands`` packed into each sequence, in placement order.

    Each step picks, among the chunks that still fit, the one with the largest dot product of demand
    and remaining capacity. Both are normalized by capacity, and scarcer resources get more weight.
    """
    unique_demands, demand_ids = np.unique(demands, axis=0, return_inverse=True)
    if (unique_demands > capacity).any():
        raise ValueError(
            "a piece is larger than a sequence; cut it under the same limits"
        )
    pending_rows = [[] for _ in unique_demands]
    for row, demand_id in enumerate(demand_ids.ravel().tolist()):
        pending_rows[demand_id].append(row)
    weighted_demands = (
        unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    demands_by_resource = np.ascontiguousarray(unique_demands.T)
    has_pending = np.ones(len(unique_demands), bool)
    while has_pending.any():
        remaining_capacity = capacity.copy()
        packed_rows = []
        while (
            fits := has_pending
            & (demands_by_resource <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            demand_id = np.where(
                fits, weighted_demands @ remaining_capacity, -1.0
            ).argmax()
            packed_rows.append(pending_rows[demand_id].pop())
            has_pending[demand_id] = bool(pending_rows[demand_id])
            remaining_capacity -= unique_demands[demand_id]
        yield packed_rows


def _pack_pool(chunks: pa.ChunkedArray, limits: SequenceLimits) -> pa.Table:
    pool = pa.Table.from_struct_array(chunks).sort_by("sequence_id")
    chunk_ids = pool["sequence_id"].to_numpy()
    lengths = pool["length"].to_numpy()
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
    )
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
    for rows in bin_pack_sequences(demands, capacity):
        sequence_ids[rows] = chunk_ids[rows[0]]
        offsets[rows] = np.cumsum(lengths[rows]) - lengths[rows]
    return pa.table([*pool.columns[:-2], sequence_ids, offsets], pool.column_names)


def assign_chunks_to_sequences(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 8192
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, preserving other columns.

    A full chunk forms its own sequence and skips the shuffle. Partial chunks are hash-partitioned
    into pools of about ``pool_size``, regardless of skew in their ids, and each pool is packed by
    one task. Sequence ids are unique but not consecutive. They are generated once and materialized,
    so task retries are deterministic.
    """
    chunks_with_ids = materialize(
        chunks.drop("sequence_id", "offset").withColumns(
            {
                "sequence_id": F.monotonically_increasing_id(),
                "offset": F.lit(0).cast("long"),
            }
        )
    )
    is_full = (F.col("length") == limits.tokens) & (
        F.col("loss_tokens") <= limits.loss_tokens
    )
    partial_chunks = chunks_with_ids.filter(~is_full)
    num_pools = max(1, math.ceil(partial_chunks.count() / pool_size))
    packed_chunks = (
        partial_chunks.select(F.struct("*").alias("piece"))
        .withColumn("pool", F.pmod(F.hash("piece.sequence_id"), F.lit(num_pools)))
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool["piece"], limits), chunks_with_ids.schema
        )
    )
    return chunks_with_ids.filter(is_full).union(packed_chunks)


def assemble_sequences(
    assigned_chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Build one row per sequence with its ``ids`` and per-segment ``lengths`` and ``loss_tokens``.

    A sequence is padded to the token limit unless its length is a power of two.
    """
    segment = F.struct("offset", "length", "loss_tokens", "ids")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("used"),
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(
        limits.tokens
    )
    concatenated_ids = F.aggregate(
        "segments.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(
            concatenated_ids,
            (padded_length * TOKEN_DTYPE.itemsize).cast("int"),
            pad_bytes,
        ).alias("ids"),
        F.col("segments.length").alias("lengths"),
        F.col("segments.loss_tokens").alias("loss_tokens"),
    )
