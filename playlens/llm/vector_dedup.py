"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots in order (Chávez, Figueroa and Navarro, 2008), and the
vector is added to the inverted lists of the first few. Two vectors in a list that share enough
pivots form a candidate pair, which is verified by cosine similarity. Pairs are never shuffled:
each task returns a link count per vector and only enough edges to preserve connectivity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix, to_matrix
from playlens.llm.components import find_component_roots
from playlens.llm.embeddings import fingerprint, is_finite
from playlens.llm.sampling import bounded_sample
from playlens.llm.tiles import replicate_to_tiles
from playlens.storage.scratch import materialize, workspace

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. ``block_rows`` controls task size and does not affect the result."""

    sample_rows: int = 2048
    """Maximum number of vectors sampled as pivots, which bounds the broadcast size."""
    described_by: int = 12
    """Number of nearest pivots in a vector's signature."""
    filed_under: int = 5
    """Number of inverted lists each vector is added to, nearest pivot first."""
    min_shared: int = 3
    """Minimum number of signature pivots a candidate pair must share; at least two."""
    block_rows: int = 2048


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) so that squaring cannot overflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots separated by at least three times the threshold angle, capped at 90 degrees.

    Many pivots within one near-duplicate cluster would give its members unrelated signatures.
    """
    embeddings = (
        bounded_sample(vectors, index.sample_rows, "print")
        .toArrow()["embedding"]
        .to_numpy()
    )
    dim = max(map(len, embeddings), default=1)
    sample = _l2_normalize(
        np.array([np.resize(v, dim) for v in embeddings] or [[1]], np.float64)
    )
    max_similarity = math.cos(min(3 * math.acos(threshold), math.pi / 2))
    is_pivot = np.ones(len(sample), bool)
    for i in range(len(sample)):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= sample[i + 1 :] @ sample[i] < max_similarity
    return sample[is_pivot]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, count: int
) -> DataFrame:
    """Add ``nearest``: the indices of the ``count`` nearest pivots, nearest first."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_signatures(batches):
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique():
                same_dim_rows = batch.filter(pc.equal(dims, dim))
                unit_pivots = _l2_normalize(
                    broadcast_pivots.value.take(range(dim.as_py()), axis=1, mode="wrap")
                )
                for start in range(0, len(same_dim_rows), _ROW_BATCH_SIZE):
                    chunk = same_dim_rows.slice(start, _ROW_BATCH_SIZE)
                    distances = (
                        -_l2_normalize(to_matrix(chunk["embedding"])) @ unit_pivots.T
                    )
                    unsorted_nearest = np.argpartition(distances, count - 1)[:, :count]
                    order = np.argsort(
                        np.take_along_axis(distances, unsorted_nearest, 1),
                        kind="stable",
                    )
                    nearest = np.take_along_axis(unsorted_nearest, order, 1).astype(
                        np.int32
                    )
                    yield chunk.append_column("nearest", from_matrix(nearest))

    output_template = vectors.withColumn("nearest", F.lit(None).cast("array<int>"))
    return vectors.mapInArrow(add_signatures, output_template.schema)


def _tile_inverted_lists(signatures: DataFrame, index: PivotIndex, store) -> DataFrame:
    """Split the inverted lists into tiles of bounded size.

    A long list is compared block by block, which replicates each vector once per block. When there
    are more blocks than other pivots in the signature, the list is first subpartitioned into
    ``parts`` by a second pivot, since every candidate pair shares at least two.
    """

    def with_group_size(df, *keys):
        group_sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
        oversized_groups = store(group_sizes.filter(F.col("size") > index.block_rows))
        return df.join(oversized_groups, list(keys), "left").fillna({"size": 1})

    postings = signatures.withColumn("width", F.size("embedding")).withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.filed_under))
    )
    other_pivots = F.array_remove("nearest", F.col("pivot"))
    num_blocks = F.ceil(F.col("size") / index.block_rows)
    num_parts = F.when(
        F.size(other_pivots).between(1, num_blocks - 1),
        F.size(other_pivots) * num_blocks,
    ).otherwise(1)
    part_ids = F.array_distinct(
        F.transform(other_pivots, lambda pivot: pivot % F.col("parts"))
    )
    partitioned_postings = (
        with_group_size(postings, "width", "pivot")
        .withColumn("parts", num_parts)
        .withColumn("part", F.explode_outer(part_ids))
        .fillna({"part": 0})
        .drop("size")
    )
    postings_with_size = with_group_size(partitioned_postings, "width", "pivot", "part")
    return replicate_to_tiles(
        postings_with_size, F.pmod(F.xxhash64("node"), num_blocks), num_blocks
    )


def _iter_candidate_masks(tile: pa.Table, index: PivotIndex):
    """Yield row slices of a tile, each with a mask of its candidate pairs against all rows.

    A pair can appear in several inverted lists. To avoid duplicates, it is a candidate only in the
    list of its lowest common pivot, within the subpartition of its lowest other shared pivot.
    """
    nearest = to_matrix(tile["nearest"]).astype(np.int64)
    pivot, part_id, num_parts, is_diagonal = (
        tile[name][0].as_py() for name in ("pivot", "part", "parts", "diagonal")
    )
    pivots, local_pivot_ids = np.unique(nearest, return_inverse=True)
    local_pivot_ids = local_pivot_ids.reshape(nearest.shape)
    row_indices = np.arange(len(nearest))
    in_signature, in_inverted_list = np.zeros((2, len(pivots), len(row_indices)), bool)
    in_signature[local_pivot_ids, row_indices[:, None]] = True
    in_inverted_list[local_pivot_ids[:, : index.filed_under], row_indices[:, None]] = (
        True
    )
    in_inverted_list[pivots >= pivot], in_signature[pivots == pivot] = False, False
    order_keys = row_indices if is_diagonal else tile["block"].to_numpy()
    for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
        row_slice = slice(start, start + _ROW_BATCH_SIZE)
        pair_mask = order_keys[row_slice, None] < order_keys
        for column in local_pivot_ids[row_slice, : index.filed_under].T:
            pair_mask &= ~in_inverted_list[column]
        shared_counts = np.ones(pair_mask.shape, np.uint8)
        for column in np.sort(local_pivot_ids[row_slice]).T:
            in_other_part = (pivots[column] % num_parts != part_id)[:, None]
            pair_mask &= ~(in_signature[column] & in_other_part & (shared_counts == 1))
            shared_counts += in_signature[column]
        yield row_slice, pair_mask & (
            shared_counts >= min(index.min_shared, nearest.shape[1])
        )


def _verify(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Return each linked vector's link count and component root (minimum node) within a tile."""
    vectors = _rescale_rows(to_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for row_slice, candidates in _iter_candidate_masks(tile, index):
        left = np.flatnonzero(candidates.any(axis=1))
        right = np.flatnonzero(candidates.any(axis=0))
        candidates = candidates[left][:, right]
        left = left + row_slice.start
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        is_linked = candidates & (similarities >= threshold)
        for row in np.flatnonzero(is_linked.any(axis=1)):
            source = left[row]
            neighbours = right[is_linked[row]]
            link_counts[source] += copy_counts[neighbours].sum()
            link_counts[neighbours] += copy_counts[source]
            if (
                len(roots_to_merge := np.unique(roots[np.append(neighbours, source)]))
                > 1
            ):
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they are a candidate pair in the index and their float64 cosine
    similarity is at least ``threshold``. ``component_id`` is the minimum id in the connected
    component, and ``kept`` is true for that id. Identical vectors, including duplicate rows, are
    always linked and are indexed once. Vectors of different dimensions are never linked. A vector
    that is null, empty or zero, has a null or non-finite element, or has a null id gets no links.
    ``kept`` is false for a null id.
    """
    if index.min_shared < 2:
        raise ValueError("a candidate pair must share at least two pivots")
    is_finite_nonzero = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    is_valid = F.col("vec_id").isNotNull() & is_finite_nonzero
    fingerprinted = vectors.select(
        "vec_id", "embedding", F.when(is_valid, fingerprint("embedding")).alias("print")
    )
    with workspace(vectors.sparkSession) as store:
        distinct_vectors = store(
            fingerprinted.filter(is_valid)
            .groupBy("print")
            .agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        pivots = _choose_pivots(distinct_vectors, threshold, index)
        signature_length = min(index.described_by, len(pivots))
        signatures = store(
            _with_nearest_pivots(
                distinct_vectors.select("node", "copies", "embedding"),
                pivots,
                signature_length,
            )
        )
        tile_links = store(
            _tile_inverted_lists(signatures, index, store)
            .groupBy("width", "pivot", "part", "tile")
            .applyInArrow(
                lambda tile: _verify(tile, threshold, index),
                "node long, root long, links long",
            )
        )
        linked_vectors = store(
            distinct_vectors.join(
                tile_links.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                find_component_roots(tile_links.select("node", "root")), "node", "left"
            )
            .select(
                "print",
                "first_id",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("root"),
            )
            .filter(F.col("n_links") > 0)
        )
        component_ids = store(
            linked_vectors.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        assignments = materialize(
            linked_vectors.join(component_ids, "root").select(
                "print", "n_links", "component_id"
            )
        )
    component_id = F.coalesce("component_id", "vec_id")
    return fingerprinted.join(assignments, "print", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
