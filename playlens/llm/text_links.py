"""Task-local verification of near-duplicate candidates, given as word hashes in ``words``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from playlens.llm.alignment import max_edit_distance, is_similar
from playlens.llm.order_minhash import hash_shingles, hash_with_occurrence_index
from playlens.llm.ragged import from_binary, offsets_to_row_indices, row_sums
from playlens.llm.texts import SLICE_BYTES, rebatch_by_bytes

_SHINGLE_BATCH_SIZE = 2048


def _compute_shingles(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(*from_binary(words, np.uint32), size)


def filter_similar_pairs(
    batches: Iterable[pa.RecordBatch], size: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``node`` and ``leader`` for rows whose ``words`` are similar to ``leader_words``."""
    for batch in rebatch_by_bytes(batches, SLICE_BYTES):
        shingles = [
            _compute_shingles(batch[name], size) for name in ("words", "leader_words")
        ]
        pairs = zip(*(np.split(hashes, offsets[1:-1]) for hashes, offsets in shingles))
        yield batch.select(["node", "leader"]).filter(
            [is_similar(*p, similarity) for p in pairs]
        )


def explode_shingles(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``words``, the last column, into one row per occurrence-indexed ``shingle``."""
    for batch in rebatch_by_bytes(batches, SLICE_BYTES):
        hashes, offsets = _compute_shingles(batch["words"], size)
        rows = batch.drop_columns("words").take(offsets_to_row_indices(offsets))
        yield rows.append_column(
            "shingle", pa.array(hash_with_occurrence_index(hashes, offsets).view("i8"))
        )


def _find_candidate_pairs(
    hashes, offsets, groups, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate text indices and a mask of the pairs that share enough shingles to match.

    No cross-group match is missed: any shingle an alignment leaves unedited is in both texts.
    """
    lengths = np.diff(offsets)
    text_indices = offsets_to_row_indices(offsets)
    min_overlap = lengths - max_edit_distance(lengths, similarity)
    distinct, shingle_ids = np.unique(
        hash_with_occurrence_index(hashes, offsets), return_inverse=True
    )
    shingle_group = np.empty(len(distinct), groups.dtype)
    is_cross_group = np.zeros(len(distinct), bool)
    shingle_group[shingle_ids] = groups[text_indices]
    is_cross_group[shingle_ids[shingle_group[shingle_ids] != groups[text_indices]]] = (
        True
    )
    is_candidate = row_sums(is_cross_group[shingle_ids], offsets) >= min_overlap
    shingle_mask = is_cross_group[shingle_ids] & is_candidate[text_indices]
    rows = (np.cumsum(is_candidate) - 1)[text_indices[shingle_mask]]
    chunks, columns = np.divmod(
        np.unique(shingle_ids[shingle_mask], return_inverse=True)[1],
        _SHINGLE_BATCH_SIZE,
    )
    overlap = np.zeros(
        (is_candidate.sum(),) * 2, np.float32 if lengths.max() < 1 << 24 else np.float64
    )
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(overlap), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlap += incidence @ incidence.T
    has_min_overlap = overlap >= min_overlap[is_candidate]
    return np.flatnonzero(is_candidate), has_min_overlap & has_min_overlap.T


def link_tile(tile: pa.Table, size: int, similarity: float) -> pa.Table:
    """Return edges that connect a tile's groups wherever two of their texts are near duplicates.

    Pairs that are already connected are skipped, so n near duplicates take about n alignments.
    """
    hashes, offsets = _compute_shingles(tile["words"], size)
    groups = tile["group"].to_numpy()
    candidates, pair_mask = _find_candidate_pairs(hashes, offsets, groups, similarity)
    order_keys = (
        candidates
        if tile["diagonal"][0].as_py()
        else tile["block"].to_numpy()[candidates]
    )
    pair_mask &= order_keys[:, None] < order_keys
    sequences = [hashes[offsets[row] : offsets[row + 1]] for row in candidates]
    components, edges = groups[candidates], []
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        for j in np.flatnonzero(pair_mask[i] & (components != components[i])):
            if components[i] != components[j] and is_similar(
                sequences[i], sequences[j], similarity
            ):
                low, high = sorted((components[i], components[j]))
                edges.append((high, low))
                components[components == high] = low
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "leader"]
    )
