"""Task-local Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

import numpy as np
import pyarrow as pa

from playlens.llm.ragged import (
    lengths_to_offsets,
    positions_within_runs,
    concat_ranges,
    offsets_to_row_indices,
)
from playlens.llm.texts import Words, splitmix64

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each lowercased, whitespace-delimited word, and per-text offsets."""
    words = Words.between_white_space(texts)
    return words.hashes().astype(np.uint32)[words.codes], words.offsets


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``shingle_size`` words. A shorter or empty text produces one shingle."""
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - shingle_size + 1, 1)
    starts = offsets[:-1] + shingle_size * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + shingle_size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = splitmix64(word_hashes + np.uint64(1))
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift - shingle_size]
        )
    return splitmix64(
        hashes[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def hash_with_occurrence_index(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rehash each shingle with its occurrence index so that repeats within a text are distinct."""
    per_text_hashes = hashes + splitmix64(
        offsets_to_row_indices(offsets).astype(np.uint64)
    )
    order = np.argsort(per_text_hashes, kind="stable")
    occurrence_indices = np.empty(len(hashes), np.uint64)
    occurrence_indices[order] = positions_within_runs(per_text_hashes[order])
    return splitmix64(hashes + occurrence_indices + np.uint64(1))


def sketch(
    texts: pa.Array, shingle_size: int, shingles_per_key: int, num_keys: int
) -> np.ndarray:
    """Compute an Order MinHash signature of ``num_keys`` keys for each text.

    Each key combines, in text order, the ``shingles_per_key`` smallest shingles under one hash
    function. Two texts therefore share a key only if both contain those shingles in the same order.
    """
    hashes, offsets = hash_shingles(*hash_words(texts), shingle_size)
    occurrence_hashes = hash_with_occurrence_index(hashes, offsets)
    positions = np.arange(len(occurrence_hashes), dtype=np.uint64)
    signatures = np.empty((len(texts), num_keys), np.uint64)
    for key_index, seed in enumerate(
        splitmix64(np.arange(1, num_keys + 1, dtype=np.uint64))
    ):
        sort_keys = (
            occurrence_hashes * (seed | np.uint64(1)) & ~_POSITION_MASK
        ) | positions
        selected_positions = np.empty((shingles_per_key, len(texts)), np.intp)
        for min_positions in selected_positions:
            min_positions[:] = (
                np.minimum.reduceat(sort_keys, offsets[:-1]) & _POSITION_MASK
            )
            sort_keys[min_positions] |= ~_POSITION_MASK
        key = np.full(len(texts), seed)
        for position in np.sort(selected_positions, axis=0):
            key = splitmix64(key + occurrence_hashes[position])
        signatures[:, key_index] = key
    return signatures.view(np.int64)
