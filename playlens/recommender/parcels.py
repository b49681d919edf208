"""Compressed binary encoding of the rating pairs and factors that the ALS solver shuffles."""

import numpy as np
import pandas as pd
import pyarrow as pa

from playlens.functions.parcels import (
    id_changes,
    compress_arrays,
    restored_ids,
    decompress_arrays,
)
from playlens.recommender.normal_equations import TOTAL_COLUMNS

# ``lent`` flags a pair that is stored on this side only, because its ``other`` id is a hot key.
WEIGHTED_PAIR_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("other", "i8"),
        ("lent", "?"),
        *((name, "f8") for name in TOTAL_COLUMNS),
    ]
)


def pack_pairs(pairs: np.ndarray) -> bytes:
    """Encode sorted weighted pairs as a compressed payload, dictionary-encoding their totals."""
    codes = pairs["lent"].astype(np.int64)
    for name in TOTAL_COLUMNS:
        column_codes, uniques = pd.factorize(pairs[name].copy().view(np.int64))
        codes, _ = pd.factorize(codes * len(uniques) + column_codes)
    row_by_code = np.empty(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(pairs))
    dictionary = pairs.take(row_by_code)
    dictionary["id"] = dictionary["other"] = 0
    return compress_arrays(
        id_changes(pairs["id"]),
        id_changes(pairs["other"]),
        codes.astype(np.int32),
        dictionary,
    )


def unpack_pairs(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate the weighted pairs in ``payloads``, preserving order."""
    buffer = bytearray()
    for payload in payloads:
        id_deltas, other_deltas, codes, dictionary = decompress_arrays(
            payload, "i8", "i8", "i4", WEIGHTED_PAIR_DTYPE
        )
        pairs = dictionary.take(codes)
        pairs["id"], pairs["other"] = map(restored_ids, (id_deltas, other_deltas))
        buffer += pairs.view(np.uint8).data
    return np.frombuffer(buffer, WEIGHTED_PAIR_DTYPE)


def pack_factors(ids: np.ndarray, features: np.ndarray) -> bytes:
    """Encode sorted ids and their factors as a compressed payload."""
    return compress_arrays(id_changes(ids), features.astype(np.float32))


def unpack_factors(
    payloads: pa.ChunkedArray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ids and factors in ``payloads``, skipping nulls."""
    ids, features = bytearray(), bytearray()
    for payload in payloads:
        if payload.is_valid:
            id_deltas, vectors = decompress_arrays(payload, "i8", ("f4", (rank,)))
            ids += restored_ids(id_deltas).data
            features += vectors.data
    return np.frombuffer(ids, np.int64), np.frombuffer(features, np.float32).reshape(
        -1, rank
    )
