"""Serialize many small records into one compressed binary payload (a *parcel*).

Spark then handles one row per source and destination pair instead of one per record, and each
record takes only a few bytes in a shuffle or file. Compression is lossless.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MIN_BATCH_ROWS = 250_000


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables large enough to fill a payload for each of many destinations."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= _MIN_BATCH_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def argsort_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the indices that sort id pairs, using a much faster single int64 key if both fit."""
    first_range, second_range = (
        int(ids.max()) - int(ids.min()) + 1 for ids in (first, second)
    )
    if first_range * second_range >= 2**63:
        return np.lexsort((second, first))
    return np.argsort((first - first.min()) * second_range + (second - second.min()))


def group_indices_by_key(keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Return each distinct key with its indices, both ascending. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress non-empty arrays with zstd, grouping bytes by offset in the row (byte shuffle)."""
    matrices = (
        np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1)
        for array in arrays
    )
    planes = [matrix.T.tobytes() for matrix in matrices]
    sizes = np.array([len(plane) for plane in planes], np.int64)
    return sizes.tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def decompress_arrays(payload: pa.BinaryScalar, *dtypes) -> list[np.ndarray]:
    """Decompress a ``compress_arrays`` payload, given the row dtype of each array."""
    buffer = payload.as_buffer()
    ends = np.frombuffer(buffer, np.int64, len(dtypes)).cumsum()
    planes = np.frombuffer(
        pa.decompress(buffer[ends.nbytes :], ends[-1], "zstd"), np.uint8
    )
    return [
        np.frombuffer(np.ascontiguousarray(plane.reshape(dtype.itemsize, -1).T), dtype)
        for plane, dtype in zip(np.split(planes, ends[:-1]), map(np.dtype, dtypes))
    ]


def id_changes(ids: np.ndarray) -> np.ndarray:
    """Delta-encode ids by XOR with the previous id; sorted ids produce few set bits."""
    return ids ^ np.append(0, ids[:-1])


def restored_ids(changes: np.ndarray) -> np.ndarray:
    """Decode the XOR deltas from ``id_changes`` back into ids."""
    return np.bitwise_xor.accumulate(changes)
