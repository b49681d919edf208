"""Score a bounded set of queries against a bounded set of candidates within a single task."""

from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa

from playlens.functions.vectors import from_matrix, to_matrix

MATCH_SCHEMA = "query_id bigint, place int, match_id bigint, score double"

# Target number of scores per tile, with a minimum row count to keep BLAS efficient.
_TILE_SIZE = 1 << 18
_TILE_ROWS = 64
# Number of highest-norm candidates scored first, in order to prune low-norm ones.
_NUM_TOP_CANDIDATES = 256


class Metric(Enum):
    """Similarity metric used for scoring. Higher is always better."""

    DOT = "the dot product"
    DISTANCE = "minus the squared Euclidean distance"


def relax_lower_bounds(lower_bounds: np.ndarray) -> np.ndarray:
    """Subtract a tolerance from the bounds so that rounding error never prunes a valid match."""
    return lower_bounds - 1e-9 * (1 + np.abs(lower_bounds))


def prune_queries_by_distance(
    queries: pa.Table, candidates: pa.Table, axes: np.ndarray
) -> pa.Table:
    """Keep the queries whose ``floor`` (a negative squared distance) some candidate could meet.

    Each vector is reduced to its projection onto a few orthonormal ``axes`` plus its residual norm.
    Distances between reduced vectors are much cheaper to compute and never exceed the true ones.
    """
    query_vectors = to_matrix(queries["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    origin = candidate_vectors.mean(axis=0)

    def reduce_dimensions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        projected = vectors @ axes
        residual_norms = np.sqrt((sq_norms - (projected**2).sum(axis=1)).clip(min=0))
        # Shrink the squared norms slightly to absorb rounding error from the square root.
        return np.c_[projected, residual_norms], sq_norms * (1 - 1e-6)

    left, left_sq_norms = reduce_dimensions(query_vectors - origin)
    right, right_sq_norms = reduce_dimensions(candidate_vectors - origin)
    upper_bounds = (left @ (2 * right.T) - right_sq_norms).max(axis=1) - left_sq_norms
    return queries.filter(
        upper_bounds >= relax_lower_bounds(queries["floor"].to_numpy())
    )


def best_matches(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Return each query's top ``k`` candidates, breaking ties by ascending id.

    ``queries`` has ``query_id`` and ``vector``, and optionally a ``floor`` (minimum score) and a
    list of ``excluded`` ids. ``candidates`` has ``match_id`` and ``vector``.
    """
    columns = {
        "query_id": "int64",
        "place": "int32",
        "match_id": "int64",
        "score": "float64",
    }
    schema = pa.schema(columns.items())
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    column_chunks = zip(
        *_Scorer(queries, candidates.sort_by("match_id"), k, metric).matches()
    )
    return pa.table([np.concatenate(chunks) for chunks in column_chunks], schema=schema)


def compute_dot_lower_bounds(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best dot product, allowing for rounding error."""
    query_table, candidate_table = (
        pa.table({key: np.arange(len(vectors)), "vector": from_matrix(vectors)})
        for key, vectors in (("query_id", queries), ("match_id", candidates))
    )
    kth_scores = np.full(len(queries), -np.inf)
    for rows, ranks, _, scores in _Scorer(
        query_table, candidate_table, k, Metric.DOT
    ).matches():
        kth_scores[rows[ranks == k]] = scores[ranks == k]
    max_norm = np.linalg.norm(candidates, axis=1).max()
    return kth_scores - 1e-12 * max_norm * np.linalg.norm(queries, axis=1)


class _Scorer:
    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int, metric: Metric):
        self.k, self.metric = k, metric
        self.query_ids = queries["query_id"].to_numpy()
        self.queries = to_matrix(queries["vector"])
        self.ids = candidates["match_id"].to_numpy()
        self.vectors = to_matrix(candidates["vector"])
        self.query_squares = (self.queries**2).sum(axis=1)
        self.squares = (self.vectors**2).sum(axis=1)
        self.floors = np.full(len(queries), -np.inf)
        if "floor" in queries.column_names:
            self.floors = relax_lower_bounds(queries["floor"].to_numpy())
        self.excluded = None
        if "excluded" in queries.column_names:
            self.excluded = queries["excluded"].combine_chunks()
        if metric is Metric.DISTANCE:
            # Append two coordinates so that the distance score becomes a single dot product.
            self.queries = np.c_[
                2 * self.queries, self.query_squares, -np.ones(len(queries))
            ]
            self.vectors = np.c_[self.vectors, -np.ones(len(candidates)), self.squares]

    def matches(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield top-k matches per tile of queries, skipping candidates whose norm is too small."""
        min_sq_norms = self._squares_needed()
        pending = np.argsort(min_sq_norms)
        while len(pending):
            threshold = min_sq_norms[pending[0]]
            columns = (
                np.flatnonzero(self.squares >= threshold) if threshold else slice(None)
            )
            num_candidates = len(self.ids[columns])
            rows, pending = np.split(
                pending, [max(_TILE_ROWS, _TILE_SIZE // max(num_candidates, 1))]
            )
            yield self._top(rows, columns)

    def _squares_needed(self) -> np.ndarray:
        """Return the minimum squared norm a candidate needs to enter each query's top k.

        A dot product is at most the product of the two norms (Cauchy-Schwarz), so the k-th best
        score among the highest-norm candidates prunes most others without scoring them.
        """
        if self.metric is not Metric.DOT or len(self.ids) <= 2 * _NUM_TOP_CANDIDATES:
            return np.zeros(len(self.queries))
        top_columns = np.sort(
            np.argpartition(self.squares, -_NUM_TOP_CANDIDATES)[-_NUM_TOP_CANDIDATES:]
        )
        all_rows = np.arange(len(self.queries))
        tiles = np.array_split(
            all_rows, 1 + len(all_rows) * _NUM_TOP_CANDIDATES // _TILE_SIZE
        )
        kth_bounds = np.concatenate(
            [self._assured(self._scores(rows, top_columns)) for rows in tiles]
        )
        lower_bounds = np.maximum(self.floors, relax_lower_bounds(kth_bounds)).clip(
            min=0
        )
        return lower_bounds**2 / np.where(
            self.query_squares > 0, self.query_squares, np.inf
        )

    def _scores(self, rows: np.ndarray, columns: np.ndarray | slice) -> np.ndarray:
        scores = self.queries[rows] @ self.vectors[columns].T
        if self.excluded is not None and scores.size:
            exclusions = self.excluded.take(rows)
            ids = self.ids[columns]
            excluded_ids = exclusions.flatten().to_numpy()
            positions = np.searchsorted(ids, excluded_ids).clip(max=len(ids) - 1)
            is_present = ids[positions] == excluded_ids
            scores[
                exclusions.value_parent_indices().to_numpy()[is_present],
                positions[is_present],
            ] = -np.inf
        return scores

    def _assured(self, scores: np.ndarray) -> np.ndarray:
        """Return each row's k-th largest column-group maximum, a lower bound on its k-th score."""
        num_rows, num_cols = scores.shape
        if num_cols < self.k:
            return np.full(num_rows, -np.inf)
        num_groups = min(num_cols, 32 * self.k)
        grouped = scores[:, : num_cols - num_cols % num_groups].reshape(
            num_rows, num_cols // num_groups, num_groups
        )
        maxima = grouped.max(axis=1)
        return np.partition(maxima, -self.k, axis=1)[:, -self.k]

    def _top(
        self, rows: np.ndarray, columns: np.ndarray | slice
    ) -> tuple[np.ndarray, ...]:
        scores = self._scores(rows, columns)
        if np.isfinite(self.floors[rows]).any():
            has_match = scores.max(axis=1, initial=-np.inf) >= self.floors[rows]
            rows, scores = rows[has_match], scores[has_match]
        min_finite = np.finfo(scores.dtype).min
        threshold = np.maximum(self._assured(scores), self.floors[rows]).clip(
            min=min_finite
        )[:, None]
        is_selected = scores >= threshold
        if np.count_nonzero(is_selected) > 4 * self.k * len(rows):
            # When many candidates tie at the threshold, only the k smallest ids can be in the top k.
            is_tied = scores == threshold
            is_selected &= ~is_tied | (is_tied.cumsum(axis=1) <= self.k)
        row, column = np.divmod(np.flatnonzero(is_selected), max(scores.shape[1], 1))
        order = np.lexsort((column, -scores[row, column], row))
        row, column = row[order], column[order]
        rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
        row, column, rank = (values[rank <= self.k] for values in (row, column, rank))
        return (
            self.query_ids[rows[row]],
            rank,
            self.ids[columns][column],
            scores[row, column],
        )
