"""Cluster candidates into cells so that a query only probes those that can contain a match.

Cells are fitted in two stages: a few coarse groups from a small sample, then the centroids of each
group in a separate task. A cell's *extents*, the maxima of its members' bounding statistics, give
an upper bound on any query's score in that cell.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix, to_matrix
from playlens.search.scoring import Metric

_SAMPLE_PER_CELL = 24
_SAMPLE_PER_GROUP = 200
_LLOYD_STEPS = 6
_NUM_PRINCIPAL_AXES = 16
_VALUES_PER_CHUNK = 1 << 20


def collect_hash_sample(df: DataFrame, id_column: str, max_rows: int) -> pa.Table:
    """Collect a deterministic, uniform sample of at most ``max_rows`` rows by hashing the id."""
    return df.orderBy(F.xxhash64(id_column), id_column).limit(max_rows).toArrow()


def iter_chunk_slices(num_rows: int, num_cells: int) -> Iterator[slice]:
    """Yield row slices small enough to compare against every cell at once."""
    chunk_size = max(_VALUES_PER_CHUNK // num_cells, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _compute_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    sq_norms = (vectors**2).sum(axis=1, keepdims=True)
    return (sq_norms - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)).clip(
        min=0
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = iter_chunk_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            _compute_squared_distances(vectors[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters]
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _downsample(candidates: DataFrame, fraction: float) -> DataFrame:
    return candidates.filter(
        F.pmod(F.xxhash64("match_id"), F.lit(1 << 40)) < fraction * (1 << 40)
    )


def _collect_coarse_sample(
    candidates: DataFrame, num_candidates: int, num_groups: int
) -> np.ndarray:
    sample_size = num_groups * _SAMPLE_PER_GROUP
    # Downsample first, or every partition would send a full sample to the single merge task.
    sample = collect_hash_sample(
        _downsample(candidates, 2 * sample_size / num_candidates),
        "match_id",
        sample_size,
    )
    return to_matrix(sample["vector"])


def _fit_fine_centroids(
    candidates: DataFrame,
    num_candidates: int,
    num_cells: int,
    group_fn: Callable,
    projection: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit about ``num_cells`` cells on projected vectors; return sorted group ids and centroids."""
    fraction = min(num_cells * _SAMPLE_PER_CELL / num_candidates, 1.0)

    @F.arrow_udf("int")
    def assign_group(vectors: pa.Array) -> pa.Array:
        return pa.array(group_fn(to_matrix(vectors)), pa.int32())

    def cluster_group(members: pa.Table) -> pa.Table:
        points = to_matrix(members.sort_by("draw")["vector"]) @ projection
        centroids = _k_means(
            points, max(round(len(points) * num_cells / (fraction * num_candidates)), 1)
        )
        columns = [
            members["group"][: len(centroids)],
            np.arange(len(centroids)),
            from_matrix(centroids),
        ]
        return pa.table(columns, ["group", "number", "centre"])

    centroid_table = (
        _downsample(candidates, fraction)
        .select(
            assign_group("vector").alias("group"),
            F.xxhash64("match_id").alias("draw"),
            "vector",
        )
        .groupBy("group")
        .applyInArrow(cluster_group, "group int, number bigint, centre array<double>")
        .toArrow()
        .sort_by([("group", "ascending"), ("number", "ascending")])
    )
    return centroid_table["group"].to_numpy(), to_matrix(centroid_table["centre"])


@dataclass(frozen=True)
class Directions:
    """Cells for dot-product search: bands of similar norm, each clustered by direction.

    ``centres`` are expressed in the ``axes`` basis, which scales up the dominant query directions.
    """

    edges: np.ndarray
    bands: np.ndarray
    centres: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        num_candidates: int,
        num_cells: int,
        query_sample: np.ndarray,
    ) -> "Directions":
        """Fit about ``num_cells`` cells, tuned for queries similar to ``query_sample``."""
        num_bands = math.isqrt(num_cells)
        norms = np.linalg.norm(
            _collect_coarse_sample(candidates, num_candidates, num_bands), axis=1
        )
        edges = np.quantile(norms, np.arange(1, num_bands) / num_bands)
        eigenvalues, axes = np.linalg.eigh(
            query_sample.T @ query_sample / len(query_sample)
        )
        axes = axes * np.sqrt(eigenvalues.clip(min=1e-6 * (eigenvalues.max() or 1)))

        def assign_band(vectors):
            return np.searchsorted(edges, np.linalg.norm(vectors, axis=1))

        bands, centroids = _fit_fine_centroids(
            candidates, num_candidates, num_cells, assign_band, axes
        )
        nonempty_bands, bands = np.unique(bands, return_inverse=True)
        return cls(edges[nonempty_bands[:-1]], bands, centroids, axes)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        bands = np.searchsorted(self.edges, np.linalg.norm(vectors, axis=1))
        cell_ids = np.empty(len(vectors), np.int64)
        for band in np.unique(bands):
            band_cells = np.flatnonzero(self.bands == band)
            in_band = bands == band
            cell_ids[in_band] = band_cells[
                _find_nearest_centroids(
                    vectors[in_band] @ self.axes, self.centres[band_cells]
                )
            ]
        return cell_ids

    def reach(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return each vector's norm, distance to its centroid, and coordinates with both signs."""
        points = vectors @ self.axes
        radii = np.linalg.norm(points - self.centres[cell_ids], axis=1)
        return np.c_[np.linalg.norm(vectors, axis=1), radii, points, -points]

    def bounds(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return the tightest of the norm, ball and box score upper bounds per query and cell."""
        points = np.linalg.solve(self.axes, queries.T).T
        norm_bound = np.outer(np.linalg.norm(queries, axis=1), extents[:, 0])
        ball_bound = points @ self.centres.T + np.outer(
            np.linalg.norm(points, axis=1), extents[:, 1]
        )
        box_bound = np.c_[points, -points].clip(min=0) @ extents[:, 2:].T
        return np.minimum.reduce([norm_bound, ball_bound, box_bound])

    def promise(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return a probe priority per query and cell; higher means good matches are more likely."""
        return self.bounds(queries, extents)


@dataclass(frozen=True)
class Neighbourhoods:
    """Cells for distance search: each vector is assigned to its nearest k-means centroid."""

    centres: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        num_candidates: int,
        num_cells: int,
        query_sample: np.ndarray,
    ) -> "Neighbourhoods":
        """Fit about ``num_cells`` cells and compute the principal axes of the vectors."""
        num_groups = math.isqrt(num_cells)
        sample = _collect_coarse_sample(candidates, num_candidates, num_groups)
        coarse_centroids = _k_means(sample, num_groups)
        centred = np.r_[sample, query_sample] - sample.mean(axis=0)
        _, centroids = _fit_fine_centroids(
            candidates,
            num_candidates,
            num_cells,
            lambda v: _find_nearest_centroids(v, coarse_centroids),
            np.eye(sample.shape[1]),
        )
        return cls(
            centroids, np.linalg.eigh(centred.T @ centred)[1][:, -_NUM_PRINCIPAL_AXES:]
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        return _find_nearest_centroids(vectors, self.centres)

    def reach(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return each vector's distance to its centroid and axis projections with both signs."""
        points = vectors @ self.axes
        return np.c_[
            np.linalg.norm(vectors - self.centres[cell_ids], axis=1), points, -points
        ]

    def bounds(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score per query and cell.

        Uses the tightest of three bounds: the cell's bounding ball, its bounding box along the
        axes, and the hyperplane halfway between its centroid and the query's nearest centroid.
        """
        sq_dists = _compute_squared_distances(queries, self.centres)
        points = queries @ self.axes
        ball_bound = (np.sqrt(sq_dists) - extents[:, 0]).clip(min=0) ** 2
        box_faces = zip(np.c_[points, -points].T, extents[:, 1:].T)
        box_bound = sum(
            (coord[:, None] - limit).clip(min=0) ** 2 for coord, limit in box_faces
        )
        excess = sq_dists - sq_dists.min(axis=1, keepdims=True)
        centroid_sq_dists = _compute_squared_distances(
            self.centres[sq_dists.argmin(axis=1)], self.centres
        )
        plane_bound = excess**2 / (
            4 * np.where(centroid_sq_dists > 0, centroid_sq_dists, np.inf)
        )
        return -np.maximum.reduce([ball_bound, box_bound, plane_bound])

    def promise(self, queries: np.ndarray, extents: np.ndarray) -> np.ndarray:
        """Return a probe priority per query and cell; higher means good matches are more likely."""
        return -_compute_squared_distances(queries, self.centres)


Cells = Directions | Neighbourhoods
CELLS_BY_METRIC = {Metric.DOT: Directions, Metric.DISTANCE: Neighbourhoods}
