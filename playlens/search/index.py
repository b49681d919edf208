"""Index candidates by cell and route each query to the cells it should probe.

The number of cells is about the number of candidates per cell, so the index metadata held by every
routing task grows with the square root of the candidate count. Adjacent cells are grouped into
*bundles* that fit in one task: a query is sent to a bundle once, however many cells it probes there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix, to_matrix
from playlens.search.cells import CELLS_BY_METRIC, Cells, iter_chunk_slices
from playlens.search.scoring import Metric, compute_dot_lower_bounds, relax_lower_bounds
from playlens.storage.scratch import literal_table, materialize

_ROUTE_TYPE = "array<struct<bundle: int, cells: array<int>>>"


@dataclass(frozen=True)
class Index:
    """Index metadata: the fitted cells and each cell's size, extents and bundle id."""

    cells: Cells
    sizes: np.ndarray
    extents: np.ndarray
    bundles: np.ndarray

    def bundle_sizes(self) -> dict[int, int]:
        """Return the number of candidates in each bundle."""
        return dict(
            enumerate(np.bincount(self.bundles, self.sizes).astype(int).tolist())
        )

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's cell ids by descending probe priority, with empty cells last."""
        priorities = np.where(
            self.sizes > 0, self.cells.promise(queries, self.extents), -np.inf
        )
        return np.argsort(-priorities, axis=1, kind="stable")

    def best_routes(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Add a ``route`` to each query's top ``num_probes`` cells and set ``floor`` to -inf."""

        def select_cells(vectors):
            probe_mask = np.zeros((len(vectors), len(self.sizes)), bool)
            np.put_along_axis(
                probe_mask,
                self.ranked(to_matrix(vectors))[:, :num_probes],
                True,
                axis=1,
            )
            return probe_mask

        return self._routes(
            queries.withColumn("floor", F.lit(-math.inf)), select_cells, "vector"
        )

    def further_routes(self, queries: DataFrame) -> DataFrame:
        """Replace each ``route`` with the unprobed cells whose upper bound is at least ``floor``."""

        def select_cells(vectors, lower_bounds, probed_cells):
            upper_bounds = self.cells.bounds(to_matrix(vectors), self.extents)
            probe_mask = (
                upper_bounds >= relax_lower_bounds(lower_bounds.to_numpy())[:, None]
            )
            rows = np.arange(len(probed_cells)).repeat(probed_cells.value_lengths())
            probe_mask[rows, probed_cells.flatten().to_numpy()] = False
            return probe_mask

        return self._routes(
            queries, select_cells, "vector", "floor", F.flatten("route.cells")
        )

    def whole_routes(
        self, queries: DataFrame, top_candidates: np.ndarray, k: int
    ) -> DataFrame:
        """Add a ``floor`` and a ``route`` to every cell whose upper bound is at least that value.

        ``floor`` is a lower bound on the query's k-th highest dot product with ``top_candidates``.
        """
        broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
            top_candidates
        )

        def select_cells(vectors, lower_bounds):
            return (
                self.cells.bounds(vectors, self.extents)
                >= relax_lower_bounds(lower_bounds)[:, None]
            )

        @F.arrow_udf(f"struct<floor: double, route: {_ROUTE_TYPE}>")
        def plan_probes(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            lower_bounds = compute_dot_lower_bounds(
                matrix, broadcast_candidates.value, k
            )
            routes = self._chosen(select_cells, matrix, lower_bounds)
            return pa.StructArray.from_arrays(
                [lower_bounds, routes], ["floor", "route"]
            )

        return queries.withColumn("plan", plan_probes("vector")).select(
            *queries.columns, "plan.*"
        )

    def _routes(self, queries: DataFrame, select_cells, *columns) -> DataFrame:
        @F.arrow_udf(_ROUTE_TYPE)
        def build_route(*arrays: pa.Array) -> pa.Array:
            return self._chosen(select_cells, *arrays)

        return queries.withColumn("route", build_route(*columns))

    def _chosen(self, select_cells, *arrays) -> pa.ListArray:
        chunks = iter_chunk_slices(len(arrays[0]), len(self.sizes))
        probe_masks = (
            select_cells(*(array[chunk] for array in arrays)) for chunk in chunks
        )
        return pa.concat_arrays(
            [self._by_bundle(mask & (self.sizes > 0)) for mask in probe_masks]
        )

    def _by_bundle(self, wanted: np.ndarray) -> pa.ListArray:
        rows, cell_ids = np.array(np.nonzero(wanted), np.int32)
        bundles = self.bundles[cell_ids]
        starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(bundles, prepend=-1)
        )
        cell_lists = pa.ListArray.from_arrays(
            np.append(starts, len(cell_ids)), cell_ids
        )
        route_entries = pa.StructArray.from_arrays(
            [bundles[starts], cell_lists], ["bundle", "cells"]
        )
        route_offsets = np.searchsorted(rows[starts], range(len(wanted) + 1))
        return pa.ListArray.from_arrays(route_offsets, route_entries)


def build_index(
    candidates: DataFrame,
    num_candidates: int,
    metric: Metric,
    query_sample: pa.Table,
    k: int,
    task_rows: int,
) -> tuple[Index, DataFrame]:
    """Return the index and the candidates with ``cell`` and ``bundle`` columns added."""
    num_cells = math.ceil(num_candidates / max(math.isqrt(num_candidates), 2 * k))
    cells = CELLS_BY_METRIC[metric].fit(
        candidates, num_candidates, num_cells, to_matrix(query_sample["vector"])
    )

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.assign(to_matrix(vectors)), pa.int32())

    indexed_df = materialize(candidates.withColumn("cell", assign_cell("vector")))
    sizes, extents = _compute_cell_stats(indexed_df, cells)
    bundles = np.empty(len(sizes), np.int32)
    bundle_id = 0
    bundle_size = 0
    for cell_id, cell_size in enumerate(sizes):
        if cell_size and bundle_size and bundle_size + cell_size > task_rows:
            bundle_id, bundle_size = bundle_id + 1, 0
        bundles[cell_id], bundle_size = bundle_id, bundle_size + cell_size
    rows = list(enumerate(bundles.tolist()))
    bundle_lookup = literal_table(candidates.sparkSession, rows, "cell int, bundle int")
    return Index(cells, sizes, extents, bundles), indexed_df.join(
        F.broadcast(bundle_lookup), "cell"
    )


def _compute_cell_stats(
    indexed_df: DataFrame, cells: Cells
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's size and extents, the element-wise maximum of its members' ``reach``."""
    width = cells.reach(cells.centres[:1], np.zeros(1, int)).shape[1]

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("cell")
            cell_ids = batch["cell"].to_numpy()
            unique_cells, starts, sizes = np.unique(
                cell_ids, return_index=True, return_counts=True
            )
            maxima = np.maximum.reduceat(
                cells.reach(to_matrix(batch["vector"]), cell_ids), starts
            )
            yield pa.record_batch(
                [unique_cells, sizes, from_matrix(maxima)], ["cell", "size", "reach"]
            )

    max_exprs = ", ".join(f"max(reach[{i}])" for i in range(width))
    stats = (
        indexed_df.mapInArrow(
            compute_partial_stats, "cell int, size bigint, reach array<double>"
        )
        .groupBy("cell")
        .agg(F.sum("size").alias("size"), F.expr(f"array({max_exprs}) AS reach"))
        .toArrow()
    )
    sizes = np.zeros(len(cells.centres), int)
    extents = np.zeros((len(cells.centres), width))
    sizes[stats["cell"]], extents[stats["cell"]] = stats["size"], to_matrix(
        stats["reach"]
    )
    return sizes, extents
