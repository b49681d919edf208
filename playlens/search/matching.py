"""Find each query's top-k candidates without a cross join.

Queries are ``(query_id, vector)`` and candidates ``(match_id, vector)``, with unique ids and
equal-length numeric or binary vectors. Both are read more than once, so they should be persisted.
Matches are ``(query_id, place, match_id, score)``, ranked by descending score, then ascending id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import to_matrix
from playlens.operators.ordering import top_k_per_group
from playlens.search.cells import collect_hash_sample
from playlens.search.exclusions import assign_exclusion_cells
from playlens.search.index import Index, build_index
from playlens.search.scoring import MATCH_SCHEMA, Metric, best_matches
from playlens.search.visits import merge_top_k, score_broadcast, score_visits
from playlens.storage.scratch import literal_table, materialize, release

# Maximum queries per task, and likewise candidates. High-dimensional vectors lower the limit.
ROWS_PER_TASK = 100_000
_VALUES_PER_TASK = 4_000_000
_NUM_SAMPLE_QUERIES = 400
# Top candidates come from the best ``_TOP_CANDIDATE_DEPTH * k`` matches of each sampled query.
_TOP_CANDIDATE_DEPTH = 10


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric,
    excluded: DataFrame | None = None,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each query's exact top ``k``, omitting ``excluded`` ``(query_id, match_id)`` pairs.

    Candidates are broadcast if they fit in one task. Otherwise they are clustered into cells, and
    a query probes those whose upper bound is at least its ``floor``, a lower bound on its k-th best
    score. For dot products, queries tend to share top candidates, which provide that bound without
    shuffling the queries. For distances, or when top candidates may be excluded, the bound comes
    from an initial probe of the highest-priority cells.
    """
    num_candidates, task_rows = _get_count_and_task_capacity(candidates, task_rows)
    if not num_candidates:
        return literal_table(queries.sparkSession, [], MATCH_SCHEMA)
    if num_candidates > task_rows and excluded is None:
        candidates, num_candidates = _limit_duplicate_vectors(candidates, k)
    if num_candidates <= task_rows:
        return score_broadcast(queries, candidates, k, metric, excluded)
    if not len(
        query_sample := collect_hash_sample(queries, "query_id", _NUM_SAMPLE_QUERIES)
    ):
        return literal_table(queries.sparkSession, [], MATCH_SCHEMA)
    index, indexed_df = build_index(
        candidates, num_candidates, metric, query_sample, k, task_rows
    )
    if excluded is None:
        # This is the filtered copy materialized above, which the index supersedes.
        release(candidates)
    exclusions = (
        None
        if excluded is None
        else assign_exclusion_cells(excluded, indexed_df, num_candidates, task_rows)
    )

    def search(routes: DataFrame) -> DataFrame:
        return score_visits(routes, indexed_df, index, k, metric, task_rows, exclusions)

    if metric is Metric.DOT and excluded is None:
        routes = index.whole_routes(
            queries, _collect_top_candidates(query_sample, indexed_df, k, task_rows), k
        )
        return merge_top_k(search(materialize(routes)), k)
    initial_routes = materialize(
        index.best_routes(queries, 1 + math.isqrt(len(index.sizes)) // 2)
    )
    initial_matches = materialize(merge_top_k(search(initial_routes), k))
    lower_bounds = initial_matches.filter(F.col("place") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    bounded_routes = (
        initial_routes.drop("floor")
        .join(lower_bounds, "query_id", "left")
        .fillna({"floor": -math.inf})
    )
    remaining_routes = materialize(index.further_routes(bounded_routes))
    release(initial_routes)
    return merge_top_k(initial_matches.unionByName(search(remaining_routes)), k)


def near_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric,
    recall: float = 0.95,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, with exact scores.

    Each query probes only its highest-priority cells. The number of probes depends on the data, so
    it is calibrated: an exact search runs on a few hundred sampled queries, and every query probes
    as many cells as that sample needs to reach the target ``recall``.
    """
    num_candidates, task_rows = _get_count_and_task_capacity(candidates, task_rows)
    query_sample = collect_hash_sample(queries, "query_id", _NUM_SAMPLE_QUERIES)
    if not num_candidates or not len(query_sample):
        return literal_table(queries.sparkSession, [], MATCH_SCHEMA)
    filtered_df, num_candidates = _limit_duplicate_vectors(candidates, k)
    index, indexed_df = build_index(
        filtered_df, num_candidates, metric, query_sample, k, task_rows
    )
    release(filtered_df)
    num_probes = _estimate_num_probes(
        query_sample, index, indexed_df, k, metric, recall
    )
    routes = materialize(index.best_routes(queries, num_probes))
    return merge_top_k(score_visits(routes, indexed_df, index, k, metric, task_rows), k)


def _get_count_and_task_capacity(
    candidates: DataFrame, task_rows: int
) -> tuple[int, int]:
    """Return the number of candidates and how many fit in one task."""
    length_fn = F.length if dict(candidates.dtypes)["vector"] == "binary" else F.size
    num_candidates, dimension = candidates.agg(
        F.count("*"), F.max(length_fn("vector"))
    ).first()
    return num_candidates, min(task_rows, _VALUES_PER_TASK // (dimension or 1))


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Keep the ``k`` smallest ids per distinct vector and return those rows with their count.

    Further duplicates can never rank in the top k and cannot be split across cells.
    """
    filtered_df = materialize(
        top_k_per_group(candidates, k, ["match_id"], within=["vector"]).drop("place")
    )
    return filtered_df, filtered_df.count()


def _find_sample_matches(
    query_sample: pa.Table, indexed_df: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Return exact matches and their ``cell`` for the sampled queries, renumbered from 0."""
    numbered_queries = pa.table(
        {"query_id": np.arange(len(query_sample)), "vector": query_sample["vector"]}
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = pa.table(batch)
            matches = best_matches(numbered_queries, candidates, k, metric)
            cell_lookup = pa.table(
                {"match_id": batch["match_id"].cast("int64"), "cell": batch["cell"]}
            )
            yield from matches.join(cell_lookup, "match_id").to_batches()

    return merge_top_k(
        indexed_df.mapInArrow(score_batches, f"{MATCH_SCHEMA}, cell int"), k
    )


def _collect_top_candidates(
    query_sample: pa.Table, indexed_df: DataFrame, k: int, task_rows: int
) -> np.ndarray:
    """Collect up to ``task_rows`` candidate vectors that rank highest for the sampled queries."""
    matches = _find_sample_matches(
        query_sample, indexed_df, _TOP_CANDIDATE_DEPTH * k, Metric.DOT
    )
    best_ranks = matches.groupBy("match_id").agg(F.min("place").alias("place"))
    top_ids = F.broadcast(best_ranks.orderBy("place", "match_id").limit(task_rows))
    top_candidates = indexed_df.join(top_ids, "match_id", "left_semi").select("vector")
    return to_matrix(top_candidates.toArrow()["vector"])


def _estimate_num_probes(
    query_sample: pa.Table,
    index: Index,
    indexed_df: DataFrame,
    k: int,
    metric: Metric,
    recall: float,
) -> int:
    """Return the number of cells the sampled queries must probe to reach the target ``recall``."""
    ground_truth = _find_sample_matches(query_sample, indexed_df, k, metric).toArrow()
    cell_ranks = np.argsort(index.ranked(to_matrix(query_sample["vector"])), axis=1)
    return (
        int(
            np.quantile(
                cell_ranks[ground_truth["query_id"], ground_truth["cell"]],
                recall,
                method="higher",
            )
        )
        + 1
    )
