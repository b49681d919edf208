import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix
from playlens.search import matching, visits
from playlens.search.cells import Directions, Neighbourhoods
from playlens.search.matching import near_matches, top_matches
from playlens.search.scoring import Metric, best_matches
from tests.comparing import collect_sorted_rows


def vectors(seed, count, dimension=4):
    """Generate integer-valued vectors with widely varying norms, for exact scores and many ties."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-3, 6, (count, dimension)) * rng.integers(0, 9, (count, 1))
    matrix[: count // 3] = matrix[-1]
    return matrix.astype(float)


def ids(count):
    return np.random.default_rng(count).permutation(count) * 2**33 - 5


def table(matrix, id_column):
    return pa.table({id_column: ids(len(matrix)), "vector": from_matrix(matrix)})


def compute_pairwise_scores(queries, candidates, metric):
    if metric is Metric.DOT:
        return queries @ candidates.T
    return -((queries[:, None] - candidates[None]) ** 2).sum(axis=2)


def brute_force_top_k(queries, candidates, k, metric, excluded=frozenset()):
    rows = []
    for query, scores in zip(
        ids(len(queries)), compute_pairwise_scores(queries, candidates, metric)
    ):
        ranked = sorted(zip(-scores, ids(len(candidates))))
        allowed = [
            (match, -score) for score, match in ranked if (query, match) not in excluded
        ]
        rows += [
            (query, rank, *match) for rank, match in enumerate(allowed[:k], start=1)
        ]
    return sorted(rows)


@pytest.fixture
def frames(spark):
    def build_dataframes(queries, candidates):
        arrow_tables = table(queries, "query_id"), table(candidates, "match_id")
        return [spark.createDataFrame(arrow_table) for arrow_table in arrow_tables]

    return build_dataframes


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 300),
    st.sampled_from(Metric),
)
def test_per_task_scoring_matches_brute_force(seed, count, k, metric):
    queries = vectors(seed, 12)
    candidates = vectors(seed + 1, count)
    actual = best_matches(
        table(queries, "query_id"), table(candidates, "match_id"), k, metric
    )
    assert collect_sorted_rows(actual) == brute_force_top_k(
        queries, candidates, k, metric
    )


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(0, 999))
def test_candidate_scores_do_not_exceed_cell_upper_bound(seed):
    queries = vectors(seed, 20)
    candidates = vectors(seed + 1, 200)
    centroids = vectors(seed + 2, 9)
    axes = np.linalg.qr(vectors(seed + 3, 4) + np.eye(4) / 7)[0]
    bands = np.array([5.0, 20.0]), np.arange(9) // 3
    for metric, cells in (
        (Metric.DOT, Directions(*bands, centroids, axes * [1, 2, 0.5, 3])),
        (Metric.DISTANCE, Neighbourhoods(centroids, axes[:, :2])),
    ):
        cell_ids = cells.assign(candidates)
        candidate_extents = cells.reach(candidates, cell_ids)
        cell_extents = np.array(
            [
                candidate_extents[cell_ids == cell].max(axis=0, initial=-1e9)
                for cell in range(9)
            ]
        )
        bounds = cells.bounds(queries, cell_extents)[:, cell_ids]
        assert (
            compute_pairwise_scores(queries, candidates, metric) <= bounds + 1e-9
        ).all()


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize("task_rows", [10_000, 60])
def test_exact_search_matches_brute_force(frames, metric, task_rows):
    queries = vectors(1, 150)
    candidates = vectors(2, 700)
    actual_df = top_matches(
        *frames(queries, candidates), 7, metric, task_rows=task_rows
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        queries, candidates, 7, metric
    )


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize("task_rows", [10_000, 60])
def test_search_supports_excluding_some_or_all_candidates(
    spark, frames, metric, task_rows
):
    queries = vectors(3, 40)
    candidates = vectors(4, 700)
    query_ids = ids(40).tolist()
    match_ids = ids(700).tolist()
    excluded = {
        (int(q), int(m))
        for q, _, m, _ in brute_force_top_k(queries, candidates, 30, metric)
    }
    excluded |= {(query_ids[0], match) for match in match_ids}
    excluded |= {(query_ids[1], match) for match in match_ids[3:]} | {
        (query_ids[2], 1),
        (1, 1),
    }
    rows = [*excluded, *excluded, (None, None)]
    exclusions_df = spark.createDataFrame(rows, "query_id bigint, match_id bigint")
    actual_df = top_matches(
        *frames(queries, candidates), 7, metric, exclusions_df, task_rows
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        queries, candidates, 7, metric, excluded
    )


def test_exclusions_are_pruned_to_probed_cells_before_scoring(
    spark, frames, monkeypatch
):
    original_with_exclusions = visits._with_exclusions
    exclusion_counts = []

    def with_exclusions_spy(queries_df, pairs_df, key):
        exclusion_counts.append(pairs_df.count())
        return original_with_exclusions(queries_df, pairs_df, key)

    monkeypatch.setattr(visits, "_with_exclusions", with_exclusions_spy)
    queries = make_clustered_vectors(1, 60).round()
    candidates = make_clustered_vectors(2, 2000).round()
    excluded = {
        (query, match)
        for query in ids(60).tolist()
        for match in ids(2000)[::10].tolist()
    }
    exclusions_df = spark.createDataFrame(
        list(excluded), "query_id bigint, match_id bigint"
    )
    actual_df = top_matches(
        *frames(queries, candidates), 5, Metric.DOT, exclusions_df, task_rows=1900
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        queries, candidates, 5, Metric.DOT, excluded
    )
    assert 0 < sum(exclusion_counts) < 0.3 * len(excluded)


@pytest.fixture
def work(spark, monkeypatch):
    """Count scored pairs in an accumulator and fail any task whose input exceeds the row limit."""
    pair_count = spark.sparkContext.accumulator(0)

    def best_matches_spy(queries, candidates, *args):
        assert max(len(queries), len(candidates)) <= 2 * 300
        pair_count.add(len(queries) * len(candidates))
        return best_matches(queries, candidates, *args)

    monkeypatch.setattr(visits, "best_matches", best_matches_spy)
    return pair_count


def make_clustered_vectors(seed, count):
    rng = np.random.default_rng(seed)
    centroids = (
        np.random.default_rng(0).normal(1, 1, (40, 6))
        * np.geomspace(1, 40, 40)[:, None]
    )
    return centroids[rng.integers(0, 40, count)] + rng.normal(0, 0.5, (count, 6))


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize(
    ("search", "recall"), [(top_matches, 1.0), (near_matches, 0.9)]
)
def test_large_searches_prune_most_pairs(frames, work, metric, search, recall):
    queries = make_clustered_vectors(1, 700)
    candidates = make_clustered_vectors(2, 2000)
    actual = collect_sorted_rows(
        search(*frames(queries, candidates), 5, metric, task_rows=300)
    )
    ground_truth = {
        (query, match)
        for query, _, match, _ in brute_force_top_k(queries, candidates, 5, metric)
    }
    assert sum(
        (query, match) in ground_truth for query, _, match, _ in actual
    ) >= recall * len(ground_truth)
    assert 0 < work.value < 0.3 * len(queries) * len(candidates)


@pytest.mark.parametrize("metric", Metric)
def test_scoring_task_emits_only_top_k_per_query(frames, monkeypatch, metric):
    scored_dfs = []

    def score_visits_spy(*args):
        scored_dfs.append(visits.score_visits(*args))
        return scored_dfs[-1]

    monkeypatch.setattr(matching, "score_visits", score_visits_spy)
    rng = np.random.default_rng(6)
    near_matches(
        *frames(rng.normal(size=(200, 12)), rng.normal(size=(900, 12))), 5, metric
    )
    assert [df.count() for df in scored_dfs] == [200 * 5]


@pytest.mark.parametrize("metric", Metric)
def test_queries_are_scored_in_bounded_batches(frames, monkeypatch, metric):
    def score_with_batch_size_check(queries, *args):
        assert len(queries) <= 20
        return best_matches(queries, *args)

    monkeypatch.setattr(visits, "_MATCHES_AT_ONCE", 20 * 7)
    monkeypatch.setattr(visits, "best_matches", score_with_batch_size_check)
    queries = vectors(1, 150)
    candidates = vectors(2, 700)
    actual_df = top_matches(*frames(queries, candidates), 7, metric, task_rows=300)
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        queries, candidates, 7, metric
    )


def test_approximate_search_maintains_recall_on_unclustered_data(frames):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(600, 30))
    candidates = rng.normal(size=(900, 30))
    actual = collect_sorted_rows(
        near_matches(*frames(queries, candidates), 5, Metric.DISTANCE)
    )
    ground_truth = {
        row[::2] for row in brute_force_top_k(queries, candidates, 5, Metric.DISTANCE)
    }
    assert sum(row[::2] in ground_truth for row in actual) >= 0.9 * len(ground_truth)


def test_exclusions_are_read_once_across_both_passes(spark, frames):
    queries = vectors(3, 40)
    candidates = vectors(4, 700)
    rows_read = spark.sparkContext.accumulator(0)
    excluded = {
        (int(q), int(m))
        for q, _, m, _ in brute_force_top_k(queries, candidates, 5, Metric.DOT)
    }

    @F.arrow_udf("bigint")
    def count_rows_read(match_ids: pa.Array) -> pa.Array:
        rows_read.add(len(match_ids))
        return match_ids

    exclusions_df = spark.createDataFrame(
        list(excluded), "query_id bigint, match_id bigint"
    )
    exclusions_df = exclusions_df.withColumn(
        "match_id", count_rows_read.asNondeterministic()("match_id")
    )
    actual_df = top_matches(
        *frames(queries, candidates), 7, Metric.DOT, exclusions_df, task_rows=60
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        queries, candidates, 7, Metric.DOT, excluded
    )
    assert rows_read.value == len(excluded)
