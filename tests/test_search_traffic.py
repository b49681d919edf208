"""Test that top-k search is exact and minimizes shuffling when candidates span multiple tasks."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlens.recommender import serving, training
from playlens.recommender.model import FactorModel, Settings
from playlens.search import matching, visits
from playlens.search.matching import top_matches
from playlens.search.scoring import Metric
from playlens.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.test_search import brute_force_top_k, ids, table

USERS, SONGS = (
    np.random.default_rng(n).integers(-99, 99, (n, 4)) / 4 for n in (900, 1200)
)


@pytest.fixture
def model(spark, monkeypatch):
    monkeypatch.setattr(serving, "top_matches", partial(top_matches, task_rows=300))
    user_factors_df, song_factors_df = (
        spark.createDataFrame(table(matrix, key)).toDF(key, "features")
        for matrix, key in ((USERS, "user_id"), (SONGS, "song_id"))
    )
    return FactorModel(user_factors_df, song_factors_df, Settings(rank=4), 0, None)


@pytest.fixture
def passes(monkeypatch):
    """Capture the DataFrame of matches produced by each scoring pass over the cells."""
    scored_dfs = []

    def score_visits_spy(*args):
        scored_dfs.append(visits.score_visits(*args))
        return scored_dfs[-1]

    monkeypatch.setattr(matching, "score_visits", score_visits_spy)
    return scored_dfs


def test_recommend_uses_single_pass_and_emits_about_k_rows_per_user(model, passes):
    assert collect_sorted_rows(serving.recommend(model, k=5)) == brute_force_top_k(
        USERS, SONGS, 5, Metric.DOT
    )
    assert len(passes) == 1
    assert passes[0].count() < 1.2 * 5 * len(USERS)


@pytest.mark.parametrize("k", [3, 70])
def test_lower_bound_pruning_is_exact_despite_rounding_or_few_seed_candidates(spark, k):
    queries, candidates = (
        np.random.default_rng(n).normal(size=(n, 4)) * 1e9 for n in (30, 200)
    )
    input_dfs = map(
        spark.createDataFrame,
        (table(queries, "query_id"), table(candidates, "match_id")),
    )
    actual = collect_sorted_rows(
        top_matches(*input_dfs, k, Metric.DOT, task_rows=60).drop("score")
    )
    assert actual == [
        row[:3] for row in brute_force_top_k(queries, candidates, k, Metric.DOT)
    ]


def test_recommend_users_for_songs_uses_single_pass_and_releases_extra_user_copy(
    model, passes, monkeypatch
):
    original_release = matching.release
    released_counts = []

    def release_spy(df):
        released_counts.append(df.count())
        original_release(df)

    monkeypatch.setattr(matching, "release", release_spy)
    assert collect_sorted_rows(
        serving.recommend_users_for_songs(model, 5)
    ) == brute_force_top_k(SONGS, USERS, 5, Metric.DOT)
    assert (len(passes), released_counts) == (1, [len(USERS)])


def test_fold_in_processes_only_new_user_ratings(spark, model, monkeypatch):
    original_weighted_pairs = training.weighted_pairs
    rating_counts = []

    def weighted_pairs_spy(ratings_df, settings):
        rating_counts.append(ratings_df.count())
        return original_weighted_pairs(ratings_df, settings)

    monkeypatch.setattr(training, "weighted_pairs", weighted_pairs_spy)
    song_id = int(ids(len(SONGS))[0])
    rows = [
        (user_id, song_id, 4) for user_id in [*ids(len(USERS)).tolist(), 1, 1, None]
    ]
    new_users_df = training.fold_in_users(
        model, spark.createDataFrame(rows, SCHEMAS["plays"])
    )
    assert (collect_sorted_rows(new_users_df.drop("features")), rating_counts) == (
        [(1, 2)],
        [2],
    )


def test_requested_users_are_read_once(spark, model):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def count_rows_read(user_ids: pa.Array) -> pa.Array:
        rows_read.add(len(user_ids))
        return user_ids

    requested_ids = ids(len(USERS))[:20].tolist() * 2
    requests_df = spark.createDataFrame(pa.table({"user_id": requested_ids}))
    requests_df = requests_df.withColumn(
        "user_id", count_rows_read.asNondeterministic()("user_id")
    )
    expected = [
        row
        for row in brute_force_top_k(USERS, SONGS, 5, Metric.DOT)
        if row[0] in requested_ids
    ]
    assert collect_sorted_rows(serving.recommend(model, requests_df, 5)) == expected
    assert rows_read.value == len(requested_ids)
