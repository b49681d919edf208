"""Test that training I/O per rating stays low for any number of blocks, fits or outputs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playlens.plans import recommendations, streams
from playlens.plans import training as plans
from playlens.recommender import least_squares, selection, training
from playlens.recommender.homes import MESSAGE_SCHEMA, BlockSolver, HalfStep, sort_pairs
from playlens.recommender.least_squares import (
    PAIRS_PER_BLOCK,
    alternate,
    plan_homes,
    weighted_pairs,
)
from playlens.recommender.model import Settings
from playlens.recommender.parcels import (
    WEIGHTED_PAIR_DTYPE,
    pack_factors,
    pack_pairs,
    unpack_factors,
    unpack_pairs,
)
from playlens.recommender.training import fit_recommender
from tests.comparing import vectors_by_id

NUM_RATINGS = 40_000


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(NUM_RATINGS, numPartitions=2).selectExpr(
        "id div 40 AS user_id",
        "pmod(hash(id), 800) AS song_id",
        "1 + pmod(hash(id, 1), 5) AS rating",
    )


@pytest.fixture
def shuffled_per_rating(spark):
    """Return a function that runs a job and measures its shuffle write bytes per rating."""
    context = spark._jsc.sc()

    def get_shuffle_write_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(job):
        bytes_before = get_shuffle_write_bytes()
        job()
        return (get_shuffle_write_bytes() - bytes_before) / NUM_RATINGS

    return measure


@pytest.fixture
def districts(monkeypatch):
    """Record each fit's partition count, lowering the size threshold so small inputs can use all cores."""
    partition_counts = []

    def record_partition_count(*args):
        block_plan = plan_homes(*args)
        partition_counts.append(block_plan.districts)
        return block_plan

    monkeypatch.setattr(least_squares, "_FEWEST_PAIRS", 100)
    monkeypatch.setattr(least_squares, "plan_homes", record_partition_count)
    return partition_counts


def test_pack_unpack_round_trip_is_lossless():
    rows = [
        (-(2**63), 2**63 - 1, True, 0.1, -0.0, 1e300, 3),
        (7, -1, False, 0.1, 0.0, 1e300, 3),
    ]
    pairs = np.array(rows * 3, WEIGHTED_PAIR_DTYPE)
    packed_pairs = pa.array([pack_pairs(pairs[:1]), pack_pairs(pairs[1:])])
    assert unpack_pairs(packed_pairs).tobytes() == pairs.tobytes()
    features = np.random.default_rng(1).normal(size=(6, 1)).astype(np.float32)
    ids, unpacked = unpack_factors(
        pa.array([None, pack_factors(pairs["id"], features)]), 1
    )
    assert (ids.tolist(), unpacked.tolist()) == (
        pairs["id"].tolist(),
        features.tolist(),
    )


def test_partition_count_exceeds_cores_only_when_memory_bound():
    def plan_blocks(num_pairs, num_ids):
        return plan_homes(num_pairs, num_ids, Settings(), PAIRS_PER_BLOCK, cores=12)

    assert [
        plan_blocks(num_pairs, num_pairs // 120).districts
        for num_pairs in (10**6, 3 * 10**8)
    ] == [12, 12]
    dense = plan_blocks(10**10, 10**6)
    sparse = plan_blocks(10**9, 10**9)
    assert 10**10 / PAIRS_PER_BLOCK <= dense.count <= 50 * dense.districts
    assert 10**9 / sparse.districts < 4_000_000


def test_shuffle_size_stays_bounded_with_many_blocks(ratings, shuffled_per_rating):
    assert (
        0 < shuffled_per_rating(lambda: fit_recommender(ratings, home_pairs=1000)) < 70
    )


def test_implicit_feedback_shuffles_the_pairs_only_once(ratings, shuffled_per_rating):
    implicit_bytes = shuffled_per_rating(
        lambda: fit_recommender(ratings, Settings(implicit=True))
    )
    assert (
        0 < implicit_bytes < 1.1 * shuffled_per_rating(lambda: fit_recommender(ratings))
    )


def test_implicit_factors_do_not_depend_on_blocks_or_partitions(spark, ratings):
    hot_song_ratings = spark.range(3000).selectExpr("id", "0", "1")
    settings = Settings(rank=3, max_iter=2, reg_param=0.1, implicit=True)
    baseline_model = fit_recommender(ratings.union(hot_song_ratings), settings)
    split_model = fit_recommender(
        ratings.union(hot_song_ratings), settings, home_pairs=2000
    )
    for actual_df, expected_df in (
        (split_model.users, baseline_model.users),
        (split_model.songs, baseline_model.songs),
    ):
        actual, expected = vectors_by_id(actual_df), vectors_by_id(expected_df)
        assert actual.keys() == expected.keys()
        assert all(
            actual[key] == pytest.approx(expected[key], abs=1e-4) for key in actual
        )


def test_first_implicit_half_step_includes_unobserved_pairs(spark):
    rows = [(0, song, 2) for song in range(1, 9)] + [
        (user, 1, 2) for user in range(1, 4)
    ]
    ratings = spark.createDataFrame(rows, "user_id bigint, song_id bigint, rating int")
    settings = Settings(rank=1, max_iter=1, reg_param=0.5, implicit=True)
    songs = vectors_by_id(fit_recommender(ratings, settings, home_pairs=5).songs)
    # All four user factors start at 1, so a song with n listeners has factor 3n / (4 + 2n + 0.5n).
    assert [songs[1][0], songs[2][0]] == pytest.approx([12 / 14, 3 / 6.5])


def test_tracing_materializes_one_table_per_iteration(ratings):
    settings = Settings(rank=2, max_iter=2)
    factor_history = alternate(weighted_pairs(ratings, settings), settings, trace=True)
    shares_files = [
        set(users.inputFiles()) == set(songs.inputFiles())
        for users, songs in factor_history
    ]
    assert shares_files == [True, True]


def test_cross_validation_splits_cores_across_folds(ratings, districts):
    selection.cross_validate(ratings, 3, Settings(rank=2, max_iter=1))
    assert districts == [1, 1, 1]


def test_tuning_splits_cores_across_trials(ratings, districts):
    selection.tune(ratings, [Settings(rank=rank, max_iter=1) for rank in (1, 2, 3)])
    assert districts == [1, 1, 1]


def test_low_activity_users_do_not_inflate_partition_count():
    def get_partition_count(*activity):
        return plan_homes(
            380_000_000, 4_000_000, Settings(), PAIRS_PER_BLOCK, 12, activity
        ).districts

    assert get_partition_count(np.array([[2_000_000, 5], [2_000_000, 185]])) == 12
    assert (
        get_partition_count(np.array([[4_000_000, 95]])) == get_partition_count() > 48
    )


def test_skipping_materialization_produces_same_model(ratings):
    settings = Settings(rank=2, max_iter=1)
    materialized_model, direct_model = (
        fit_recommender(ratings, settings, stored=flag) for flag in (False, True)
    )
    assert sorted(direct_model.factors().collect()) == sorted(
        materialized_model.factors().collect()
    )
    assert (direct_model.rating_count, direct_model.mean_rating) == (
        NUM_RATINGS,
        materialized_model.mean_rating,
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.recommender_retrain,
        recommendations.recommend_all_users,
        recommendations.recommendation_exposure,
        streams.stream_prediction_error,
        recommendations.song_audiences,
        recommendations.new_user_fold_in,
        recommendations.recommend_with_fallback,
        recommendations.approx_recommend_all_users,
        plans.recommender_factors,
        plans.holdout_predictions,
        plans.holdout_rmse,
    ],
)
def test_stored_ratings_are_not_copied_for_training(
    spark, awkward_dir, monkeypatch, query
):
    def stub_solver(*_, **__):
        raise InterruptedError("the solver was reached")

    monkeypatch.setattr(training, "alternate", stub_solver)
    monkeypatch.setattr(
        training, "materialize", lambda _: pytest.fail("the ratings were copied")
    )
    with pytest.raises(InterruptedError, match="the solver was reached"):
        query(spark, awkward_dir)


def test_training_history_materializes_totals_once_without_factors(
    ratings, monkeypatch
):
    original_materialize = least_squares.materialize
    factor_counts = []

    def record_factor_counts(*args):
        table = original_materialize(*args)
        if "factors" in table.columns:
            factor_counts.append(
                tuple(table.selectExpr("count(factors)", "count(features)").first())
            )
        return table

    monkeypatch.setattr(least_squares, "materialize", record_factor_counts)
    history = training.compute_training_history(
        ratings, Settings(rank=2, max_iter=3)
    ).collect()
    assert sorted(row[:2] for row in history) == [
        (1, NUM_RATINGS),
        (2, NUM_RATINGS),
        (3, NUM_RATINGS),
    ]
    assert factor_counts == [(0, 0)]


def test_half_step_peak_memory_stays_close_to_block_size():
    pairs = np.ones(400_000, WEIGHTED_PAIR_DTYPE)
    indices = np.arange(400_000)
    blocks = []
    for block_id in range(2):
        pairs["id"], pairs["other"], pairs["lent"] = (
            indices // 100 * 2 + block_id,
            indices % 997,
            False,
        )
        unsorted_block = pa.table(
            {"side": ["song_id"], "home": [block_id], "pairs": [pack_pairs(pairs)]}
        )
        blocks.append(sort_pairs(unsorted_block))
    step = HalfStep("song_id", first=True, last=False, wanted=False)
    tracemalloc.start()
    try:
        BlockSolver(2, 1, Settings(rank=2)).refit(
            step, 0, pa.concat_tables(blocks), MESSAGE_SCHEMA.empty_table()
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.6 * pairs.nbytes
