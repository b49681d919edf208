from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from playlens.plans import recommendations as plans
from playlens.plans.training import read_ratings
from playlens.recommender import serving
from playlens.recommender.training import fit_recommender
from playlens.sources.tables import read_table
from tests.comparing import collect_sorted_rows, run_sql, vectors_by_id


@pytest.fixture(scope="module")
def trained(spark, any_dir):
    return fit_recommender(read_ratings(spark, any_dir))


@pytest.fixture
def factors(trained, monkeypatch):
    """Patch the queries to reuse the trained model and return its user and song factors."""
    monkeypatch.setattr(plans, "fit_recommender", lambda ratings: trained)
    return vectors_by_id(trained.users), vectors_by_id(trained.songs)


def assert_top_k_matches(
    rows, queries, candidates, excluded_pairs=frozenset(), tolerance=1e-9
):
    """Assert ``(query, rank, match, score)`` rows are each query's top 10, ignoring tie order."""
    results = defaultdict(list)
    for query, *entry in sorted(rows):
        results[query].append(entry)
    assert results.keys() <= queries.keys()
    for query, vector in queries.items():
        scores = dict(zip(candidates, np.array(list(candidates.values())) @ vector))
        scores = {
            match: score
            for match, score in scores.items()
            if (query, match) not in excluded_pairs
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in results[query]] == list(
            range(1, len(top_scores) + 1)
        )
        top_scores = pytest.approx(top_scores, abs=tolerance)
        assert [score for _, _, score in results[query]] == top_scores
        assert [scores.pop(match) for _, match, _ in results[query]] == top_scores


def test_recommends_top_k_songs_for_all_users(spark, any_dir, factors):
    assert_top_k_matches(
        collect_sorted_rows(plans.recommend_all_users(spark, any_dir)), *factors
    )


def test_approximate_recommendations_have_high_recall(spark, any_dir, factors):
    exact = {
        row[::2]
        for row in collect_sorted_rows(plans.recommend_all_users(spark, any_dir))
    }
    approximate = {
        row[::2]
        for row in collect_sorted_rows(plans.approx_recommend_all_users(spark, any_dir))
    }
    assert len(approximate) == len(exact)
    assert len(approximate & exact) >= 0.9 * len(exact)


def test_excludes_played_songs_even_if_unrated(spark, any_dir, factors):
    played = set(
        collect_sorted_rows(read_table(spark, any_dir, "plays").drop("rating"))
    )
    assert_top_k_matches(
        collect_sorted_rows(plans.recommend_unheard_songs(spark, any_dir)),
        *factors,
        played
    )


def test_exposure_buckets_recommendations_by_rating_count(spark, any_dir, factors):
    rating_counts = Counter(
        song for _, song, _ in collect_sorted_rows(read_ratings(spark, any_dir))
    )
    exposure_counts = Counter(
        row[2] for row in collect_sorted_rows(plans.recommend_all_users(spark, any_dir))
    )
    buckets = defaultdict(list)
    for song, count in rating_counts.items():
        buckets[10 ** int(np.log10(count))].append(exposure_counts[song])
    expected = [
        (bucket, len(n), np.count_nonzero(n), sum(n))
        for bucket, n in sorted(buckets.items())
    ]
    assert (
        collect_sorted_rows(plans.recommendation_exposure(spark, any_dir)) == expected
    )


def test_recommends_top_k_users_for_all_songs(spark, any_dir, factors):
    assert_top_k_matches(
        collect_sorted_rows(plans.song_audiences(spark, any_dir)), *factors[::-1]
    )


def test_requests_return_one_row_per_known_user(spark, any_dir, factors):
    users, songs = factors
    request_counts = Counter(
        user
        for _, user in collect_sorted_rows(
            read_table(spark, any_dir, "listener_requests")
        )
    )
    known_users = {user: users[user] for user in request_counts if user in users}
    responses = collect_sorted_rows(plans.recommend_for_requests(spark, any_dir))
    assert [row[:2] for row in responses] == sorted(
        (user, request_counts[user]) for user in known_users
    )
    rows = [
        (user, rank, entry["song_id"], entry["score"])
        for user, _, entries in responses
        for rank, entry in enumerate(entries, start=1)
    ]
    assert_top_k_matches(rows, known_users, songs)


def test_unknown_users_fall_back_to_most_played_songs(spark, any_dir, factors):
    users, songs = factors
    sql = """SELECT row_number() OVER (ORDER BY count(*) DESC, song_id) AS place, song_id
             FROM plays WHERE song_id IS NOT NULL GROUP BY song_id QUALIFY place <= 10"""
    most_played = collect_sorted_rows(run_sql(any_dir, sql))
    responses = defaultdict(list)
    for request, *response in collect_sorted_rows(
        plans.recommend_with_fallback(spark, any_dir)
    ):
        responses[request].append(response)
    for request, user in collect_sorted_rows(
        read_table(spark, any_dir, "listener_requests")
    ):
        response = responses.pop(request)
        if user in users:
            rows = [(u, rank, song, score) for rank, u, _, song, score in response]
            assert_top_k_matches(rows, {user: users[user]}, songs)
            assert {row[2] for row in response} == {"model"}
        else:
            assert response == [
                [rank, user, "most_played", song, None] for rank, song in most_played
            ]
    assert not responses


def normalize_vectors(vectors):
    return {
        key: vector / (np.linalg.norm(vector) or 1) for key, vector in vectors.items()
    }


def test_similar_songs_are_ranked_by_cosine_similarity(spark, any_dir, factors):
    rating_counts = Counter(
        song for _, song, _ in collect_sorted_rows(read_ratings(spark, any_dir))
    )
    songs = normalize_vectors(
        {
            song: vector
            for song, vector in factors[1].items()
            if rating_counts[song] >= 10
        }
    )
    actual = collect_sorted_rows(plans.similar_songs(spark, any_dir))
    assert_top_k_matches(actual, songs, songs, {(song, song) for song in songs})


def test_zero_vector_has_zero_similarity(spark, empty_dir):
    vectors = {
        song: np.eye(10)[0] * scale for song, scale in enumerate([0, 0, 2, 3, -1])
    }
    rows = [(song, vector.tolist()) for song, vector in vectors.items()]
    songs = spark.createDataFrame(rows, "song_id bigint, features array<float>")
    model = replace(fit_recommender(read_ratings(spark, empty_dir)), songs=songs)
    actual = collect_sorted_rows(
        serving.find_similar_songs(model, songs, min_ratings=1)
    )
    normalized = normalize_vectors(vectors)
    assert_top_k_matches(
        actual, normalized, normalized, {(song, song) for song in vectors}
    )


def test_fold_in_recommends_for_new_users_from_feed_ratings(spark, any_dir, factors):
    users, songs = factors
    feed = set(
        collect_sorted_rows(
            read_table(spark, any_dir, "play_feed").drop("played_at").dropna()
        )
    )
    rating_counts = Counter(
        user for _, user, song, _ in feed if user not in users and song in songs
    )
    actual = collect_sorted_rows(plans.new_user_fold_in(spark, any_dir))
    expected = [
        (user, rank, count)
        for user, count in rating_counts.items()
        for rank in range(1, 11)
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    new_user_factors = {}
    for new_user, count in rating_counts.items():
        rated_songs = [
            (songs[s], rating)
            for _, u, s, rating in feed
            if u == new_user and s in songs
        ]
        design, ratings = map(np.array, zip(*rated_songs))
        regularized_gram = design.T @ design + 0.01 * count * np.eye(10)
        new_user_factors[new_user] = np.linalg.solve(
            regularized_gram, design.T @ ratings
        )
    recommendations = [
        (user, rank, song, score) for user, rank, _, song, score in actual
    ]
    assert_top_k_matches(recommendations, new_user_factors, songs, tolerance=1e-4)


def test_play_count_recommender_beats_random_baseline_on_holdout(
    spark, any_dir, data_dir
):
    sql = """SELECT DISTINCT user_id, song_id,
                    ('0x' || md5('42:' || user_id || ':' || song_id)[:8])::BIGINT % 100 < 80
             FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL"""
    pairs = collect_sorted_rows(run_sql(any_dir, sql))
    train, test = (
        {row[:2] for row in pairs if row[2] == is_train} for is_train in (True, False)
    )
    train_counts = Counter(user for user, _ in train)
    songs = {song for _, song in train}
    actual = collect_sorted_rows(plans.play_count_recommender(spark, any_dir))
    expected_counts = Counter(
        {user: min(10, len(songs) - count) for user, count in train_counts.items()}
    )
    assert Counter(row[0] for row in actual) == expected_counts
    assert not any((user, song) in train for user, _, song, _, _ in actual)
    assert all(
        held_out == ((user, song) in test) for user, _, song, _, held_out in actual
    )
    if any_dir == data_dir:
        relevant_counts = Counter(user for user, song in test if song in songs)
        random_precision = np.mean(
            [
                relevant_counts[row[0]] / (len(songs) - train_counts[row[0]])
                for row in actual
            ]
        )
        assert np.mean([row[4] for row in actual]) > 2 * random_precision
