"""Test that similar-song search excludes self-matches without joining an exclusion table."""

import pytest

from playlens.recommender.model import FactorModel, Settings
from playlens.recommender.serving import find_similar_songs
from playlens.search import visits


def test_duplicate_and_zero_vectors_get_k_neighbors_excluding_self(spark, monkeypatch):
    monkeypatch.setattr(
        visits, "_with_exclusions", lambda *_: pytest.fail("pairs were joined")
    )
    rows = [(song, [1.0, 0.0]) for song in range(1, 5)] + [
        (5, [0.0, 0.0]),
        (6, [-1.0, 0.0]),
    ]
    songs = spark.createDataFrame(rows, "song_id bigint, features array<float>")
    model = FactorModel(
        songs.toDF("user_id", "features"), songs, Settings(rank=2), 6, 3.0
    )
    neighbors = {}
    for song, _, neighbor, similarity in sorted(
        find_similar_songs(model, songs, 2, 1).collect()
    ):
        neighbors.setdefault(song, []).append((neighbor, similarity))
    assert neighbors == {
        1: [(2, 1), (3, 1)],
        2: [(1, 1), (3, 1)],
        3: [(1, 1), (2, 1)],
        4: [(1, 1), (2, 1)],
        5: [(1, 0), (2, 0)],
        6: [(5, 0), (1, -1)],
    }
