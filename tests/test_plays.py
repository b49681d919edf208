import math

import pytest
from pyspark.sql import functions as F

from playlens.operators import raters, songs, words
from playlens.operators.splits import train_test_split, assign_split
from playlens.operators.user_totals import UserTotals
from playlens.plans.training import ratings_random_split
from playlens.sources.tables import SCHEMAS, read_table
from playlens.sources.text import open_text
from playlens.storage.keyed_table import KeyedTable
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def tied_plays(spark):
    """Return plays where users 9 and 10 tie on mean rating, and songs 100 and 200 on play count.

    User 1 has the highest mean but is one rating short of the minimum count.
    """
    rows = (
        [(1, 100, 5)] * 9
        + [(1, 100, None)] * 11
        + [(10, 200, 4)] * 10
        + [(9, 200, 4)] * 10
    )
    return spark.createDataFrame(
        rows + [(2, 300, 4)] * 9 + [(2, 300, 3)], SCHEMAS["plays"]
    )


def test_active_raters_require_ten_non_null_ratings(tied_plays):
    averages_df = raters.compute_active_rater_averages(tied_plays)
    assert collect_sorted_rows(averages_df) == [
        (2, 10, 39, 3.9),
        (9, 10, 40, 4.0),
        (10, 10, 40, 4.0),
    ]


def test_tie_handling_for_top_raters_and_most_played_songs(tied_plays):
    averages_df = raters.compute_active_rater_averages(tied_plays.repartition(5))
    assert raters.top_rater(averages_df).first().user_id == 9
    assert raters.get_any_top_rater(averages_df).first().user_id in (9, 10)
    assert collect_sorted_rows(songs.get_most_played_songs(tied_plays)) == [
        (100, 20),
        (200, 20),
    ]


def test_first_n_raters_returns_smallest_user_ids(tied_plays):
    assert collect_sorted_rows(raters.get_first_n_raters(tied_plays, 3)) == [
        (1,),
        (2,),
        (9,),
    ]


def test_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"wind  with wind\r\nWind with, twin\r\r wi ")
    counts_df = words.count_words_with_prefix(open_text(spark, str(tmp_path)))
    assert dict(collect_sorted_rows(counts_df)) == {
        "wind": 2,
        "with": 1,
        "with,": 1,
        "wi": 1,
    }


def test_random_split_preserves_rows_and_assigns_them_independently(spark, data_dir):
    split_df = ratings_random_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("side"),
        raters.filter_rated_plays(read_table(spark, data_dir, "plays")),
    )
    split_pdf = split_df.toPandas()
    for key in ("user_id", "song_id", "rating"):
        for _, split_labels in split_pdf.groupby(key).side:
            if len(split_labels) >= 1000:
                assert abs((split_labels == "train").mean() - 0.8) < 2.5 / math.sqrt(
                    len(split_labels)
                )


def test_splits_are_disjoint_and_respect_weights_and_seed(spark):
    df = spark.range(4000).repartition(7)
    train, test = (
        set(collect_sorted_rows(split_df))
        for split_df in train_test_split(df, (1, 3), seed=1)
    )
    assert not train & test and len(train | test) == 4000
    assert 900 < len(train) < 1100
    assert set(collect_sorted_rows(train_test_split(df, (1, 3), seed=2)[0])) != train
    with pytest.raises(ValueError):
        train_test_split(df, (1, -1))


def test_keyed_split_rejects_fractional_percent_weights(spark):
    with pytest.raises(ValueError, match="whole percents"):
        assign_split(spark.range(5), (0.996, 0.004), key=["id"])
    assert assign_split(spark.range(5), (0.93, 0.07), key=["id"]).count() == 5


def test_keyed_split_is_independent_of_partitioning(spark):
    df = spark.range(500)
    assert_same_rows(
        assign_split(df, key=["id"]), assign_split(df.repartition(3), key=["id"])
    )


@pytest.fixture
def totals(spark, tmp_path):
    table = UserTotals(spark, str(tmp_path))
    table.create(spark.createDataFrame([(1, 5, 4), (2, 5, None)], SCHEMAS["plays"]))
    return table


@pytest.fixture
def feed(spark):
    rows = [
        (1, 1, 5, 2, None),
        (1, 1, 5, 2, None),
        (2, 3, None, 5, None),
        (3, 3, 6, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["play_feed"])


EXPECTED_MERGED_ROWS = [
    (1, 2, 2, 6, 3.0, "updated"),
    (2, 1, 0, 0, None, "kept"),
    (3, 2, 1, 5, 5.0, "inserted"),
]


def test_merge_is_idempotent(totals, feed):
    for _ in range(2):
        totals.merge(feed)
        assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS


def test_merge_deduplicates_plays_across_overlapping_feeds(totals, feed):
    totals.merge(feed.where(F.col("play_id") == 1))
    totals.merge(feed)
    assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS


def test_merge_avoids_ledger_sort_and_aggregates_only_new_entries(
    totals, feed, monkeypatch, capsys
):
    for play_id in (1, 2):
        totals.merge(feed.where(F.col("play_id") == play_id))
    original_upsert = KeyedTable.upsert
    upserted_dfs = []

    def upsert_spy(table, df, version):
        upserted_dfs.append(df)
        original_upsert(table, df, version)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    totals.merge(feed)
    ledger_df, totals_df = upserted_dfs
    ledger_df.explain()
    assert "Window" not in capsys.readouterr().out
    versions_read = {
        path.split("/ledger/v")[1][:12]
        for path in totals_df.inputFiles()
        if "/ledger/v" in path
    }
    assert versions_read == {f"{3:012d}"}
    assert collect_sorted_rows(totals.read()) == [
        *EXPECTED_MERGED_ROWS[:2],
        (3, 2, 1, 5, 5.0, "updated"),
    ]


def test_merge_retry_recovers_from_failure_between_writes(totals, feed, monkeypatch):
    original_upsert = KeyedTable.upsert

    def fail_on_totals(table, *args):
        if table.path.endswith("totals"):
            raise OSError("made-up outage")
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", fail_on_totals)
        totals.merge(feed)
    totals.merge(feed)
    assert collect_sorted_rows(totals.read()) == EXPECTED_MERGED_ROWS
