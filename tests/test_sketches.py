import pytest
from pyspark.sql import functions as F

from playlens.operators import sketches
from playlens.plans import estimates
from playlens.sources.tables import read_table
from tests.comparing import collect_sorted_rows, run_sql


def test_cardinalities_are_within_five_percent(spark, any_dir):
    count_exprs = """count(DISTINCT user_id), count(DISTINCT song_id), count(DISTINCT (user_id, song_id))
                FILTER (user_id IS NOT NULL AND song_id IS NOT NULL)"""
    [total_counts] = collect_sorted_rows(
        run_sql(any_dir, f"SELECT {count_exprs} FROM plays")
    )
    [rated_counts] = collect_sorted_rows(
        run_sql(any_dir, f"SELECT {count_exprs} FROM plays WHERE rating IS NOT NULL")
    )
    names = ["users", "songs", "pairs", "rating_users", "rated_songs", "rated_pairs"]
    estimated = dict(
        collect_sorted_rows(estimates.approx_log_cardinalities(spark, any_dir))
    )
    assert estimated == pytest.approx(
        dict(zip(names, total_counts + rated_counts)), rel=0.05
    )


def test_listeners_are_deduplicated_across_history_and_feed(spark, any_dir):
    sql = """SELECT song_id, count(DISTINCT user_id)
             FROM (FROM plays UNION ALL BY NAME FROM play_feed)
             WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY song_id"""
    estimated = dict(
        collect_sorted_rows(estimates.approx_song_listeners(spark, any_dir))
    )
    assert estimated == pytest.approx(
        dict(collect_sorted_rows(run_sql(any_dir, sql))), rel=0.1
    )


def test_high_cardinality_sketch_stays_small_and_ignores_duplicates(spark, tmp_path):
    listener_sketches = sketches.ListenerSketches(spark, str(tmp_path))
    plays = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.lit(1).alias("song_id")
    )
    for _ in range(2):
        listener_sketches.add(plays)
        assert listener_sketches.estimates().first().listeners == pytest.approx(
            200_000, rel=0.05
        )
    stored_sketches = spark.read.parquet(*map(str, tmp_path.iterdir()))
    assert stored_sketches.agg(F.max(F.length("sketch"))).first()[0] < 4200


@pytest.mark.parametrize("long_tail", [False, True])
def test_frequent_song_estimates_are_within_tolerance(spark, data_dir, long_tail):
    plays = read_table(spark, data_dir, "plays").select("song_id")
    if long_tail:
        plays = plays.union(spark.range(10**9, 10**9 + 150_000, numPartitions=5))
    exact = plays.toPandas().song_id.value_counts()
    total = exact.sum()
    estimated = dict(collect_sorted_rows(sketches.find_frequent_songs(plays)))
    assert set(exact.index[exact >= 0.005 * total]) <= set(estimated)
    assert set() < set(estimated) <= set(exact.index[exact >= 0.004 * total])
    assert all(
        abs(estimate - exact[song]) <= 0.001 * total
        for song, estimate in estimated.items()
    )


def test_empty_input_returns_no_frequent_songs(spark, empty_dir):
    assert collect_sorted_rows(estimates.approx_heavy_songs(spark, empty_dir)) == []


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    sql = """SELECT count(*) AS rating_count, if(count(*) >= 10, sum(rating) / count(*), NULL)
                 AS avg_rating
             FROM plays WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id"""
    user_stats = run_sql(any_dir, sql).to_pandas()
    quantiles = collect_sorted_rows(estimates.approx_rater_quantiles(spark, any_dir))
    assert len(quantiles) == (12 if len(user_stats) else 0)
    for metric, percentile, estimate in quantiles:
        values = user_stats[metric].dropna()
        assert estimate in set(values)
        assert 100 * (values < estimate).mean() <= percentile + 1
        assert 100 * (values <= estimate).mean() >= percentile - 1
