"""Test the physical plan properties that keep jobs efficient on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from playlens.operators import images, songs
from playlens.operators.ordering import with_row_number
from playlens.plans import catalog, plays, recommendations, training, words
from playlens.plans.images import catalog_image_audit
from playlens.recommender import baselines
from playlens.recommender.model import (
    FactorModel,
    Settings,
    predict_ratings,
    union_users_and_songs,
)
from playlens.storage.scratch import materialize
from playlens.streaming.ingest import SampleIngest
from tests.comparing import assert_matches_sql

NUM_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        words.word_counts,
        plays.user_rating_totals,
        plays.top_rated_songs,
        catalog.catalog_head,
        catalog.catalog_merged_check,
        catalog.class_split_counts,
    ],
)
def test_simple_queries_shuffle_once_and_stay_in_the_jvm(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert re.search("partial_|Partial", plan)
    assert not re.search("Python|Arrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(plays.top_rated_songs(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(song_id), IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<song_id:bigint,rating:int>" in plan


def test_image_audit_avoids_joins(spark, tiny_dir, plan_of):
    assert "Join" not in plan_of(catalog_image_audit(spark, tiny_dir))


def test_recommendations_avoid_cross_joins(spark, tiny_dir, plan_of):
    plan = plan_of(recommendations.recommend_unheard_songs(spark, tiny_dir))
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.fixture
def hot_plays(spark, configure):
    """Return skewed plays: one song has a third of the rows and one user has another third.

    Spark's size thresholds are scaled down to match, so no small-table optimizations apply.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "if(id % 3 = 1, 0, id) AS song_id",
        "3 AS rating",
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_prediction_handles_user_and_song_skew(hot_plays):
    user_factors_df, song_factors_df = (
        materialize(
            hot_plays.select(key).distinct().withColumn("features", F.lit([1.0]))
        )
        for key in ("user_id", "song_id")
    )
    model = FactorModel(
        user_factors_df, song_factors_df, Settings(rank=1), NUM_ROWS, 3.0
    )
    assert get_max_partition_fraction(predict_ratings(model, hot_plays)) < 0.15


def test_most_played_songs_per_user_handles_skew_from_ties(hot_plays):
    assert (
        get_max_partition_fraction(songs.get_most_played_songs_per_user(hot_plays))
        < 0.15
    )


def test_make_samples_handles_image_id_skew(spark, hot_plays):
    bitmaps_df = spark.range(NUM_ROWS).selectExpr(
        "id AS image_id",
        "1 AS height",
        "1 AS width",
        "1 AS channels",
        "X'00' AS pixels",
    )
    catalog_df = hot_plays.selectExpr("user_id AS row_id", "song_id AS image_id")
    assert (
        get_max_partition_fraction(
            images.make_samples(catalog_df, bitmaps_df, on_missing="keep")
        )
        < 0.15
    )


def test_streaming_ingest_handles_image_id_skew(spark, hot_plays, tmp_path):
    bitmaps_df = spark.range(NUM_ROWS).selectExpr(
        "id AS image_id",
        "1 height",
        "1 width",
        "if(id = 2, 2, 1) channels",
        "X'00' pixels",
    )
    bitmaps_df.write.parquet(str(tmp_path / "in"))
    catalog_df = hot_plays.selectExpr(
        "user_id AS row_id",
        "'train' AS split",
        "song_id AS image_id",
        "0 AS article_type_id",
    )
    job = SampleIngest(spark, str(tmp_path / "job"), catalog_df)
    stream_df = spark.readStream.schema(bitmaps_df.schema).parquet(str(tmp_path / "in"))
    job.start(stream_df).awaitTermination()
    rows_per_file = [
        row[1] for row in job.samples().groupBy(F.input_file_name()).count().collect()
    ]
    assert (sum(rows_per_file), job.quarantine().count()) == (NUM_ROWS - 1, 1)
    assert max(rows_per_file) < 0.15 * NUM_ROWS


def test_row_numbering_spreads_single_group_across_partitions(hot_plays):
    assert (
        get_max_partition_fraction(
            with_row_number(hot_plays, "n", ["user_id", "song_id"], ["rating"])
        )
        < 0.25
    )


def test_bias_model_uses_skew_joins_and_reuses_exchanges(
    hot_plays, plan_of, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(baselines, "materialize", materialize_spy)
    user_biases_df, _ = baselines.fit_bias_model(hot_plays, sweeps=3, broadcast_ids=0)
    plan = plan_of(materialized_dfs[-1]) + plan_of(user_biases_df)
    assert plan.count("skew=true") == plan.count("Join") == 5
    assert plan.count("ReusedExchange") == 2


def test_bias_model_matches_sql_without_broadcast_joins(spark, awkward_dir):
    biases = baselines.fit_bias_model(
        training.read_ratings(spark, awkward_dir), broadcast_ids=0
    )
    assert_matches_sql(
        union_users_and_songs(*biases), awkward_dir, training.RATING_BIAS_MODEL_SQL
    )
