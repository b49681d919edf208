"""Test that streaming jobs match the equivalent batch queries across restarts and failures."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playlens.functions.keys import utc_date
from playlens.plans import streams as plans
from playlens.plans.images import BITMAPS_TO_RGB_SQL
from playlens.plans.training import read_ratings
from playlens.recommender.evaluation import root_mean_square_error
from playlens.recommender.model import Settings, predict_ratings
from playlens.recommender.training import fit_recommender
from playlens.sources.tables import SCHEMAS, read_table, table_path
from playlens.streaming import ingest, play_feed
from tests.awkward_tables import TABLES, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def interrupted(tmp_path):
    """Return a runner that restarts the job after each input file and replays its first batch."""

    def run_with_restarts(make_job, stream, file_writers):
        for index, write_file in enumerate(file_writers):
            write_file()
            job = make_job(str(tmp_path / "job"))
            job.start(stream).awaitTermination()
            if index == 0:
                # Simulate a crash between the table write and the checkpoint commit.
                for commit_file in (
                    tmp_path / "job" / "checkpoint" / "commits"
                ).iterdir():
                    commit_file.unlink()
        return job

    return run_with_restarts


@pytest.fixture
def arriving(spark, inbox):
    """Return a factory that builds a file stream over ``inbox`` and one file writer per batch."""

    def make_source(table, batches=None):
        batches = batches or [TABLES[table][start::3] for start in range(3)]
        file_writers = [
            lambda index=index, rows=rows: write_rows(
                inbox / f"{index}.parquet", table, rows
            )
            for index, rows in enumerate(batches)
        ]
        return spark.readStream.schema(SCHEMAS[table]).parquet(str(inbox)), file_writers

    return make_source


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(
            play_feed.SongPlayCounts, plans.STREAM_SONG_PLAY_COUNTS_SQL, id="counts"
        ),
        pytest.param(play_feed.RaterTotals, plans.STREAM_TOP_RATER_SQL, id="raters"),
        pytest.param(
            play_feed.DailyChart, plans.STREAM_DAILY_SONG_CHART_SQL, id="chart"
        ),
        pytest.param(
            play_feed.LatestRatings, plans.STREAM_LATEST_RATINGS_SQL, id="latest"
        ),
    ],
)
def test_feed_jobs_survive_restarts(
    spark, awkward_dir, interrupted, arriving, kind, sql
):
    job = interrupted(lambda folder: kind(spark, folder), *arriving("play_feed"))
    assert_matches_sql(job.result(), awkward_dir, sql)
    assert job.table.version() == 2


def test_events_are_partially_deduplicated_before_shuffle(spark, arriving, tmp_path):
    stream, [write_file] = arriving("play_feed", [[(1, 1, 10, None, None)] * 30_000])
    write_file()
    job = play_feed.SongPlayCounts(spark, str(tmp_path / "job"))
    query = job.start(stream)
    query.awaitTermination()
    metrics = [operator.customMetrics for operator in query.lastProgress.stateOperators]
    assert 0 < sum(counts.get("numDroppedDuplicateRows", 0) for counts in metrics) < 10
    assert collect_sorted_rows(job.result()) == [(10, 1, True)]


def test_late_events_update_past_daily_chart(spark, interrupted, arriving):
    monday, friday = (datetime(2024, 3, day, 23, tzinfo=timezone.utc) for day in (4, 8))
    on_time = [
        (1, 1, 10, None, monday),
        (2, 1, 10, None, monday),
        (3, 1, 20, None, monday),
    ]
    late = [(5, 1, 20, None, monday), (6, 1, 20, None, monday), on_time[0], on_time[1]]
    source = arriving("play_feed", [on_time, [(4, 1, 30, None, friday)], late])
    job = interrupted(
        lambda folder: play_feed.DailyChart(spark, folder, size=1), *source
    )
    assert collect_sorted_rows(job.result()) == [
        (monday.date(), 20, 1, 3),
        (friday.date(), 30, 1, 1),
    ]


def test_prediction_error_survives_restarts(spark, awkward_dir, interrupted, arriving):
    model = fit_recommender(read_ratings(spark, awkward_dir), Settings(max_iter=1))
    source = arriving("play_feed")
    job = interrupted(
        lambda folder: play_feed.PredictionError(spark, folder, model), *source
    )
    predictions = predict_ratings(
        model, read_table(spark, awkward_dir, "play_feed").dropna().distinct()
    )
    expected = predictions.groupBy(utc_date("played_at")).agg(
        F.count("*"),
        F.count("prediction"),
        root_mean_square_error(
            F.when(F.col("prediction").isNotNull(), model.mean_rating)
        ),
        root_mean_square_error(F.col("prediction")),
    )
    assert_same_rows(job.result(), expected)


def test_model_beats_mean_baseline_on_feed(spark, data_dir):
    daily_errors = plans.stream_prediction_error(spark, data_dir).toPandas()
    assert (daily_errors.scored_rows <= daily_errors.rated_rows).all()
    assert (
        daily_errors.scored_rows
        * (daily_errors.rmse**2 - daily_errors.baseline_rmse**2)
    ).sum() < 0


def test_log_files_are_ingested_exactly_once(spark, awkward_dir, interrupted, inbox):
    def make_file_writer(name):
        text = "".join(
            f"{line}\n" for _, file, line in TABLES["play_lines"] if file == name
        )
        return lambda: (inbox / name).write_text(text, encoding="utf-8")

    job = interrupted(
        lambda folder: ingest.LogIngest(spark, folder),
        ingest.read_line_stream(spark, str(inbox)),
        [make_file_writer(f"{index}.csv") for index in range(3)],
    )
    assert_matches_sql(job.result(), awkward_dir, plans.STREAM_PLAY_LOG_INGEST_SQL)
    parsed_sql = f"WITH {plans.LOG_READINGS_SQL} FROM readings"
    valid_condition = "user_id IS NOT NULL AND song_id IS NOT NULL"
    plays_sql = f"{parsed_sql} SELECT user_id, song_id, rating WHERE {valid_condition}"
    assert_matches_sql(job.plays(), awkward_dir, plays_sql)
    quarantine_sql = (
        f"{parsed_sql} SELECT file_name, line WHERE filled AND NOT ({valid_condition})"
    )
    assert_matches_sql(job.quarantine(), awkward_dir, quarantine_sql)


def test_image_samples_are_ingested_exactly_once(
    spark, awkward_dir, interrupted, arriving
):
    catalog = read_table(spark, awkward_dir, "catalog_rows")
    source = arriving("image_bitmaps")
    job = interrupted(
        lambda folder: ingest.SampleIngest(spark, folder, catalog), *source
    )
    assert_matches_sql(job.result(), awkward_dir, plans.STREAM_IMAGE_SAMPLES_SQL)
    valid_images_join = f"({BITMAPS_TO_RGB_SQL}) USING (image_id)"
    pixels_sql = f"SELECT row_id, rgb FROM catalog_rows JOIN {valid_images_join}"
    assert_matches_sql(job.samples().select("row_id", "rgb"), awkward_dir, pixels_sql)
    assert_matches_sql(
        job.quarantine(),
        awkward_dir,
        f"FROM image_bitmaps ANTI JOIN {valid_images_join}",
    )


def test_backfill_runs_multiple_batches_without_changing_session_conf(
    spark, tiny_dir, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    job = play_feed.SongPlayCounts(spark, str(tmp_path))
    job.backfill(table_path(tiny_dir, "play_feed"), SCHEMAS["play_feed"], batches=4)
    assert job.table.version() == 3
    assert spark.conf.getAll == original_conf


class FailAfterFirstBatch(play_feed.SongPlayCounts):
    def apply(self, batch, version):
        if version:
            raise OSError("made-up outage")
        super().apply(batch, version)


@pytest.mark.parametrize("files", [1, 2, 5])
def test_backfill_resumes_after_failure(spark, awkward_dir, inbox, tmp_path, files):
    for index in range(files):
        write_rows(
            inbox / f"day {index}.parquet",
            "play_feed",
            TABLES["play_feed"][index::files],
        )
    folder = str(tmp_path / "job")
    backfill_args = (str(inbox), SCHEMAS["play_feed"])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        FailAfterFirstBatch(spark, folder).backfill(*backfill_args)
    versions = []
    for _ in range(2):
        job = play_feed.SongPlayCounts(spark, folder)
        assert_matches_sql(
            job.backfill(*backfill_args), awkward_dir, plans.STREAM_SONG_PLAY_COUNTS_SQL
        )
        versions.append(job.table.version())
    assert versions[0] == versions[1] > 0


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        job = ingest.LogIngest(spark, str(tmp_path))
        counts = job.backfill(
            table_path(awkward_dir, "play_lines"), SCHEMAS["play_lines"]
        )
        assert_matches_sql(counts, awkward_dir, plans.STREAM_PLAY_LOG_INGEST_SQL)


@pytest.mark.parametrize("at_first", [1, 3])
def test_backfill_processes_new_files_incrementally(
    spark, awkward_dir, inbox, tmp_path, at_first
):
    job = play_feed.SongPlayCounts(spark, str(tmp_path / "job"))
    for file_indices in (range(at_first), range(at_first, 4)):
        for index in file_indices:
            write_rows(
                inbox / f"{index}.parquet", "play_feed", TABLES["play_feed"][index::4]
            )
        counts = job.backfill(str(inbox), SCHEMAS["play_feed"])
    assert_matches_sql(counts, awkward_dir, plans.STREAM_SONG_PLAY_COUNTS_SQL)


def test_rejects_existing_table_without_matching_checkpoint(spark, arriving, tmp_path):
    job = play_feed.SongPlayCounts(spark, str(tmp_path / "job"))
    job.table.upsert(job.table.read(), version=5)
    stream, file_writers = arriving("play_feed")
    file_writers[0]()
    with pytest.raises(StreamingQueryException, match="does not belong"):
        job.start(stream).awaitTermination()
