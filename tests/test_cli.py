import subprocess
import sys
from pathlib import Path

import pytest

import playlens
from playlens.cli import main
from playlens.plans.catalog import CATALOG_FILES_LOAD_SQL
from playlens.sources.tables import table_path
from tests.awkward_tables import IMAGES, TABLES, write_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command with ``--output`` and returns the output path."""

    def run_command(*argv, output="out"):
        main([*map(str, argv), "--output", str(tmp_path / output)])
        return str(tmp_path / output)

    return run_command


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log").mkdir()
    lines = [
        f"{user},{song},{1 + (user * song) % 5}"
        for user in range(8)
        for song in range(12)
    ]
    (tmp_path / "log" / "plays.csv").write_text(
        "\n".join([*lines, "3,7", "", "user,song,rating"])
    )
    return tmp_path / "log"


@pytest.mark.parametrize(
    "argv", [[], ["report"], ["query", "plays.no_such_query", "data"]]
)
def test_invalid_arguments_print_usage_and_exit_with_code_1(argv):
    root = Path(playlens.__file__).parents[1]
    command = [sys.executable, "-m", "playlens", *argv]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 1
    assert result.stderr.startswith("usage: playlens")


def test_report(spark, run, log, capsys):
    report_df = spark.read.parquet(run("report", log))
    metrics_df = report_df.where("value IS NOT NULL").select(
        "metric", "subject_id", "value"
    )
    assert collect_sorted_rows(metrics_df) == [
        ("best_average", None, 3.0),
        ("line_count", None, 99),
        ("most_played", 7, 9),
        ("row_count", None, 98),
        ("top_rater", 4, 3.0),
    ]
    assert report_df.where("metric = 'recommendation'").count() == 50
    assert "top_rater" in capsys.readouterr().out


def test_strict_report_error_includes_malformed_line(run, log):
    with pytest.raises(SystemExit, match="user,song,rating"):
        run("report", log, "--strict")


def test_raw_log_to_recommendations_end_to_end(spark, run, log):
    plays_path = run("load-log", log, output="plays")
    model_path = run("train", plays_path, "--rank", 3, output="model")
    assert spark.read.parquet(run("recommend", model_path, "--songs", 2)).count() == 16
    assert spark.read.parquet(
        run("recommend", model_path, "--heard", plays_path, output="new")
    ).isEmpty()


def test_retraining_reports_both_models(spark, run, awkward_dir):
    plays_path, feed_path = (
        table_path(awkward_dir, name) for name in ("plays", "play_feed")
    )
    model_path = run("train", plays_path, "--max-iter", 1, output="model")
    comparison_df = spark.read.parquet(
        run("retrain", model_path, plays_path, feed_path)
    )
    assert collect_sorted_rows(comparison_df.select("chosen")) == [(False,), (True,)]


def test_dataset_command_accepts_target_column_and_transforms(spark, run, awkward_dir):
    lines_path, images_path = (
        table_path(awkward_dir, name) for name in ("catalog_lines", "image_files")
    )
    output_path = run(
        "dataset", f"{lines_path}/train.csv", images_path, "imageId", "--transform=2x5"
    )
    first_row = spark.read.parquet(output_path).where("row_idx = 0").first()
    assert (first_row.target, first_row.shape) == ("1", [2, 5, 3])


def test_datasets_command_applies_chained_transforms(spark, run, awkward_dir):
    input_paths = [
        table_path(awkward_dir, name) for name in ("catalog_lines", "image_files")
    ]
    transforms = ("centre_square", "2x5", "numpy:flipud", "to_tensor")
    transform_args = [f"--transform={transform}" for transform in transforms]
    samples_df = spark.read.parquet(
        run("datasets", *input_paths, *transform_args)
    ).where("status = 'ok'")
    assert collect_sorted_rows(samples_df.select("shape").distinct()) == [([3, 2, 5],)]


@pytest.mark.parametrize(
    ("command", "tables", "rows"),
    [
        ("rating-lines", ["play_lines"], 48),
        ("words", ["documents"], 9),
        ("load-catalog", ["catalog_lines"], 16),
        ("decode-images", ["image_files"], 7),
        ("labels", ["catalog_lines"], 69),
        ("preview", ["catalog_lines", "image_files"], 3),
    ],
)
def test_commands_write_expected_row_counts(
    spark, run, awkward_dir, command, tables, rows
):
    input_paths = [table_path(awkward_dir, name) for name in tables]
    assert spark.read.parquet(run(command, *input_paths)).count() == rows


def test_classify_writes_predictions_and_accuracy(spark, run, tiny_dir):
    output_path = run(
        "classify",
        *[table_path(tiny_dir, t) for t in ("catalog_rows", "image_bitmaps")],
    )
    correct_count = (
        spark.read.parquet(f"{output_path}/predictions")
        .where("target = predicted")
        .count()
    )
    assert (
        spark.read.parquet(f"{output_path}/accuracy").toPandas().correct_rows.sum()
        == correct_count
        > 0
    )


def test_builtin_queries_run_on_stored_catalog(spark, run, awkward_dir):
    input_paths = [
        table_path(awkward_dir, name) for name in ("catalog_lines", "image_files")
    ]
    tables_dir = run("store-catalog", *input_paths, output="tables")
    images_df = spark.read.parquet(
        run("query", "images.bitmaps_to_rgb", tables_dir, output="rgb")
    )
    assert collect_sorted_rows(images_df)[0] == (1, 3, 4, IMAGES["1.jpg"].tobytes())
    assert images_df.count() == len(IMAGES)
    head_df = spark.read.parquet(
        run("query", "catalog.catalog_head", tables_dir, output="head")
    )
    assert_matches_sql(
        head_df, awkward_dir, f"FROM ({CATALOG_FILES_LOAD_SQL}) WHERE row_idx < 5"
    )


def test_missing_input_is_reported_without_traceback(run, tmp_path):
    with pytest.raises(SystemExit, match="nowhere"):
        run("report", tmp_path / "nowhere")


def test_query_prints_to_stdout_without_output_path(spark, awkward_dir, capsys):
    main(["query", "catalog.catalog_split_sizes", awkward_dir])
    assert "merged_support" in capsys.readouterr().out


def test_streams_resume_with_same_output_path(run, log, tmp_path, capsys):
    run("stream", "log-ingest", log)
    first_stdout = capsys.readouterr().out
    run("stream", "log-ingest", log)
    assert "plays.csv" in first_stdout and capsys.readouterr().out == first_stdout

    (tmp_path / "feed").mkdir()
    write_rows(tmp_path / "feed" / "0.parquet", "play_feed", TABLES["play_feed"])
    run("stream", "song-counts", tmp_path / "feed", output="counts")
    assert "most_played" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--model"):
        run("stream", "prediction-error", tmp_path / "feed")
