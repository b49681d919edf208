from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from playlens.storage.files import exists
from playlens.storage.keyed_table import KeyedTable
from playlens.storage.scratch import (
    materialize,
    release,
    get_shared_folder,
    workspace,
    write_table,
)
from tests.comparing import collect_sorted_rows

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], snapshot_interval=3
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_new_table_is_empty(table):
    assert (table.version(), collect_sorted_rows(table.read())) == (-1, [])


def test_upsert_keeps_latest_value_across_snapshots(table, frame, tmp_path):
    expected = {}
    for step in range(7):
        updates = {step % 3: f"step {step}", 10 + step: None}
        table.upsert(frame(*updates.items()))
        expected |= updates
        assert dict(collect_sorted_rows(table.read())) == expected
    assert len(list(tmp_path.glob("table/*-snapshot-*"))) == 2


def test_duplicate_and_stale_versions_are_ignored(table, frame):
    table.upsert(frame((1, "first")), version=4)
    table.upsert(frame((1, "again")), version=4)
    table.replace(frame((2, "older")), version=3)
    assert (table.version(), collect_sorted_rows(table.read())) == (4, [(1, "first")])


def test_replace_overwrites_table_without_affecting_existing_readers(table, frame):
    table.upsert(frame((1, "a")))
    previous_df = table.read()
    table.replace(frame((2, "b")))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )


def test_failed_write_leaves_table_unchanged(table, frame):
    table.upsert(frame((1, "a")))
    with pytest.raises(PySparkException):
        table.upsert(
            frame((1, "b")).withColumn("value", F.raise_error("value").cast("string"))
        )
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [(1, "a")])


def test_uncommitted_write_is_ignored(table, frame, tmp_path):
    table.upsert(frame((1, "a")))
    (tmp_path / "table" / "v000000000001-snapshot-0").mkdir()
    table.upsert(frame((2, "b")))
    assert (table.version(), collect_sorted_rows(table.read())) == (
        1,
        [(1, "a"), (2, "b")],
    )


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_only_intermediate_tables_can_be_released(spark, tmp_path):
    df = spark.range(3, numPartitions=1)
    tables = [write_table(df, str(tmp_path / "out")), materialize(df), materialize(df)]
    with workspace(spark) as materialize_temp:
        tables.append(materialize_temp(df))
    release(*tables[:2])
    assert [exists(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        False,
        True,
        False,
    ]


def test_local_mode_uses_default_shared_folder_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)).startswith(
        "file:///"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"
