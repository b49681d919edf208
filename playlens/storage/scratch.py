"""Materialize intermediate tables in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.session import map_concurrently, use_default_settings, is_local
from playlens.storage.files import ManagedFolder

_run_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders[shared_folder] = ManagedFolder(spark, shared_folder).until_exit()
    return _run_folders[shared_folder]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted at process exit."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a subfolder of this run's scratch folder that can be deleted before process exit."""
    return ManagedFolder(spark, _get_run_folder(spark))


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame backed by the written files.

    This truncates the lineage and freezes nondeterministic values. It also prepares the lookup side
    of a join: Spark knows a stored table's size, so it broadcasts a small one without shuffling the
    other side, and reshuffles a large one, which lets AQE split skewed partitions. Neither is
    possible when the lookup side comes directly from an aggregation.
    """
    folder = scratch_folder(rows.sparkSession)
    stored_df = write_table(rows, f"{folder.uri}/rows", *partition_by)
    _table_folders[stored_df] = folder
    return stored_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Ignore any others."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a scoped ``materialize`` function whose tables are deleted when the context exits.

    Within the context, each step's shuffle files are cleaned up as soon as it is materialized, so
    shuffle disk usage is bounded by the largest step rather than the sum of all steps.
    """
    tables = []

    def materialize_scoped(rows: DataFrame, *partition_by: str) -> DataFrame:
        tables.append(table := materialize(rows, *partition_by))
        return table

    try:
        with use_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield materialize_scoped
    finally:
        release(*tables)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def stored_briefly(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context, reading them back through ``spark``."""
    with scratch_folder(spark) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Embed a few rows in the query plan, avoiding the Python task needed to read a plain list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
