"""Read and decode folders of ``.jpg`` files into bitmap DataFrames on the executors.

A bitmap is ``(height, width, channels, pixels)`` with grayscale, BGR or BGRA bytes. The format
(JPEG or PNG) is detected from the content, not the file name. A file that fails to decode keeps its
row, with null bitmap columns. If ``wanted`` is given, only the files it lists are decoded.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.errors import BadInputError
from playlens.functions.decoding import decoded
from playlens.functions.parsing import expand_struct
from playlens.operators.catalog import IMAGE_SUFFIX
from playlens.sources.tables import SCHEMAS, is_packed, read_table_at
from playlens.storage.files import exists, qualify_path
from playlens.storage.scratch import materialize

_FILES_PER_TASK = 2000
_FILE_BATCH_SIZE = 64


def open_images(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Decode images from a folder or from a Parquet table of image files."""
    if not is_packed(path):
        return read_images(spark, path, wanted)
    files_df = read_table_at(spark, path, "image_files")
    if wanted is not None:
        # Use a binary join key so a later join on file_name gets its own shuffle and can handle skew.
        names_df = materialize(
            wanted.selectExpr("binary(file_name) AS name").distinct()
        )
        files_df = files_df.join(
            names_df, F.expr("binary(file_name) = name"), "left_semi"
        )
    return decode_files(files_df)


def read_images(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the ``file_name`` and bitmap of every ``.jpg`` file in ``folder``.

    Tasks list and open the files directly, once each. Spark's file sources would hold the entire
    listing in one process, and skip empty files and names starting with ``_`` or ``.``. If
    ``wanted`` is given, the directory listing is skipped.
    """
    if not exists(spark, folder):
        raise BadInputError(f"no such image folder: {folder}")
    uri = quote(qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@")

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        names = (
            entry.base_name for entry in file_system.get_file_info(FileSelector(root))
        )
        yield from pa.table({"file_name": pa.array(names, pa.string())}).to_batches(
            10_000
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for chunk in (
            c for batch in batches for c in pa.table(batch).to_batches(_FILE_BATCH_SIZE)
        ):
            paths = [f"{root}/{name}" for name in chunk["file_name"].to_pylist()]
            if existing_files := [
                entry for entry in file_system.get_file_info(paths) if entry.is_file
            ]:
                yield pa.RecordBatch.from_pylist(
                    [_read_file_row(file_system, entry) for entry in existing_files]
                )

    if wanted is None:
        wanted = spark.range(1, numPartitions=1).mapInArrow(
            list_file_names, "file_name string"
        )
    file_name = F.col("file_name")
    names_df = wanted.select(file_name).filter(
        file_name.endswith(IMAGE_SUFFIX) & ~file_name.contains("/")
    )
    names_df = materialize(names_df.distinct())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, names_df.count() // _FILES_PER_TASK
    )
    return decode_files(
        names_df.repartition(num_partitions, file_name).mapInArrow(
            read_files, SCHEMAS["image_files"]
        )
    )


def _read_file_row(file_system: FileSystem, entry) -> dict:
    with file_system.open_input_stream(entry.path, compression=None) as file:
        return {"file_name": entry.base_name, "content": file.readall()}


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode each ``.jpg`` row of a ``(file_name, content)`` table into ``file_name`` and bitmap."""
    bitmap = expand_struct(decoded(files_df.sparkSession, F.col("content")))
    return files_df.filter(F.col("file_name").endswith(IMAGE_SUFFIX)).select(
        "file_name", bitmap
    )
