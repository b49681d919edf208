"""Read text files into DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.parsing import extract_file_name
from playlens.sources.tables import is_packed, read_table_at


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)``, including blank lines.

    Sorting by ``line_id`` restores the line order within a file, even if the file is split across
    tasks. It is not a line number, and its values may differ between scans.
    """
    line_id = F.struct(
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"),
        extract_file_name("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def open_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``line`` per row from text files or a Parquet table of documents."""
    if not is_packed(path):
        return read_lines(spark, path).select("line")
    text = F.replace("text", F.lit("\r"), F.lit("\n"))
    return read_table_at(spark, path, "documents").select(
        F.explode(F.split(text, "\n")).alias("line")
    )
