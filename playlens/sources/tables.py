"""Schemas and readers for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "plays": "user_id bigint, song_id bigint, rating int",
    "play_lines": _LINES_SCHEMA,
    "play_feed": "play_id bigint, user_id bigint, song_id bigint, rating int, played_at timestamp",
    "listener_requests": "request_id bigint, user_id bigint",
    "catalog_rows": (
        "row_id bigint, split string, image_id bigint, article_type_id int, "
        "article_type_name string, category_id int"
    ),
    "catalog_lines": _LINES_SCHEMA,
    "position_requests": "request_id bigint, split string, row_idx bigint",
    "image_bitmaps": "image_id bigint, height int, width int, channels int, pixels binary",
    "image_files": "file_name string, content binary",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the schema of table ``name``, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table_at(spark, table_path(data_dir, name), name)


def is_packed(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of packed files rather than the raw files."""
    return path.rstrip("/").endswith(".parquet")
