"""Readers for catalog CSV files: one per split, each with its own header and column order."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.errors import raise_if_any_rows
from playlens.functions.parsing import (
    split_csv_fields,
    parse_integer,
    is_blank,
    unquote,
)
from playlens.operators.catalog import SPLITS
from playlens.sources.tables import is_packed, read_table_at
from playlens.sources.text import read_lines
from playlens.storage.scratch import materialize

# Maps catalog column names to CSV header names.
CSV_HEADERS = {
    "image_id": "imageId",
    "article_type_id": "articleTypeId",
    "article_type_name": "articleTypeName",
    "category_id": "categoryId",
}
HeaderMapping = Mapping[str, str] | None


def parse_catalog(
    lines: DataFrame, extra_columns: HeaderMapping = None, strict: bool = False
) -> DataFrame:
    """Parse ``(split, line_id, line)`` into catalog rows, with ``row_id`` increasing in file order.

    Spark's CSV reader applies one header to all files in a scan and does not preserve row order,
    so each split's header is joined to its data lines instead. Blank lines are skipped. Empty or
    missing fields and invalid numbers become null. ``extra_columns`` maps additional string
    columns to their CSV headers; with ``strict``, parsing fails if any file lacks one of them.
    """
    column_mapping = CSV_HEADERS | dict(extra_columns or {})
    header_names = F.transform(split_csv_fields(F.col("header.line")), unquote)
    header_positions = materialize(
        lines.groupBy("split")
        .agg(F.min(F.struct("line_id", "line")).alias("header"))
        .select(
            "split",
            F.col("header.line_id").alias("header_id"),
            *[
                F.array_position(header_names, header).alias(name)
                for name, header in column_mapping.items()
            ],
        )
    )
    for name in extra_columns if strict and extra_columns else ():
        splits_missing_column = header_positions.filter(
            F.coalesce(name, F.lit(0)) == 0
        ).select("split")
        raise_if_any_rows(
            splits_missing_column, f"no column has the heading {column_mapping[name]!r}"
        )
    parsed_df = (
        lines.filter(~is_blank(F.col("line")))
        .join(header_positions, "split")
        .filter(F.col("line_id") > F.col("header_id"))
        .withColumn("fields", split_csv_fields(F.col("line")))
        .withColumns(
            {
                name: F.get("fields", (F.col(name) - 1).cast("int"))
                for name in column_mapping
            }
        )
        .withColumns({name: unquote(F.col(name)) for name in column_mapping})
    )
    return parsed_df.select(
        F.col("line_id").alias("row_id"),
        "split",
        _parse_integer_column("image_id", "bigint"),
        _parse_integer_column("article_type_id", "int"),
        "article_type_name",
        _parse_integer_column("category_id", "int"),
        *(name for name in column_mapping if name not in CSV_HEADERS),
    )


def _parse_integer_column(name: str, data_type: str) -> Column:
    return parse_integer(F.col(name), data_type).alias(name)


def read_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    extra_columns: HeaderMapping = None,
    strict: bool = False,
) -> DataFrame:
    """Read one CSV file per named split into a single catalog."""
    split_dfs = [
        read_lines(spark, path).withColumn("split", F.lit(split))
        for split, path in paths.items()
    ]
    # Materialize so that header and record parsing see the same nondeterministic line IDs.
    return parse_catalog(
        materialize(reduce(DataFrame.unionByName, split_dfs)), extra_columns, strict
    )


def read_catalog(
    spark: SparkSession,
    path: str,
    extra_columns: HeaderMapping = None,
    strict: bool = False,
) -> DataFrame:
    """Read a single CSV file as a split named after the file."""
    return read_splits(
        spark,
        {path.rpartition("/")[2].removesuffix(".csv"): path},
        extra_columns,
        strict,
    )


def _read_packed_lines(
    spark: SparkSession, path: str, file_names: Sequence[str]
) -> DataFrame:
    lines = read_table_at(spark, path, "catalog_lines")
    if file_names:
        lines = lines.filter(F.col("file_name").isin(*file_names))
    return lines.withColumn("split", F.regexp_replace("file_name", r"\.csv\z", ""))


def open_catalog(
    spark: SparkSession, path: str, splits: Sequence[str] = ()
) -> DataFrame:
    """Read all or selected splits from a folder of ``<split>.csv`` or a Parquet table of lines."""
    if not is_packed(path):
        return read_splits(
            spark, {split: f"{path}/{split}.csv" for split in splits or SPLITS}
        )
    return parse_catalog(
        _read_packed_lines(spark, path, [f"{split}.csv" for split in splits])
    )


def open_records(
    spark: SparkSession,
    path: str,
    extra_columns: HeaderMapping = None,
    strict: bool = False,
) -> DataFrame:
    """Read one CSV file, either standalone or from a packed table (``lines.parquet/train.csv``)."""
    folder, _, file_name = path.rpartition("/")
    if not is_packed(folder):
        return read_catalog(spark, path, extra_columns, strict)
    return parse_catalog(
        _read_packed_lines(spark, folder, [file_name]), extra_columns, strict
    )
