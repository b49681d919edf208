"""Jobs over a folder of catalog CSV files and a folder of images, or Parquet tables of either."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.parsing import parse_integer
from playlens.functions.pixels import BITMAP_COLUMNS
from playlens.functions.transforms import Transform
from playlens.operators import catalog, images, labels
from playlens.operators.ordering import with_row_number
from playlens.session import use_default_settings
from playlens.sources.catalog_files import open_catalog, open_records
from playlens.sources.image_folder import open_images
from playlens.sources.tables import table_path
from playlens.storage.scratch import materialize, release, write_table

# Image rows are too large to read in batches of thousands.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def write_catalog(spark: SparkSession, catalog_path: str, output: str) -> DataFrame:
    """Write all splits as typed records with row indices to a new table partitioned by ``split``."""
    records = open_catalog(spark, catalog_path)
    data_columns = records.drop("split", "row_id").columns
    indexed = catalog.with_row_idx(records).select("split", "row_idx", *data_columns)
    return write_table(indexed, output, "split")


def write_images(spark: SparkSession, image_path: str, output: str) -> DataFrame:
    """Write each ``.jpg`` as ``rgb`` bytes with channel means; ``decoded`` is false on failure."""
    bitmaps = open_images(spark, image_path).withColumns(
        {"decoded": F.col("pixels").isNotNull(), "stored_channels": F.col("channels")}
    )
    return write_table(
        images.transform_images_with_stats(bitmaps).drop("shape", "tensor"), output
    )


def write_datasets(
    spark: SparkSession,
    catalog_path: str,
    image_path: str,
    output: str,
    transforms: Sequence[Transform] = (),
    strict: bool = False,
) -> DataFrame:
    """Write each dataset's (image, target) samples to a new table partitioned by ``dataset``.

    Records with missing or corrupt images are kept and flagged in ``status``; in ``strict`` mode
    they fail the job before any output is written. Only referenced images are decoded, once each.
    """
    records = catalog.expand_to_datasets(
        catalog.with_row_idx(open_catalog(spark, catalog_path))
    ).select("dataset", "row_idx", "image_id", "target")
    return _write_samples(records, image_path, transforms, strict, output, "dataset")


def write_dataset(
    spark: SparkSession,
    csv_path: str,
    image_path: str,
    output: str,
    target_column: str,
    transforms: Sequence[Transform] = (),
    strict: bool = False,
) -> DataFrame:
    """Write one CSV file's samples to a new table, with ``target_column`` as the string target.

    If the column is missing, every target is null, or the job fails in ``strict`` mode. Images are
    handled as in ``write_datasets``.
    """
    records = open_records(spark, csv_path, {"target": target_column}, strict)
    indexed = catalog.with_row_idx(
        records.select("split", "row_id", "image_id", "target")
    )
    records = indexed.select("row_idx", "image_id", "target")
    return _write_samples(records, image_path, transforms, strict, output)


def _write_samples(
    records: DataFrame,
    image_path: str,
    transforms: Sequence[Transform],
    strict: bool,
    output: str,
    *partition_by: str,
) -> DataFrame:
    spark = records.sparkSession
    on_missing = "error" if strict else "keep"
    records = records.withColumn("file_name", catalog.image_file_name())
    bitmaps = images.with_status(open_images(spark, image_path, wanted=records))
    images_df = images.transform_images_with_stats(bitmaps, transforms)
    with use_default_settings(spark, _SMALL_BATCH_CONF):
        if strict:
            images_df = materialize(images_df)
        samples = images.join_images(records, images_df, "file_name", on_missing)
        output_df = write_table(samples.drop("file_name"), output, *partition_by)
    release(images_df)
    return output_df


def write_stored_tables(
    spark: SparkSession, catalog_path: str, image_path: str, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``catalog_rows`` and ``image_bitmaps`` to ``data_dir`` for downstream queries.

    Only files named ``<image_id>.jpg`` become bitmaps. Undecodable images get dimensions of -1.
    """
    records = open_catalog(spark, catalog_path).withColumnRenamed("row_id", "line_id")
    data_columns = records.drop("line_id").columns
    indexed = with_row_number(records, "row_id", ["split", "line_id"]).select(
        "row_id", *data_columns
    )
    catalog_rows = write_table(indexed, table_path(data_dir, "catalog_rows"))
    bitmaps = (
        open_images(spark, image_path)
        .withColumn(
            "image_id", parse_integer(F.substring_index("file_name", ".", 1), "bigint")
        )
        .filter(F.col("file_name") == catalog.image_file_name())
        .select("image_id", *BITMAP_COLUMNS)
        .fillna(-1)
    )
    return catalog_rows, write_table(bitmaps, table_path(data_dir, "image_bitmaps"))


def read_label_dictionary(
    spark: SparkSession, catalog_path: str, strict: bool = False
) -> DataFrame:
    """Read the mapping from class id to class name from the two files that define it."""
    records = open_catalog(spark, catalog_path, list(labels.LABEL_SOURCES))
    return labels.build_label_dictionary(records, strict=strict)


def preview_samples(
    spark: SparkSession,
    catalog_path: str,
    image_path: str,
    split: str = "train",
    n: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Sample ``n`` records from a split with captions and RGB images, decoding only those."""
    records = catalog.with_row_idx(open_catalog(spark, catalog_path, [split]))
    samples = catalog.with_captions(
        catalog.select_target(catalog.sample_rows(records, n, seed))
    )
    samples = materialize(catalog.with_image_paths(samples, image_path))
    images_df = images.transform_images(
        images.with_status(open_images(spark, image_path, samples))
    )
    return images.join_images(samples, images_df, "file_name", "keep").select(
        "draw", "row_idx", "image_id", "target", "caption", "height", "width", "rgb"
    )
