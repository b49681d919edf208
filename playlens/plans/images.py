"""Image queries over the raw ``image_files`` and the decoded ``image_bitmaps`` table."""

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.transforms import centre_square, resize, to_tensor
from playlens.jobs import catalog as jobs
from playlens.operators import catalog_audit, image_search, images
from playlens.operators.catalog import select_target
from playlens.sources.tables import read_table, table_path
from playlens.storage.scratch import scratch_path

_MEAN_COLUMNS = tuple(f"mean_{colour}" for colour in images.COLOURS)

_IS_VALID_BITMAP_SQL = """
coalesce(height > 0 AND width > 0 AND channels IN (1, 3, 4)
         AND octet_length(pixels) = height::HUGEINT * width * channels, false)
"""
# Convert each valid bitmap to RGB, as both a hex string and a list of byte values.
RGB_IMAGES_SQL = rf"""
rgb_forms AS (
    SELECT image_id, height, width,
           CASE channels WHEN 1 THEN regexp_replace(hex(pixels), '(..)', '\1\1\1', 'g')
                         WHEN 3 THEN regexp_replace(hex(pixels), '(..)(..)(..)', '\3\2\1', 'g')
                         ELSE regexp_replace(hex(pixels), '(..)(..)(..)..', '\3\2\1', 'g')
           END AS digits,
           [('0x' || pair)::INT FOR pair IN regexp_extract_all(digits, '..')] AS bytes
    FROM image_bitmaps WHERE {_IS_VALID_BITMAP_SQL})
"""


def read_catalog_and_bitmaps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``catalog_rows`` and ``image_bitmaps`` tables."""
    return read_table(spark, data_dir, "catalog_rows"), read_table(
        spark, data_dir, "image_bitmaps"
    )


def _get_raw_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "catalog_lines"), table_path(data_dir, "image_files")


def image_datasets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nine datasets of labelled RGB images and return the samples without pixel data."""
    samples = jobs.write_datasets(
        spark, *_get_raw_paths(data_dir), scratch_path(spark, "datasets")
    )
    return samples.select(
        "dataset",
        "row_idx",
        "image_id",
        "target",
        "status",
        "height",
        "width",
        *_MEAN_COLUMNS,
    )


def custom_dataset_load(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "train.csv",
    target: str = "blurb",
) -> DataFrame:
    """Write one catalog file as a dataset labelled by ``target``; return it without pixel data."""
    catalog_dir, image_dir = _get_raw_paths(data_dir)
    output_path = scratch_path(spark, "dataset")
    samples = jobs.write_dataset(
        spark, f"{catalog_dir}/{file_name}", image_dir, output_path, target
    )
    return samples.select(
        "row_idx", "image_id", "target", "status", "height", "width", *_MEAN_COLUMNS
    )


def image_folder_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store each ``.jpg`` file as RGB, returning its dimensions and channel means."""
    output_path = scratch_path(spark, "rgb-images")
    decoded = jobs.write_images(spark, table_path(data_dir, "image_files"), output_path)
    return decoded.select(
        "file_name", "decoded", "height", "width", "stored_channels", *_MEAN_COLUMNS
    )


def train_sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three training records with replacement, including captions and image dimensions."""
    return jobs.preview_samples(spark, *_get_raw_paths(data_dir)).drop("rgb")


def catalog_image_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, corrupt or unreferenced images before they cause a load to fail."""
    return catalog_audit.audit_images(*read_catalog_and_bitmaps(spark, data_dir))


CATALOG_IMAGE_AUDIT_SQL = f"""
SELECT image_id,
       CASE WHEN whole IS NULL THEN 'missing' WHEN NOT whole THEN 'broken' ELSE 'unlisted' END
           AS problem,
       count(row_id) AS row_count, count(DISTINCT split) AS split_count
FROM catalog_rows
FULL JOIN (SELECT image_id, {_IS_VALID_BITMAP_SQL} AS whole FROM image_bitmaps) USING (image_id)
WHERE whole IS NOT TRUE OR row_id IS NULL GROUP BY 1, 2
"""


def bitmaps_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid bitmap to three-channel RGB, regardless of its channel layout."""
    return images.images_to_rgb(read_table(spark, data_dir, "image_bitmaps"))


BITMAPS_TO_RGB_SQL = f"""
WITH {RGB_IMAGES_SQL}
SELECT image_id, height, width, unhex(digits) AS rgb FROM rgb_forms
"""


def samples_transform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Crop each record's image to a square, resize it to 8x8 and convert it to a scaled tensor."""
    catalog, bitmaps = read_catalog_and_bitmaps(spark, data_dir)
    transforms = [centre_square, resize(8, 8), to_tensor]
    on_missing = "error" if strict else "drop"
    samples = images.make_samples(
        select_target(catalog), bitmaps, transforms, on_missing
    )
    return samples.select("row_id", "split", "target", "tensor")


SAMPLES_TRANSFORM_SQL = f"""
WITH {RGB_IMAGES_SQL}
SELECT row_id, split, article_type_id AS target,
       [(bytes[(((height - side) // 2 + (2 * (i // 8 % 8) + 1) * side // 16) * width
                + (width - side) // 2 + (2 * (i % 8) + 1) * side // 16) * 3 + i // 64 + 1]
         / 255)::FLOAT FOR i IN range(192)] AS tensor
FROM catalog_rows JOIN (SELECT *, least(height, width) AS side FROM rgb_forms) USING (image_id)
"""


def catalog_image_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest support images for each merged test image by pixel distance."""
    return image_search.find_similar_images(*read_catalog_and_bitmaps(spark, data_dir))


CATALOG_IMAGE_SEARCH_SQL = f"""
WITH {RGB_IMAGES_SQL},
thumbnails AS (
    SELECT image_id, split,
           [bytes[((2 * (i // 18) + 1) * height // 16 * width
                   + (2 * (i // 3 % 6) + 1) * width // 12) * 3 + i % 3 + 1]::DOUBLE
            FOR i IN range(144)] AS vector
    FROM rgb_forms JOIN (SELECT DISTINCT image_id, split FROM catalog_rows) USING (image_id)),
pairs AS (
    SELECT q.image_id, c.image_id AS match_image_id,
           round(list_distance(q.vector, c.vector) ** 2)::BIGINT AS distance
    FROM thumbnails AS q JOIN thumbnails AS c
        ON q.split = 'merged_test' AND c.split = 'merged_support')
SELECT image_id,
       (row_number() OVER (PARTITION BY image_id ORDER BY distance, match_image_id))::INT AS place,
       match_image_id, distance
FROM pairs QUALIFY place <= 5
"""


def catalog_image_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each merged test image's five nearest support images from a subset of pairs."""
    return image_search.find_similar_images(
        *read_catalog_and_bitmaps(spark, data_dir), exact=False
    )


def image_search_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute image search precision for article type and category at each result rank."""
    catalog, bitmaps = read_catalog_and_bitmaps(spark, data_dir)
    return image_search.compute_match_precision(
        image_search.find_similar_images(catalog, bitmaps), catalog
    )


IMAGE_SEARCH_PRECISION_SQL = f"""
WITH firsts AS (
    FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY split, image_id ORDER BY row_id) = 1)
SELECT place, count(*) AS match_count,
       avg((q.article_type_id = c.article_type_id)::INT) AS type_precision,
       avg((q.category_id = c.category_id)::INT) AS category_precision
FROM ({CATALOG_IMAGE_SEARCH_SQL}) AS matches
JOIN firsts AS q ON q.split = 'merged_test' AND q.image_id = matches.image_id
JOIN firsts AS c ON c.split = 'merged_support' AND c.image_id = match_image_id
GROUP BY place
"""
