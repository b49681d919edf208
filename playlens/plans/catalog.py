"""Catalog queries over the raw ``catalog_lines`` files and the ``catalog_rows`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.jobs import catalog as jobs
from playlens.operators import catalog, catalog_audit, labels
from playlens.sources.tables import read_table, table_path
from playlens.storage.scratch import scratch_path

_FIELDS = ("image_id", "article_type_id", "article_type_name", "category_id")

_NUMBERED_SQL = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS row_idx
    FROM catalog_rows)
"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_rows")


def catalog_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog CSV files into one typed table with each record's split and row index."""
    output_path = scratch_path(spark, "catalog")
    return jobs.write_catalog(spark, table_path(data_dir, "catalog_lines"), output_path)


CATALOG_FILES_LOAD_SQL = r"""
WITH cut AS (
    SELECT *,
           [nullif(if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM catalog_lines),
records AS (
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file - 2 AS row_idx,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL) FOR f IN fields] AS digits
    FROM cut WHERE is_header OR NOT regexp_full_match(line, '[\x00-\x20]*')
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id))
SELECT regexp_replace(file_name, '\.csv$', '') AS split, row_idx,
       TRY_CAST(digits[list_position(header, 'imageId')] AS BIGINT) AS image_id,
       TRY_CAST(digits[list_position(header, 'articleTypeId')] AS INT) AS article_type_id,
       fields[list_position(header, 'articleTypeName')] AS article_type_name,
       TRY_CAST(digits[list_position(header, 'categoryId')] AS INT) AS category_id
FROM records WHERE row_idx >= 0
"""


def label_dictionary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Map class IDs to names, using ``train`` for main classes and ``new_test`` for new ones."""
    return jobs.read_label_dictionary(
        spark, table_path(data_dir, "catalog_lines"), strict
    )


LABEL_DICTIONARY_SQL = f"""
SELECT label_id::INT AS label_id, first(article_type_name ORDER BY row_idx) AS label_name,
       count(row_idx) > 0 AS found
FROM range(69) AS classes(label_id)
LEFT JOIN ({CATALOG_FILES_LOAD_SQL})
    ON article_type_id = label_id AND split = if(label_id < 39, 'train', 'new_test')
GROUP BY 1
"""


def catalog_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct images, classes and categories in each split."""
    return catalog.compute_split_sizes(_rows(spark, data_dir))


CATALOG_SPLIT_SIZES_SQL = """
SELECT split, count(*) AS row_count, count(DISTINCT image_id) AS image_count,
       count(DISTINCT article_type_id) AS class_count, count(DISTINCT category_id) AS category_count
FROM catalog_rows GROUP BY split
"""


def catalog_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each split in file order."""
    return catalog.catalog_head(_rows(spark, data_dir)).select(
        "split", "row_idx", *_FIELDS
    )


CATALOG_HEAD_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT split, row_idx, image_id, article_type_id, article_type_name, category_id
FROM numbered WHERE row_idx < 5
"""


def catalog_take_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up the record, if any, for each split and row index in ``position_requests``."""
    records = catalog.select_target(_rows(spark, data_dir))
    indexed = catalog.with_row_idx(
        records.select("row_id", "split", "image_id", "target")
    )
    result = catalog.lookup_rows(
        indexed, read_table(spark, data_dir, "position_requests"), strict
    )
    return result.select(
        "request_id", "split", "row_idx", "found", "row_id", "image_id", "target"
    )


CATALOG_TAKE_ROWS_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT request_id, split, row_idx, row_id IS NOT NULL AS found, row_id, image_id,
       article_type_id AS target
FROM position_requests LEFT JOIN numbered USING (split, row_idx)
"""


def catalog_category_targets(
    spark: SparkSession, data_dir: str, target: str = "category_id"
) -> DataFrame:
    """Return the main test and support splits labelled by category instead of article type."""
    records = catalog.filter_splits(_rows(spark, data_dir), *catalog.CATEGORY_SPLITS)
    relabelled = catalog.select_target(records, target)
    indexed = catalog.with_row_idx(
        relabelled.select("row_id", "split", "image_id", "target")
    )
    return indexed.select("row_id", "split", "row_idx", "image_id", "target")


CATALOG_CATEGORY_TARGETS_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT row_id, split, row_idx, image_id, category_id AS target
FROM numbered WHERE split IN ('main_test', 'main_support')
"""


def catalog_first_ten_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training and main test splits to classes 0 to 9 and reindex the rows."""
    records = catalog.filter_splits(_rows(spark, data_dir), "train", "main_test")
    filtered = catalog.filter_classes(records, range(10)).drop(
        "article_type_name", "category_id"
    )
    indexed = catalog.with_row_idx(filtered)
    return indexed.select("row_id", "split", "row_idx", "image_id", "article_type_id")


CATALOG_FIRST_TEN_CLASSES_SQL = """
SELECT row_id, split, row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS row_idx,
       image_id, article_type_id
FROM catalog_rows WHERE split IN ('train', 'main_test') AND article_type_id BETWEEN 0 AND 9
"""


def catalog_merge_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged test and support splits by appending each new split to its main split."""
    merged = catalog.merge_splits(_rows(spark, data_dir))
    return merged.select(
        "split", "row_idx", F.col("row_id").alias("source_row_id"), *_FIELDS
    )


CATALOG_MERGE_SPLITS_SQL = """
SELECT merged AS split,
       row_number() OVER (PARTITION BY merged ORDER BY is_new, row_id) - 1 AS row_idx,
       row_id AS source_row_id, image_id, article_type_id, article_type_name, category_id
FROM (SELECT *, 'merged_' || split_part(split, '_', 2) AS merged, split LIKE 'new%' AS is_new
      FROM catalog_rows WHERE split IN ('main_test', 'new_test', 'main_support', 'new_support'))
"""


def catalog_paths_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image path and display caption for each record."""
    records = catalog.with_captions(catalog.select_target(_rows(spark, data_dir)))
    return catalog.with_image_paths(records, "images").select(
        "row_id", "split", "path", "caption"
    )


CATALOG_PATHS_CAPTIONS_SQL = """
SELECT row_id, split, 'images/' || image_id || '.jpg' AS path,
       article_type_name || ' (' || article_type_id || ')' AS caption
FROM catalog_rows
"""


def label_dictionary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a label table from ``train``, upsert the ``new_test`` labels and return the result."""
    label_names = labels.get_label_names(_rows(spark, data_dir))
    table = labels.LabelTable(spark, scratch_path(spark, "labels"))
    table.create(catalog.filter_splits(label_names, "train"))
    table.merge(catalog.filter_splits(label_names, "new_test"))
    return table.read()


LABEL_DICTIONARY_UPSERT_SQL = """
SELECT article_type_id AS label_id,
       first(article_type_name ORDER BY split = 'train', row_id) AS label_name,
       first(row_id ORDER BY split = 'train', row_id) AS source_row_id,
       CASE WHEN bool_and(split = 'train') THEN 'kept'
            WHEN bool_or(split = 'train') THEN 'replaced' ELSE 'inserted' END AS action
FROM catalog_rows WHERE split IN ('train', 'new_test') AND article_type_id IS NOT NULL GROUP BY 1
"""


def catalog_merged_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each stored merged split and the union of its main and new splits."""
    return catalog_audit.find_merge_mismatches(_rows(spark, data_dir))


CATALOG_MERGED_CHECK_SQL = """
SELECT 'merged_' || split_part(c.split, '_', 2) AS split, image_id, article_type_id, category_id,
       count(*) FILTER (c.split NOT LIKE 'merged%') AS expected_count,
       count(*) FILTER (c.split LIKE 'merged%') AS merged_count
FROM catalog_rows AS c WHERE regexp_full_match(c.split, '(main|new|merged)_(test|support)')
GROUP BY 1, 2, 3, 4 HAVING expected_count <> merged_count
"""


def class_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes with conflicting names in a split, where the first row's name may be wrong."""
    return catalog_audit.find_name_conflicts(_rows(spark, data_dir))


CLASS_NAME_CONFLICTS_SQL = """
SELECT split, article_type_id, article_type_name, count(*) AS row_count,
       min(row_id) AS first_row_id, min(row_id) = min(min(row_id)) OVER in_class AS is_first
FROM catalog_rows WHERE article_type_id IS NOT NULL GROUP BY 1, 2, 3
WINDOW in_class AS (PARTITION BY split, article_type_id) QUALIFY count(*) OVER in_class > 1
"""


def class_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by class and split to find classes missing training, support or test data."""
    return catalog_audit.count_by_class_and_split(_rows(spark, data_dir))


CLASS_SPLIT_COUNTS_SQL = f"""
SELECT article_type_id,
       {", ".join(f"count(*) FILTER (split = '{name}') AS {name}_rows" for name in catalog.SPLITS)}
FROM (SELECT article_type_id, split FROM catalog_rows
      UNION ALL SELECT range::INT, NULL FROM range(69))
GROUP BY article_type_id
"""
