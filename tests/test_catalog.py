import hashlib

import pytest

from playlens.errors import BadInputError
from playlens.jobs import catalog as jobs
from playlens.operators import catalog, labels
from playlens.plans.catalog import CATALOG_FILES_LOAD_SQL, LABEL_DICTIONARY_SQL
from playlens.sources.catalog_files import read_catalog
from playlens.sources.tables import SCHEMAS
from tests.awkward_tables import CATALOG_FILES
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def records(spark):
    rows = [
        (30, "train", 13, 1, "Boots", 1),
        (10, "train", 12, 0, "Tops", 0),
        (20, "train", 11, 0, "Shirts", 0),
        (5, "new_test", 14, 39, "Scarves", 2),
        (6, "new_test", 15, 1, None, 2),
    ]
    return spark.createDataFrame(rows, SCHEMAS["catalog_rows"])


@pytest.fixture
def catalog_folder(tmp_path):
    (tmp_path / "catalog").mkdir()
    for name, lines in CATALOG_FILES.items():
        (tmp_path / "catalog" / name).write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path / "catalog")


def test_read_catalog_preserves_field_values(spark, catalog_folder):
    train_df = catalog.with_row_idx(read_catalog(spark, f"{catalog_folder}/train.csv"))
    assert [tuple(row)[2:-1] for row in train_df.orderBy("row_idx").collect()] == [
        (1, 0, 'Tops, "lined"', 0),
        (2, 0, "Shirts", 0),
        (3, 1, None, 1),
        (4, 1, "Boots", None),
        (None, 2, "NA", None),
        (5, 3, " Cafe\u0301 ", 7),
        (None, None, None, None),
        (None, None, None, None),
        (1, 0, "Shirts", 0),
    ]


def test_csv_directory_matches_packed_lines_table(
    spark, catalog_folder, awkward_dir, tmp_path
):
    written_df = jobs.write_catalog(spark, catalog_folder, str(tmp_path / "out"))
    assert_matches_sql(written_df, awkward_dir, CATALOG_FILES_LOAD_SQL)
    assert (tmp_path / "out" / "split=train").is_dir()
    dictionary_df = jobs.read_label_dictionary(spark, catalog_folder)
    assert_matches_sql(dictionary_df, awkward_dir, LABEL_DICTIONARY_SQL)


def test_row_idx_preserves_file_order_across_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    path = tmp_path / "train.csv"
    path.write_text("imageId\n" + "".join(f"{i}\n" for i in range(2000, 0, -1)))
    indexed_df = catalog.with_row_idx(read_catalog(spark, str(path)))
    assert collect_sorted_rows(indexed_df.select("row_idx", "image_id")) == list(
        enumerate(range(2000, 0, -1))
    )


def test_lookup_repeats_row_for_duplicate_index(spark, records):
    positions_df = spark.createDataFrame(
        [("train", i) for i in (2, 2, 0)], ["split", "row_idx"]
    )
    matched_df = catalog.lookup_rows(
        catalog.with_row_idx(records), positions_df, strict=True
    )
    assert collect_sorted_rows(matched_df.select("image_id")) == [(12,), (13,), (13,)]


@pytest.mark.parametrize(
    "position", [("train", 3), ("train", -1), ("train", None), ("Train", 0)]
)
def test_strict_lookup_raises_on_missing_position(spark, records, position):
    positions_df = spark.createDataFrame([position], "split string, row_idx bigint")
    with pytest.raises(BadInputError):
        catalog.lookup_rows(catalog.with_row_idx(records), positions_df, strict=True)


def test_sampling_uses_hash_of_seed_and_draw_index(records):
    sampled_df = catalog.sample_rows(catalog.with_row_idx(records), n=20, seed=5)
    hashes = [
        int(hashlib.md5(f"5:{draw}".encode()).hexdigest()[:8], 16) for draw in range(20)
    ]
    assert collect_sorted_rows(sampled_df.select("split", "draw", "row_idx")) == [
        (split, draw, hash_value % size)
        for split, size in (("new_test", 2), ("train", 3))
        for draw, hash_value in enumerate(hashes)
    ]


def test_select_target_raises_on_unknown_column(records):
    with pytest.raises(ValueError, match="colour"):
        catalog.select_target(records, "colour")


def test_label_dictionary_uses_first_name_per_class(records):
    dictionary_df = labels.build_label_dictionary(
        records, {"train": [0, 1], "new_test": [39]}, strict=True
    )
    assert collect_sorted_rows(dictionary_df) == [
        (0, "Tops", True),
        (1, "Boots", True),
        (39, "Scarves", True),
    ]


def test_strict_label_dictionary_raises_on_missing_class(records):
    with pytest.raises(BadInputError, match="39"):
        labels.build_label_dictionary(records, {"train": [0, 39]}, strict=True)


def test_label_merge_is_idempotent(spark, records, tmp_path):
    names_df = labels.get_label_names(records)
    base_df = catalog.filter_splits(names_df, "train")
    updates_df = catalog.filter_splits(names_df, "new_test")
    table = labels.LabelTable(spark, str(tmp_path))
    table.create(base_df)
    for _ in range(2):
        table.merge(updates_df)
        assert collect_sorted_rows(table.read()) == [
            (0, "Tops", 10, "kept"),
            (1, None, 6, "replaced"),
            (39, "Scarves", 5, "inserted"),
        ]
    in_memory_df = labels.merge_label_names(base_df, updates_df).drop("split")
    assert_same_rows(in_memory_df, table.read().drop("action"))
