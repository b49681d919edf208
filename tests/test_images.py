import hashlib

import numpy as np
import pytest

from playlens.errors import BadInputError
from playlens.functions.transforms import resize, to_tensor
from playlens.jobs import catalog as jobs
from playlens.operators import images
from playlens.plans import images as plans
from playlens.plans.catalog import CATALOG_FILES_LOAD_SQL
from playlens.sources.image_folder import decode_files, open_images, read_images
from playlens.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import CORRUPT_FILES, IMAGES, TABLES
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.pictures import encode_image, make_image, png


def to_rgb(image):
    return np.repeat(image, 3, axis=2) if image.shape[2] == 1 else image[:, :, :3]


def compute_image_stats(image):
    return *image.shape[:2], *to_rgb(image).mean(axis=(0, 1))


@pytest.fixture
def image_folder(tmp_path):
    (tmp_path / "images" / "thumbnails").mkdir(parents=True)
    (tmp_path / "images" / "thumbnails" / "1.jpg").write_bytes(png(make_image(9)))
    for name, content in TABLES["image_files"]:
        (tmp_path / "images" / name).write_bytes(content)
    return str(tmp_path / "images")


def test_decoding_preserves_pixel_values(spark, image_folder, tmp_path):
    decoded_df = jobs.write_images(spark, image_folder, str(tmp_path / "out"))
    expected = {name: (False, None, None) for name in CORRUPT_FILES} | {
        name: (True, image.shape[2], to_rgb(image).tobytes())
        for name, image in (IMAGES | {"1 (copy)+%20é.jpg": IMAGES["1.jpg"]}).items()
    }
    actual = collect_sorted_rows(
        decoded_df.select("file_name", "decoded", "stored_channels", "rgb")
    )
    assert actual == sorted((name, *values) for name, values in expected.items())


def test_packed_table_and_folder_decode_identically(
    spark, image_folder, awkward_dir, tmp_path
):
    packed_df = plans.image_folder_decode(spark, awkward_dir)
    folder_df = jobs.write_images(spark, image_folder, str(tmp_path / "out"))
    assert_same_rows(packed_df, folder_df.select(*packed_df.columns))


@pytest.mark.parametrize(
    ("names", "found"), [(["1.jpg", "4.jpg", "99.jpg"], 2), ([], 0)]
)
def test_decodes_only_requested_files(spark, image_folder, awkward_dir, names, found):
    rows = [(name,) for name in [*names, *names, None, "thumbnails/1.jpg"]]
    requested_df = spark.createDataFrame(rows, "file_name string")
    for path in (image_folder, table_path(awkward_dir, "image_files")):
        assert open_images(spark, path, requested_df).count() == found


def test_decodes_jpeg_within_tolerance_and_detects_invalid_files(spark):
    gradient = np.linspace(0, 1, 64)[:, None, None] * np.ones((64, 48, 1))
    colour = (gradient * [250, 120, 30]).astype(np.uint8)
    grey = (gradient * 200).astype(np.uint8)
    noisy_jpeg = encode_image(spark, make_image(0, 64, 48), "jpeg")
    # The last three files are intentionally corrupt or in an unsupported format.
    files = {
        "colour.jpg": encode_image(spark, colour, "jpeg"),
        "grey.jpg": encode_image(spark, grey, "jpeg"),
        "half.jpg": noisy_jpeg[: len(noisy_jpeg) // 2],
        "hollow.jpg": noisy_jpeg[:20] + b"\xff\xd9",
        "bitmap.jpg": encode_image(spark, colour, "bmp"),
    }
    files_df = spark.createDataFrame(list(files.items()), SCHEMAS["image_files"])
    columns = ("file_name", "height", "width", "mean_red", "mean_green", "mean_blue")
    actual = collect_sorted_rows(
        images.transform_images_with_stats(decode_files(files_df)).select(*columns)
    )
    assert {name: values for name, *values in actual} == {
        "colour.jpg": pytest.approx(compute_image_stats(colour), abs=2),
        "grey.jpg": pytest.approx(compute_image_stats(grey), abs=2),
        "half.jpg": [None] * 5,
        "hollow.jpg": [None] * 5,
        "bitmap.jpg": [None] * 5,
    }


def test_packed_file_names_are_never_used_as_paths(spark):
    names = [
        "../../escape.jpg",
        "_hidden.jpg",
        ".jpg",
        "a:b*[c].jpg",
        "long" * 100 + ".jpg",
    ]
    files_df = spark.createDataFrame(
        [(n, png(make_image(1))) for n in names], SCHEMAS["image_files"]
    )
    assert collect_sorted_rows(
        decode_files(files_df).select("file_name", "height")
    ) == [(name, 3) for name in sorted(names)]


def embed_exif_thumbnail(jpeg, thumbnail):
    exif = b"Exif\0\0" + thumbnail
    return jpeg[:2] + b"\xff\xe1" + (len(exif) + 2).to_bytes(2, "big") + exif + jpeg[2:]


@pytest.mark.parametrize("packed", [False, True])
def test_file_decodes_iff_pixel_data_is_complete(spark, tmp_path, packed):
    jpeg = encode_image(spark, make_image(0, 64, 48), "jpeg")
    png_bytes = png(make_image(0, 64, 48))
    exif_jpeg = embed_exif_thumbnail(jpeg, encode_image(spark, make_image(1), "jpeg"))
    complete_files = {
        "_2.jpg": jpeg,
        ".3.jpg": jpeg,
        "no-end.jpg": jpeg[:-2],
        "framed.jpg": exif_jpeg,
        "framed-no-end.jpg": exif_jpeg[:-2],
        "trailing.jpg": jpeg + b"more",
    }
    # These files are intentionally truncated.
    truncated_files = {
        "framed-half.jpg": exif_jpeg[:-1000],
        "nearly.jpg": jpeg[:-6],
        "png.jpg": png_bytes[:-40],
    }
    files = complete_files | truncated_files | {"no-end-png.jpg": png_bytes[:-12]}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    files_df = spark.createDataFrame(list(files.items()), SCHEMAS["image_files"])
    bitmaps_df = decode_files(files_df) if packed else read_images(spark, str(tmp_path))
    actual = dict(collect_sorted_rows(bitmaps_df.select("file_name", "pixels")))
    assert len(actual["_2.jpg"]) == 64 * 48 * 3
    assert actual.pop("no-end-png.jpg") == make_image(0, 64, 48)[:, :, ::-1].tobytes()
    assert actual == dict.fromkeys(complete_files, actual["_2.jpg"]) | dict.fromkeys(
        truncated_files
    )


def test_missing_image_folder_raises(spark, tmp_path):
    with pytest.raises(BadInputError, match="no such image folder"):
        read_images(spark, str(tmp_path / "absent"))


@pytest.fixture
def csv_file(tmp_path):
    lines = ["note,imageId", '"a, ""b""",1', " ", "NA,4", ",+1", " x ,abc", "é,99"]
    (tmp_path / "own.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path / "own.csv")


def test_any_column_can_be_the_target(spark, csv_file, image_folder, tmp_path):
    samples_df = jobs.write_dataset(
        spark, csv_file, image_folder, str(tmp_path / "out"), "note"
    )
    assert collect_sorted_rows(
        samples_df.select("row_idx", "image_id", "target", "status", "rgb")
    ) == [
        (0, 1, 'a, "b"', "ok", IMAGES["1.jpg"].tobytes()),
        (1, 4, "NA", "corrupt", None),
        (2, 1, None, "ok", IMAGES["1.jpg"].tobytes()),
        (3, None, " x ", "missing", None),
        (4, 99, "é", "missing", None),
    ]


def test_unknown_target_column_yields_nulls_or_raises_in_strict_mode(
    spark, csv_file, image_folder, tmp_path
):
    paths = csv_file, image_folder, str(tmp_path / "out")
    for target_column, error_pattern in (
        ("Note", "heading 'Note'"),
        ("note", "no usable image"),
    ):
        with pytest.raises(BadInputError, match=error_pattern):
            jobs.write_dataset(spark, *paths, target_column, strict=True)
    assert (
        collect_sorted_rows(jobs.write_dataset(spark, *paths, "Note").select("target"))
        == [(None,)] * 5
    )


def test_custom_dataset_matches_standard_train_dataset(spark, any_dir):
    custom_df = plans.custom_dataset_load(spark, any_dir).drop("target")
    train_df = plans.image_datasets_load(spark, any_dir).where("dataset = 'train'")
    assert_same_rows(custom_df, train_df.select(custom_df.columns))


def test_datasets_join_each_record_to_its_image(spark, awkward_dir):
    expected = []
    for split, row_idx, image_id, article_type, _, category in collect_sorted_rows(
        run_sql(awkward_dir, CATALOG_FILES_LOAD_SQL)
    ):
        name = f"{image_id}.jpg"
        image_fields = ("corrupt" if name in CORRUPT_FILES else "missing", *[None] * 5)
        if name in IMAGES:
            image_fields = ("ok", *compute_image_stats(IMAGES[name]))
        expected.append((split, row_idx, image_id, article_type, *image_fields))
        if split in ("main_test", "main_support"):
            expected.append(
                (f"{split}_cat", row_idx, image_id, category, *image_fields)
            )
    assert collect_sorted_rows(plans.image_datasets_load(spark, awkward_dir)) == sorted(
        expected
    )


def test_sample_datasets_are_complete(spark, data_dir):
    samples_pdf = plans.image_datasets_load(spark, data_dir).toPandas()
    expected_counts = (
        run_sql(data_dir, CATALOG_FILES_LOAD_SQL)
        .to_pandas()
        .split.value_counts()
        .to_dict()
    )
    expected_counts |= {
        f"{split}_cat": expected_counts[split]
        for split in ("main_test", "main_support")
    }
    assert samples_pdf.dataset.value_counts().to_dict() == expected_counts
    assert (samples_pdf.status == "ok").mean() > 0.9
    assert (samples_pdf.mean_red.notna() == (samples_pdf.status == "ok")).all()


def test_write_datasets_applies_transforms(spark, awkward_dir, image_folder, tmp_path):
    lines_path = table_path(awkward_dir, "catalog_lines")
    output_dir = tmp_path / "out"
    jobs.write_datasets(spark, lines_path, image_folder, str(output_dir), [to_tensor])
    first_row = (
        spark.read.parquet(str(output_dir / "dataset=train"))
        .where("row_idx = 0")
        .first()
    )
    assert (first_row.target, first_row.shape) == (0, [3, 3, 4])
    assert first_row.tensor == pytest.approx(
        IMAGES["1.jpg"].transpose(2, 0, 1).ravel() / 255
    )


def test_strict_mode_raises_before_writing_datasets(
    spark, awkward_dir, image_folder, tmp_path
):
    lines_path = table_path(awkward_dir, "catalog_lines")
    output_dir = tmp_path / "out"
    with pytest.raises(BadInputError):
        jobs.write_datasets(
            spark, lines_path, image_folder, str(output_dir), strict=True
        )
    assert not output_dir.exists()


def test_preview_samples_three_training_records(spark, any_dir):
    train_rows = collect_sorted_rows(
        run_sql(any_dir, f"FROM ({CATALOG_FILES_LOAD_SQL}) WHERE split = 'train'")
    )
    sizes = {
        row[0]: row[2:4]
        for row in collect_sorted_rows(plans.image_folder_decode(spark, any_dir))
    }
    expected = []
    for sample_idx in range(3 if train_rows else 0):
        row_idx = int(
            hashlib.md5(f"42:{sample_idx}".encode()).hexdigest()[:8], 16
        ) % len(train_rows)
        _, _, image_id, target, name, _ = train_rows[row_idx]
        caption = None if None in (name, target) else f"{name} ({target})"
        size = sizes.get(f"{image_id}.jpg", (None, None))
        expected.append((sample_idx, row_idx, image_id, target, caption, *size))
    assert collect_sorted_rows(plans.train_sample_preview(spark, any_dir)) == expected


@pytest.fixture
def make_samples(spark):
    """Return a sample factory for a one-row catalog. Image 1 is valid, 2 corrupt and 3 missing."""
    bitmap_rows = [
        (1, 3, 4, 3, make_image(1)[:, :, ::-1].tobytes()),
        (2, 3, 4, 3, b"cut"),
    ]
    bitmaps_df = spark.createDataFrame(bitmap_rows, SCHEMAS["image_bitmaps"])

    def build_samples(image_id, *args, **kwargs):
        catalog_df = spark.createDataFrame([(image_id,)], "image_id bigint")
        return images.make_samples(catalog_df, bitmaps_df, *args, **kwargs)

    return build_samples


def test_rgb_image_is_unchanged_without_transforms(make_samples):
    sample = make_samples(1).first()
    assert (sample.shape, sample.rgb, sample.tensor) == (
        [3, 4, 3],
        make_image(1).tobytes(),
        None,
    )


def test_custom_transforms_run_in_order_and_can_mutate_in_place(make_samples):
    def zero_first_pixel(image):
        image[0, 0] = 0
        return image

    sample = make_samples(1, [zero_first_pixel, np.fliplr, resize(6, 8)]).first()
    expected = (
        np.fliplr(zero_first_pixel(make_image(1))).repeat(2, axis=0).repeat(2, axis=1)
    )
    assert (sample.shape, sample.rgb) == ([6, 8, 3], expected.tobytes())


@pytest.mark.parametrize(
    ("image_id", "status"), [(2, "corrupt"), (3, "missing"), (None, "missing")]
)
def test_missing_or_corrupt_image_follows_on_missing_policy(
    make_samples, image_id, status
):
    with pytest.raises(BadInputError, match=status):
        make_samples(image_id)
    assert make_samples(image_id, on_missing="drop").count() == 0
    assert make_samples(image_id, on_missing="keep").first().status == status


def test_approximate_image_search_meets_recall_threshold(spark, any_dir):
    all_pairs_sql = plans.CATALOG_IMAGE_SEARCH_SQL.replace("QUALIFY place <= 5", "")
    pairs = collect_sorted_rows(run_sql(any_dir, all_pairs_sql))
    distances = {(image, match): distance for image, _, match, distance in pairs}
    exact_top_k = [row for row in pairs if row[1] <= 5]
    kth_distances = {image: distance for image, _, _, distance in exact_top_k}
    actual = collect_sorted_rows(plans.catalog_image_search_approx(spark, any_dir))
    assert all(
        distances[image, match] == distance for image, _, match, distance in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert sum(
        distance <= kth_distances[image] for image, _, _, distance in actual
    ) >= 0.9 * len(exact_top_k)
