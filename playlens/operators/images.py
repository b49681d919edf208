"""Build samples from bitmaps: RGB conversion, caller-supplied transforms and the catalog join."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.errors import raise_if_any_rows
from playlens.functions.pixels import (
    BITMAP_COLUMNS,
    map_image_batches,
    is_valid_bitmap,
    map_rgb_image,
)
from playlens.functions.transforms import Transform

COLOURS = ("red", "green", "blue")

_CHANNEL_SUMS_SCHEMA = ", ".join(f"{colour}_sum bigint" for colour in COLOURS)
_TRANSFORMED_SCHEMA = "shape array<int>, rgb binary, tensor array<float>"


def _channel_sums(image: np.ndarray) -> list[int]:
    return image.sum(axis=0, dtype=np.int64).sum(axis=0).tolist()


def _transform_image(image: np.ndarray, transforms: Sequence[Transform]) -> tuple:
    for transform in transforms:
        image = transform(image)
    image = np.asarray(image)
    if image.dtype == np.uint8 and image.shape[2:] == (3,):
        return image.shape, image.tobytes(), None
    return image.shape, None, image.astype(np.float32).ravel()


def _replace_pixels(bitmaps: DataFrame, image_struct: Column) -> DataFrame:
    passthrough_columns = [
        name for name in bitmaps.columns if name not in ("channels", "pixels")
    ]
    return bitmaps.select(*passthrough_columns, image_struct.alias("_image")).select(
        *passthrough_columns, "_image.*"
    )


def filter_valid_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Return the rows with a valid bitmap."""
    return bitmaps.filter(is_valid_bitmap())


def images_to_rgb(bitmaps: DataFrame) -> DataFrame:
    """Convert valid bitmaps to ``rgb``, replicating greyscale channels and dropping alpha."""
    rgb = map_image_batches(np.asarray)
    return (
        filter_valid_bitmaps(bitmaps).withColumn("rgb", rgb).drop("channels", "pixels")
    )


def transform_images(
    bitmaps: DataFrame, transforms: Sequence[Transform] = ()
) -> DataFrame:
    """Convert each bitmap to RGB and apply ``transforms`` in order, replacing the source pixels.

    The output has a ``shape`` column. RGB results are stored as bytes in ``rgb``; any other array
    is flattened into ``tensor``. All three are null for invalid bitmaps. ``height`` and ``width``
    still describe the source image. All transforms run in a single pass.
    """
    apply_transforms = partial(_transform_image, transforms=tuple(transforms))
    return _replace_pixels(
        bitmaps, map_rgb_image(apply_transforms, _TRANSFORMED_SCHEMA)
    )


def transform_images_with_stats(
    bitmaps: DataFrame, transforms: Sequence[Transform] = ()
) -> DataFrame:
    """Like ``transform_images``, but add the source's ``<colour>_sum`` and ``mean_<colour>``."""
    transforms = tuple(transforms)

    def transform_with_sums(image: np.ndarray) -> tuple:
        return *_channel_sums(image), *_transform_image(image, transforms)

    pixel_count = F.col("height").cast("bigint") * F.col("width")
    return _replace_pixels(
        bitmaps,
        map_rgb_image(
            transform_with_sums, f"{_CHANNEL_SUMS_SCHEMA}, {_TRANSFORMED_SCHEMA}"
        ),
    ).withColumns(
        {
            f"mean_{colour}": F.try_divide(f"{colour}_sum", pixel_count)
            for colour in COLOURS
        }
    )


def with_status(bitmaps: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``ok`` for valid bitmaps, otherwise ``corrupt``."""
    return bitmaps.withColumn(
        "status", F.when(is_valid_bitmap(), "ok").otherwise("corrupt")
    )


def join_images(
    catalog: DataFrame,
    images: DataFrame,
    join_key: str = "image_id",
    on_missing: str = "error",
) -> DataFrame:
    """Join the catalog to ``images``, which must have a ``status`` column, on ``join_key``.

    ``on_missing`` controls rows whose image is ``missing`` or ``corrupt``: ``error`` raises,
    ``drop`` removes them and ``keep`` retains them with that status. Transform images before
    joining, so each is processed once however often it is listed and only the result is shuffled.
    """
    if on_missing not in ("error", "drop", "keep"):
        raise ValueError(
            f"on_missing must be 'error', 'drop' or 'keep', not {on_missing!r}"
        )
    # Force a sort-merge join: pixels compress so well that Spark would underestimate their size
    # from the files and broadcast them.
    images = images.hint("merge")
    if on_missing == "drop":
        return catalog.join(images.filter(F.col("status") == "ok"), join_key)
    samples = catalog.join(images, join_key, "left").fillna({"status": "missing"})
    if on_missing == "error":
        invalid_rows = samples.filter(F.col("status") != "ok").select(
            join_key, "status"
        )
        raise_if_any_rows(invalid_rows, "catalog row has no usable image")
    return samples


def make_samples(
    catalog: DataFrame,
    bitmaps: DataFrame,
    transforms: Sequence[Transform] = (),
    on_missing: str = "error",
) -> DataFrame:
    """Join each catalog row to its transformed image. See ``join_images`` for ``on_missing``."""
    bitmaps = with_status(bitmaps.select("image_id", *BITMAP_COLUMNS))
    return join_images(
        catalog, transform_images(bitmaps, transforms), on_missing=on_missing
    )
