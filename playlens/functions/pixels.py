"""Expressions over bitmap columns: ``height``, ``width``, ``channels`` and ``pixels``.

Decoders produce greyscale, BGR or BGRA pixels. All downstream code works on RGB images:
``height x width x 3`` byte arrays with the red channel first.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BITMAP_COLUMNS = ("height", "width", "channels", "pixels")

# Indices of the red, green and blue channels, keyed by stored channel count.
_RGB_CHANNELS = {1: [0, 0, 0], 3: [2, 1, 0], 4: [2, 1, 0]}
# Spark limits the input batch size, but a transform may enlarge the images a thousandfold.
_IMAGE_BATCH_SIZE = 128


def is_valid_bitmap() -> Column:
    """Check for positive dimensions, a supported layout and a matching byte length; never null."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("channels")
    expected_bytes = F.try_multiply(height.cast("bigint") * width, channels)
    has_valid_shape = (height > 0) & (width > 0) & channels.isin(*_RGB_CHANNELS)
    return F.coalesce(
        has_valid_shape & (F.length("pixels") == expected_bytes), F.lit(False)
    )


def map_image_batches(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``func`` to batches of RGB images and return each image's result as bytes.

    Images of the same shape are stacked along a trailing axis, so a transform of rows and columns
    works on the stack as it does on a single image. All input bitmaps must be valid.
    """

    @F.arrow_udf("binary")
    def transform_batch(
        height: pa.Array, width: pa.Array, channels: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        rows_by_shape = (
            pd.DataFrame(np.column_stack([height, width, channels]))
            .groupby([0, 1, 2])
            .indices
        )
        results = []
        for shape, rows in rows_by_shape.items():
            buffer = pixels.take(rows).buffers()[2]
            raw_pixels = np.frombuffer(buffer, np.uint8, len(rows) * np.prod(shape))
            stack = np.moveaxis(
                raw_pixels.reshape(-1, *shape)[..., _RGB_CHANNELS[shape[2]]], 0, -1
            )
            output = np.moveaxis(func(stack), -1, 0).astype(np.uint8).tobytes()
            item_type = pa.binary(len(output) // len(rows))
            results.append(
                pa.Array.from_buffers(
                    item_type, len(rows), [None, pa.py_buffer(output)]
                )
            )
        combined = pa.concat_arrays([result.cast(pa.binary()) for result in results])
        return combined.take(np.argsort(np.concatenate(list(rows_by_shape.values()))))

    return transform_batch(*BITMAP_COLUMNS)


def map_rgb_image(func: Callable[[np.ndarray], object], return_type: str) -> Column:
    """Apply ``func`` to each row's RGB image in an Arrow UDF; invalid bitmaps yield null."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def transform_bitmap(height: int, width: int, pixels: bytes | None):
        if pixels is None:
            return None
        raw_pixels = np.frombuffer(pixels, np.uint8).reshape(height, width, -1)
        return func(raw_pixels.take(_RGB_CHANNELS[raw_pixels.shape[2]], axis=2))

    @F.arrow_udf(spark_type)
    def transform_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), _IMAGE_BATCH_SIZE):
                chunk = [
                    column.slice(start, _IMAGE_BATCH_SIZE).to_pylist()
                    for column in columns
                ]
                yield pa.array(list(map(transform_bitmap, *chunk)), arrow_type)

    return transform_batches(
        "height", "width", F.when(is_valid_bitmap(), F.col("pixels"))
    )
