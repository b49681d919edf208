"""Helpers for generating and encoding small synthetic test images."""

import struct
import zlib

import numpy as np


def make_image(
    seed: int, height: int = 3, width: int = 4, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def png(image: np.ndarray) -> bytes:
    """Encode a greyscale, RGB or RGBA array as PNG bytes."""
    height, width, channels = image.shape

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        body = chunk_type + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))

    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed_rows = zlib.compress(b"".join(b"\0" + row.tobytes() for row in image))
    chunks = (
        encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", compressed_rows)
        + encode_chunk(b"IEND", b"")
    )
    return b"\x89PNG\r\n\x1a\n" + chunks


def encode_image(spark, image: np.ndarray, file_format: str) -> bytes:
    """Encode an image array in a format supported by the JVM's ImageIO writers."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png(image))), file_format, output
    )
    return bytes(output.toByteArray())
