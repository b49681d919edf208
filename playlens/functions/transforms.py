"""Built-in image transforms. Any function from one NumPy array to another can be chained."""

from collections.abc import Callable

import numpy as np

Transform = Callable[[np.ndarray], np.ndarray]


def centre_square(image: np.ndarray) -> np.ndarray:
    """Centre-crop the image to the largest possible square."""
    height, width = image.shape[:2]
    side = min(height, width)
    top = (height - side) // 2
    left = (width - side) // 2
    return image[top : top + side, left : left + side]


def resize(height: int, width: int) -> Transform:
    """Return a nearest-neighbour resize transform that samples at output pixel centres."""
    row_centres = 2 * np.arange(height) + 1
    column_centres = 2 * np.arange(width) + 1

    def resize_nearest(image: np.ndarray) -> np.ndarray:
        rows = row_centres * image.shape[0] // (2 * height)
        columns = column_centres * image.shape[1] // (2 * width)
        return image.take(rows, axis=0).take(columns, axis=1)

    return resize_nearest


def to_tensor(image: np.ndarray) -> np.ndarray:
    """Scale bytes to the range 0 to 1 and put the channel axis first."""
    return (image.transpose(2, 0, 1) / 255).astype(np.float32)
