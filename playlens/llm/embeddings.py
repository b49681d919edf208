"""Shared helpers for the vector operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite values. Never returns null."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def fingerprint(vector_col: str) -> Column:
    """Return a 128-bit hash of a vector for use as a join key."""
    return F.struct(
        F.xxhash64(vector_col).alias("high"),
        F.xxhash64(F.lit(1), vector_col).alias("low"),
    )
