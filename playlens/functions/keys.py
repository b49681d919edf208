"""Deterministic grouping keys, independent of partitioning and the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return the first 32 MD5 bits of ``seed:value:value``, reproducible in any SQL engine."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *columns))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
