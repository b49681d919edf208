"""Prefilter join inputs with a Bloom filter to drop most unmatched rows before the shuffle."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 64
_MAX_WORDS = 1 << 22


def build_bloom_filter(
    df: DataFrame, join_key: str
) -> tuple[Column, Callable[[np.ndarray], np.ndarray]]:
    """Build and broadcast a single-hash Bloom filter of at most 32 MB over the keys in ``df``.

    Return a column expression for a key's bit index and a membership test on those indices for use
    in tasks. There are no false negatives. Beyond a few million keys the false positive rate rises,
    and the join must drop the remaining unmatched rows.
    """
    num_words = min(1 + df.count() * _BITS_PER_KEY // 64, _MAX_WORDS)
    bit_index = F.pmod(F.xxhash64(join_key), F.lit(64 * num_words))
    nonzero_words = (
        df.select(bit_index.alias("slot"))
        .groupBy(F.expr("slot >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(slot & 63)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)
    return (
        bit_index,
        lambda indices: broadcast_bitset.value[indices >> 6] >> (indices & 63) & 1 == 1,
    )
