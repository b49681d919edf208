"""Random and hash-based train/test splits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.keys import seeded_hash
from playlens.storage.scratch import materialize

SEED = 42
WEIGHTS = (0.8, 0.2)
BUCKETS = 100


def bucket(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a hash bucket from 0 to 99 that depends only on ``seed`` and the ``key`` columns."""
    return seeded_hash(seed, *key) % BUCKETS


def assign_split(
    df: DataFrame,
    weights: tuple[float, float] = WEIGHTS,
    seed: int = SEED,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``side`` column assigning rows to ``train`` or ``test`` in proportion to ``weights``.

    Without a ``key``, rows are assigned at random and the result depends on the partitioning. With
    one, rows with the same key get the same split in every run, and the proportions must be whole
    percentages.
    """
    train_weight, test_weight = weights
    if min(train_weight, test_weight) < 0 or train_weight + test_weight <= 0:
        raise ValueError(
            f"weights must be non-negative and not both zero, not {weights}"
        )
    train_fraction = train_weight / (train_weight + test_weight)
    if key and not math.isclose(
        train_fraction * BUCKETS, round(train_fraction * BUCKETS), abs_tol=1e-9
    ):
        raise ValueError(
            f"the weights of a keyed split must make whole percents, not {weights}"
        )
    is_train = (
        bucket(key, seed) < round(train_fraction * BUCKETS)
        if key
        else F.rand(seed) < train_fraction
    )
    return df.withColumn("side", F.when(is_train, "train").otherwise("test"))


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = WEIGHTS,
    seed: int = SEED,
    key: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into train and test DataFrames using ``assign_split``.

    The assignment is materialized, so the splits stay disjoint and complete even when tasks are
    rerun. Each split is written to its own files.
    """
    assigned_df = materialize(assign_split(df, weights, seed, key), "side")
    is_train = F.col("side") == "train"
    return assigned_df.filter(is_train).drop("side"), assigned_df.filter(
        ~is_train
    ).drop("side")
