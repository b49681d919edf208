"""Blocked alternating least squares with one shuffle per half-step and no broadcast, at any scale.

Every user and song is hashed to a *block* of bounded size, which holds its rating pairs. Blocks are
grouped into a few *partitions*, one per task. In a half-step, each partition refits its ids and
sends their factors to the other side's partitions that need them, once per partition rather than
once per block. To handle skew, the pairs of a *hot* id (one with more pairs than a block should
hold) are stored on the other side, whose blocks send it partial sums. Ids may use all 64 bits.

The ``home`` column holds the block id and ``district`` holds the partition id.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlens.functions.vectors import to_matrix
from playlens.recommender.homes import (
    MESSAGE_SCHEMA,
    PACKED_BLOCK_SCHEMA,
    BlockSolver,
    HalfStep,
    sort_pairs,
)
from playlens.recommender.model import PAIR_KEY, Settings
from playlens.recommender.normal_equations import FIT_SCHEMA, TOTAL_COLUMNS, solve
from playlens.storage.scratch import materialize, release

# Target number of pairs per block. Smaller blocks are used only to keep all cores busy.
PAIRS_PER_BLOCK = 1_000_000
_FEWEST_PAIRS = 50_000
# Per-partition limits: the maximum number of packed blocks and the target bytes of factors received.
_BLOCKS_PER_PARTITION = 48
_FACTOR_BYTES_PER_PARTITION = 160_000_000
_ITERATIONS_PER_QUERY = 5


def compute_rating_weights(ratings: DataFrame, settings: Settings) -> DataFrame:
    """Compute each rating's contribution to the totals of its user-song pair."""
    rating = F.col("rating").cast("double")
    # Implicit feedback follows Hu, Koren and Volinsky (2008): preference 1, confidence 1 + rating.
    # The global Gram matrix covers the base confidence of 1 that every pair has, observed or not.
    weight, target = (rating, 1 + rating) if settings.implicit else (F.lit(1.0), rating)
    return ratings.select(
        *[F.col(key).cast("bigint").alias(key) for key in PAIR_KEY],
        F.lit(1).alias("rating_count"),
        weight.alias("weight"),
        target.alias("target"),
        (target if settings.implicit else rating * rating).alias("energy"),
    )


def weighted_pairs(ratings: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate weighted ratings into one row per user-song pair."""
    weighted = compute_rating_weights(ratings, settings)
    totals = [
        F.sum(name).alias(name) for name in weighted.columns if name in TOTAL_COLUMNS
    ]
    return weighted.groupBy(*PAIR_KEY).agg(*totals)


def plan_homes(
    pairs: int,
    num_ids: int,
    settings: Settings,
    home_pairs: int,
    cores: int,
    histograms: Sequence[np.ndarray] = (),
) -> BlockSolver:
    """Choose the block count and the smallest sufficient partition count for ``pairs`` pairs.

    ``num_ids`` is the id count of the larger side and ``home_pairs`` is the target block size. Each
    partition costs another copy of the factors, so partitions outnumber cores only to fit in memory.

    ``histograms`` holds ``(id count, mean pairs per id)`` rows for each side. If omitted, all ids
    are assumed equally active, which overestimates partition memory for long-tailed data.
    """
    min_blocks = max(
        math.ceil(pairs / home_pairs), min(cores, pairs // _FEWEST_PAIRS), 1
    )
    num_partitions = max(
        min(cores, min_blocks), math.ceil(min_blocks / _BLOCKS_PER_PARTITION)
    )
    max_ids_per_partition = _FACTOR_BYTES_PER_PARTITION / (8 + 4 * settings.rank)
    for histogram in histograms or [np.array([[num_ids, pairs / max(num_ids, 1)]])]:
        id_counts, mean_pairs = histogram.T
        # A given one of d partitions needs an id that has n pairs with probability 1 - (1 - 1/d)^n.
        while (
            id_counts @ (1 - (1 - 1 / num_partitions) ** mean_pairs)
            > max_ids_per_partition
        ):
            num_partitions += 1
    return BlockSolver(
        math.ceil(min_blocks / num_partitions) * num_partitions,
        num_partitions,
        settings,
    )


def alternate(
    pairs: DataFrame,
    settings: Settings,
    trace: bool = False,
    home_pairs: int = PAIRS_PER_BLOCK,
    cores: int | None = None,
    tally: bool = False,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Run ALS and yield materialized user and song results with the ``FIT_SCHEMA`` columns.

    Results are yielded after the last iteration, or after every iteration if ``trace`` is set.

    ``pairs`` comes from ``weighted_pairs`` or ``compute_rating_weights`` and is read more than once.
    Several iterations run as one query, which shuffles the pairs only once per side. The block size
    (``home_pairs``) and parallelism (``cores``) affect the result only through rounding.

    If ``tally`` is set, no factors are returned. The rows instead hold partial totals for each
    iteration, with the iteration number in the id column.
    """
    cores = cores or pairs.sparkSession.sparkContext.defaultParallelism
    solver, packed_blocks = _partition_into_blocks(pairs, settings, home_pairs, cores)
    schema = from_arrow_schema(MESSAGE_SCHEMA)

    def group_by_partition(df: DataFrame):
        # Fresh attribute ids let both sides of a cogroup come from the same DataFrame.
        df = df.toDF(*df.columns)
        return df.repartitionById(solver.districts, "district").groupBy("district")

    def apply_cogrouped(key: str, messages: DataFrame, func) -> DataFrame:
        cogrouped = blocks_by_side[key].cogroup(
            group_by_partition(messages.where("district IS NOT NULL"))
        )
        return cogrouped.applyInArrow(
            lambda keys, blocks, incoming: func(keys[0].as_py(), blocks, incoming),
            schema,
        )

    def run_half_step(step: HalfStep, messages: DataFrame) -> DataFrame:
        return apply_cogrouped(step.side, messages, partial(solver.refit, step))

    assigned_blocks = packed_blocks.withColumn(
        "district", F.col("home") % solver.districts
    )
    blocks_by_side = {
        key: group_by_partition(
            assigned_blocks.where(F.col("side") == key).drop("side")
        )
        for key in PAIR_KEY
    }
    # The song side is initialised only to register hot users with their blocks.
    messages = blocks_by_side["song_id"].applyInArrow(
        lambda keys, blocks: solver.start(
            keys[0].as_py(), blocks, MESSAGE_SCHEMA.empty_table()
        ),
        schema,
    )
    messages, stale_checkpoints = apply_cogrouped("user_id", messages, solver.start), []
    for iteration in range(1, settings.max_iter + 1):
        is_first = iteration == 1
        is_last = iteration == settings.max_iter
        should_yield = trace or is_last
        make_step = partial(
            HalfStep,
            wanted=should_yield and not tally,
            tally=iteration if tally else None,
        )
        messages = run_half_step(
            make_step("song_id", first=is_first, last=False), messages
        )
        messages = run_half_step(
            make_step("user_id", first=False, last=is_last), messages
        )
        if should_yield or iteration % _ITERATIONS_PER_QUERY == 0:
            messages = materialize(messages)
            release(*stale_checkpoints)
            stale_checkpoints = [] if should_yield else [messages]
        if should_yield:
            yield _extract_fit_results(messages, "user_id"), _extract_fit_results(
                messages, "song_id"
            )
    release(packed_blocks)


def _extract_fit_results(messages: DataFrame, key: str) -> DataFrame:
    return messages.where(F.col("side") == key).selectExpr(
        f"id AS {key}", *FIT_SCHEMA.names
    )


def _partition_into_blocks(
    pairs: DataFrame, settings: Settings, home_pairs: int, cores: int
) -> tuple[BlockSolver, DataFrame]:
    """Plan the block layout from the pair count per id, and materialize the packed blocks."""
    num_pairs = pairs.count()
    counts_by_side = {
        key: materialize(pairs.groupBy(key).count())
        for key in PAIR_KEY
        if num_pairs > home_pairs
    }
    histograms = [_build_count_histogram(df) for df in counts_by_side.values()]
    num_ids = max(
        (int(histogram[:, 0].sum()) for histogram in histograms), default=num_pairs
    )
    solver = plan_homes(num_pairs, num_ids, settings, home_pairs, cores, histograms)
    over_limit = {
        key: df.where(F.col("count") > home_pairs) for key, df in counts_by_side.items()
    }
    hot_ids = {
        key: materialize(df) for key, df in over_limit.items() if not df.isEmpty()
    }
    assigned_pairs = _flag_hot_keys(pairs, hot_ids).mapInArrow(
        solver.deal, PACKED_BLOCK_SCHEMA
    )
    pairs_by_block = assigned_pairs.repartitionById(solver.count, "home").groupBy(
        "home", "side"
    )
    packed_blocks = materialize(
        pairs_by_block.applyInArrow(sort_pairs, PACKED_BLOCK_SCHEMA), "side"
    )
    release(*counts_by_side.values(), *hot_ids.values())
    return solver, packed_blocks


def _build_count_histogram(counts: DataFrame) -> np.ndarray:
    """Return the number of ids and their mean count for each log-scale bucket of counts."""
    buckets = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.count("*"), F.avg("count")
    )
    return np.array(sorted(buckets.collect()), np.float64).reshape(-1, 3)[:, 1:]


def _flag_hot_keys(pairs: DataFrame, hot_ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``hot_user_id`` and ``hot_song_id`` columns that flag the ids found in ``hot_ids``."""
    flagged = pairs.withColumns({f"hot_{key}": F.lit(False) for key in PAIR_KEY})
    for key, ids in hot_ids.items():
        flagged = flagged.join(ids, key, "left").withColumn(
            f"hot_{key}", F.isnotnull("count")
        )
        flagged = flagged.drop("count")
    return flagged


def _build_gram_exprs(rank: int) -> list[str]:
    return [
        f"double(features[{i}]) * features[{j}]" for i, j in zip(*np.triu_indices(rank))
    ]


def _background(fixed_factors: DataFrame, settings: Settings) -> np.ndarray | float:
    """Compute the global Gram matrix that accounts for unobserved pairs; 0 for explicit feedback."""
    if not settings.implicit:
        return 0.0
    sum_exprs = [
        f"nvl(sum({product}), 0)" for product in _build_gram_exprs(settings.rank)
    ]
    return np.array(fixed_factors.selectExpr(*sum_exprs).first())


def refit(
    key: str, pairs: DataFrame, fixed_factors: DataFrame, settings: Settings
) -> DataFrame:
    """Run one half-step against ``fixed_factors`` and return ``FIT_SCHEMA`` columns per ``key``."""
    (other_key,) = set(PAIR_KEY) - {key}
    terms = [f"weight * {product}" for product in _build_gram_exprs(settings.rank)]
    terms += [
        *(f"target * features[{i}]" for i in range(settings.rank)),
        "energy",
        "rating_count",
    ]
    global_gram = _background(fixed_factors, settings)

    @F.arrow_udf(from_arrow_schema(FIT_SCHEMA))
    def solve_udf(sums: pa.Array) -> pa.Array:
        return (
            solve(to_matrix(sums), global_gram, settings)
            .to_struct_array()
            .combine_chunks()
        )

    return (
        pairs.join(fixed_factors.select(other_key, "features"), other_key)
        .groupBy(key)
        .agg(F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums"))
        .select(key, solve_udf("sums").alias("fit"))
        .select(key, "fit.*")
    )
