"""Corpus scoring with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

Token probabilities interpolate a uniform estimate and each order's maximum-likelihood estimate.
Weights are bucketed by the longest observed context and the log2 bin of its count. They are fitted
by expectation-maximisation on held-out training documents, which are excluded from the counts.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm import ngram_counts
from playlens.llm.ngram_counts import DELETED, RETAINED, UNSEEN
from playlens.llm.ragged import row_sums
from playlens.llm.texts import text_or_empty
from playlens.session import use_default_settings
from playlens.storage.scratch import materialize, workspace

_NUM_LOG2_BINS = 64
_MAX_ORDER = 3
# Use small batches: each block is a multi-megabyte row, and Spark buffers hundreds to thousands.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "parquet.page.size.row.check.min": "1",
}
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _CorpusStats:
    """The count column to read, its total token count, the vocabulary size and the n-gram order."""

    column: str
    tokens: int
    kinds: int
    order: int

    def estimates(self, block: pa.RecordBatch, block_counts: pa.Table):
        """Return each token's count, bucket and probability at each order, starting from 0."""
        counts = ngram_counts.lookup_token_counts(
            block, block_counts, self.column, self.order
        )
        offsets = ngram_counts.document_offsets(block)
        probs = [1 / (self.kinds + 1), counts[0] / max(self.tokens, 1)]
        buckets = np.full(
            len(counts[0]), _NUM_LOG2_BINS if self.tokens else 0, np.int32
        )
        for n in range(2, self.order + 1):
            context_counts = np.roll(counts[n - 2], 1)
            # The start-of-document context has the same count as the end token.
            context_counts[offsets[:-1]] = counts[0][-1]
            probs.append(counts[n - 1] / np.maximum(context_counts, 1))
            buckets = np.where(
                context_counts > 0,
                n * _NUM_LOG2_BINS + np.frexp(context_counts)[1],
                buckets,
            )
        return counts[0], buckets, np.broadcast_arrays(*probs)


def _apply_per_block(
    blocks: DataFrame, counts: DataFrame, func, schema: str
) -> DataFrame:
    """Apply ``func`` to each block and its n-gram counts, with about one block per partition."""
    num_partitions = max(blocks.count(), 1)
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, counts)
    )
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda block, block_counts: func(block.to_batches()[0], block_counts), schema
    )


def _count_held_out_tokens(
    blocks: DataFrame, counts: DataFrame, stats: _CorpusStats
) -> pa.Table:
    """Build a histogram of held-out tokens by bucket and the log2 bins of their probabilities.

    Each cell also sums the probabilities per order. The cell count is logarithmic in corpus size.
    """
    sum_cols = [f"chance_{n}" for n in range(stats.order + 1)]

    def build_histogram(block, block_counts):
        _, buckets, probs = stats.estimates(block, block_counts)
        cells = buckets.astype(np.int64)
        for prob in probs[1:]:
            cells = cells * _NUM_LOG2_BINS + np.where(
                prob > 0, 2 - np.frexp(prob)[1], 0
            )
        cell_indices, cells = pd.factorize(cells)
        columns = [
            cells,
            np.bincount(cell_indices),
            *(np.bincount(cell_indices, p) for p in probs),
        ]
        return pa.table(columns, ["cell", "events", *sum_cols])

    is_held_out = F.col("role") == DELETED
    schema = ", ".join(
        ["cell long", "events long", *(f"{name} double" for name in sum_cols)]
    )
    cells = _apply_per_block(
        blocks.where(is_held_out), counts.where(is_held_out), build_histogram, schema
    )
    totals = cells.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ["events", *sum_cols])
    )
    return totals.toArrow().sort_by("cell")


def fit_mixture_weights(
    groups: np.ndarray, token_counts: np.ndarray, probs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit one row of mixture weights per group using expectation-maximisation.

    Each row of ``probs`` holds component probabilities for ``token_counts`` tokens in its group.
    ``prior`` adds pseudo-counts, which determine the weights of groups with no observations.
    """
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(200):
        expected_counts = weights[groups] * probs
        expected_counts *= (token_counts / expected_counts.sum(axis=1))[:, None]
        totals = prior + np.column_stack(
            [np.bincount(groups, c, len(prior)) for c in expected_counts.T]
        )
        prev_weights = weights
        weights = totals / totals.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return weights


def _bucket_weights(cells: pa.Table, order: int) -> np.ndarray:
    """Fit per-bucket weights, with slight shrinkage towards the pooled weights for that order."""
    cell_ids, token_counts, *prob_sums = (column.to_numpy() for column in cells.columns)
    buckets = cell_ids // _NUM_LOG2_BINS**order
    probs = np.column_stack(prob_sums) / token_counts[:, None]
    order_weights = fit_mixture_weights(
        buckets // _NUM_LOG2_BINS, token_counts, probs, np.tri(order + 1)
    )
    return fit_mixture_weights(
        buckets, token_counts, probs, 10 * order_weights.repeat(_NUM_LOG2_BINS, axis=0)
    )


def _scores(
    block: pa.RecordBatch,
    block_counts: pa.Table,
    stats: _CorpusStats,
    weights: np.ndarray,
):
    counts, buckets, probs = stats.estimates(block, block_counts)
    offsets = ngram_counts.document_offsets(block)
    interpolated = sum(weight[buckets] * prob for weight, prob in zip(weights.T, probs))
    smoothed = (counts + 1) / (stats.tokens + stats.kinds + 1)
    columns = {
        "doc_id": block["doc_ids"].flatten(),
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(counts > 0, offsets, np.int64),
        "train_tokens": np.full(len(offsets) - 1, stats.tokens),
        "base_score": row_sums(np.log10(smoothed), offsets),
        "score": row_sums(np.log10(interpolated), offsets),
    }
    return pa.table(columns)


def score_corpus(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    held_out: Column | None = None,
    block_bytes: int = 6 << 20,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Fit the model on documents where ``train`` is true, then score all documents.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one unigrams) and ``score`` (under the model).
    ``held_out`` selects the training documents used to fit the weights (10% by default); the final
    counts include them. Out-of-vocabulary words share one uniform probability. Null text is treated
    as empty and has only an end token. Rows are not deduplicated, and a null ``train`` is false.
    With no training documents, both scores are 0. N-grams are identified by 64-bit hashes.
    ``block_bytes`` and ``shard_tokens`` control task size and do not affect the result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    if held_out is None:
        held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    role = F.when(train & held_out, DELETED).when(train, RETAINED).otherwise(UNSEEN)
    prepared_docs = docs.select(
        F.col("doc_id").cast("long"), role.alias("role"), text_or_empty().alias("text")
    )
    spark = docs.sparkSession
    with use_default_settings(spark, _SMALL_BATCH_CONF), workspace(spark) as store:
        blocks = ngram_counts.build_token_blocks(prepared_docs, block_bytes)
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        tokens_by_role = dict(blocks.groupBy("role").agg(F.sum("tokens")).collect())
        num_shards = max(1, math.ceil(sum(tokens_by_role.values()) / shard_tokens))
        counts_by_pass = [
            store(
                ngram_counts.count_ngrams(blocks, n, num_shards, pass_shards)
            ).withColumn("n", F.lit(n))
            for n in range(1, order + 1)
            for pass_shards in ngram_counts.split_shards_into_passes(n, num_shards)
        ]
        counts = reduce(DataFrame.union, counts_by_pass)
        vocab_size = counts.where(F.col("n") == 1).agg(F.sum("kinds")).first()[0] or 0
        retained_stats = _CorpusStats(
            "retained", tokens_by_role.get(RETAINED, 0), vocab_size, order
        )
        train_stats = _CorpusStats(
            "trained",
            retained_stats.tokens + tokens_by_role.get(DELETED, 0),
            vocab_size,
            order,
        )
        cells = _count_held_out_tokens(blocks, counts.drop("trained"), retained_stats)
        weights = _bucket_weights(cells, order)
        return materialize(
            _apply_per_block(
                blocks,
                counts.drop("retained"),
                lambda block, block_counts: _scores(
                    block, block_counts, train_stats, weights
                ),
                _SCORES_SCHEMA,
            )
        )
