"""Count n-grams in the training split of a corpus and map the counts back to every token.

No count table is broadcast or pruned. Documents are stored as token blocks. Each block sends its
distinct n-grams and their local counts to shards partitioned by n-gram hash. Each shard sums the
counts and responds in request order, so responses need no keys. This avoids skew: even a frequent
n-gram is shuffled only once per block, and n-grams with a frequent context are spread over all
shards. Shards are processed in passes, so only a subset of the requests is on disk at any time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playlens.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from playlens.llm.texts import Words, splitmix64, rebatch_by_bytes

# Document roles for deleted interpolation. Retained and deleted (held-out) documents are both
# counted; the weights are fitted by predicting the deleted documents from the retained ones.
RETAINED, DELETED, UNSEEN = range(3)

_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_TYPE = "struct<small: binary, large: binary>"
_BLOCKS_SCHEMA = "role int, tokens long, doc_ids array<long>, lengths array<long>, words binary, codes binary"
_COUNT_REQUEST_SCHEMA = (
    f"block long, role int, shard int, keys binary, counts {_COUNTS_TYPE}"
)
_COUNT_RESPONSE_SCHEMA = f"block long, role int, shard int, kinds long, trained {_COUNTS_TYPE}, retained {_COUNTS_TYPE}"


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode rows of counts as one byte per count, storing values of 255 or more separately."""
    overflow_indices = np.flatnonzero(counts >= 255)
    fields = [
        to_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        to_binary(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    counts = from_binary(pc.struct_field(column, "small"), np.uint8)[0].astype(np.int64)
    counts[counts == 255] = from_binary(pc.struct_field(column, "large"), np.int64)[0]
    return counts


def build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize ``doc_id``, ``role`` and ``text`` rows into one row per block of same-role documents.

    Each text is lowercased (ASCII only), split on ASCII whitespace and terminated with an end
    token. Tokens are dictionary-encoded as indices into the block's 64-bit word hashes. The indices
    are stored by byte plane, because the high-order planes are mostly zero and compress well.
    """

    def encode_blocks(batches):
        for batch in rebatch_by_bytes(batches, block_bytes):
            for role in batch["role"].unique():
                role_docs = batch.filter(pc.equal(batch["role"], role))
                words = Words.from_lists(
                    pc.ascii_split_whitespace(pc.ascii_lower(role_docs["text"]))
                )
                codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
                row = {
                    "role": pa.array([role]),
                    "tokens": [len(codes)],
                    "doc_ids": to_lists(role_docs["doc_id"], [0, len(role_docs)]),
                    "lengths": to_lists(
                        np.diff(words.offsets) + 1, [0, len(role_docs)]
                    ),
                    "words": [np.append(words.hashes(), _END_TOKEN_HASH).tobytes()],
                    "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
                }
                yield pa.record_batch(row)

    return docs.select("doc_id", "role", "text").mapInArrow(
        encode_blocks, _BLOCKS_SCHEMA
    )


def document_offsets(block: pa.RecordBatch) -> np.ndarray:
    """Return the token offsets of the documents in a block."""
    return lengths_to_offsets(from_lists(block["lengths"])[0])


def _decode_block_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct word hashes and each token's index into them."""
    byte_planes = from_binary(block["codes"], np.uint8)[0].reshape(4, -1)
    codes = np.stack(list(byte_planes), axis=1).view(np.int32).ravel()
    return from_binary(block["words"], np.uint64)[0].copy(), codes


def _hash_ngrams(block: pa.RecordBatch, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hashes of the n-grams ending at each token of a block.

    The context before the start of a document is padded with end tokens.
    """
    keys = token_hashes = np.take(*_decode_block_tokens(block))
    yield keys
    for _ in range(1, order):
        contexts = np.roll(keys, 1)
        contexts[document_offsets(block)[:-1]] = _END_TOKEN_HASH
        yield (keys := splitmix64(contexts) + token_hashes)


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int32
    )


def _min_shard_key(shard: int, num_shards: int) -> int:
    """Return the smallest key that ``_assign_shards`` maps to this shard or a later one."""
    return -((-shard << 32) // num_shards) << 32


def _build_count_requests(
    block: pa.RecordBatch, n: int, num_shards: int, shard_range: range
) -> pa.RecordBatch:
    *_, keys = _hash_ngrams(block, n)
    min_key = _min_shard_key(shard_range.start, num_shards)
    max_key = _min_shard_key(shard_range.stop, num_shards) - 1
    in_range = (keys >= np.uint64(min_key)) & (keys <= np.uint64(max_key))
    keys, counts = np.unique(keys.compress(in_range), return_counts=True)
    shard_ids = _assign_shards(keys, num_shards)
    offsets = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys))
    columns = {
        name: pa.repeat(block[name][0], len(offsets) - 1) for name in ("block", "role")
    }
    columns["shard"], columns["keys"] = shard_ids[offsets[:-1]], to_binary(
        keys, offsets
    )
    columns["counts"] = _pack_counts(
        counts * (block["role"][0].as_py() != UNSEEN), offsets
    )
    return pa.record_batch(columns)


def _build_count_responses(shard: pa.Table) -> pa.Table:
    keys, offsets = from_binary(shard["keys"], np.uint64)
    key_codes = pd.factorize(keys)[0]
    counts = _unpack_counts(shard["counts"])
    roles = np.repeat(shard["role"].to_numpy().astype(np.int8), np.diff(offsets))
    train_counts = np.bincount(key_codes, counts)
    retained_counts = np.bincount(key_codes, counts * (roles == RETAINED))
    columns = {name: shard[name] for name in ("block", "role", "shard")}
    columns["kinds"] = np.count_nonzero(train_counts) * (np.arange(len(shard)) == 0)
    columns["trained"] = _pack_counts(train_counts[key_codes], offsets)
    columns["retained"] = _pack_counts(
        retained_counts[key_codes] * (roles == DELETED), offsets
    )
    return pa.table(columns)


def split_shards_into_passes(n: int, num_shards: int) -> list[range]:
    """Split shards into up to ``n`` ranges, as longer n-grams repeat less and need more requests."""
    shards_per_pass = math.ceil(num_shards / n)
    return [
        range(num_shards)[start : start + shards_per_pass]
        for start in range(0, num_shards, shards_per_pass)
    ]


def count_ngrams(
    blocks: DataFrame, n: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Return the counts of each block's distinct n-grams, per block and shard in ``shard_range``.

    ``trained`` holds counts over all training documents. ``retained`` excludes ``DELETED`` documents
    and is populated only for their blocks. ``kinds`` sums to the number of distinct training n-grams.
    """

    def generate_requests(batches):
        for batch in batches:
            for row in range(len(batch)):
                yield _build_count_requests(
                    batch.slice(row, 1), n, num_shards, shard_range
                )

    requests = blocks.drop("doc_ids").mapInArrow(
        generate_requests, _COUNT_REQUEST_SCHEMA
    )
    by_shard = requests.repartitionById(len(shard_range), "shard").groupBy("shard")
    return by_shard.applyInArrow(_build_count_responses, _COUNT_RESPONSE_SCHEMA)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each unsigned 64-bit hash, in ascending order.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its key. A stable sort of the nearly sorted keys then fixes the few ties in the high bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order.take(correction)
        sorted_keys = sorted_keys.take(correction)
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def lookup_token_counts(
    block: pa.RecordBatch, responses: pa.Table, column: str, order: int
) -> list[np.ndarray]:
    """For each n, look up the count of the n-gram ending at each token in the block's responses."""
    counts, (word_hashes, codes) = [], _decode_block_tokens(block)
    for n, keys in enumerate(_hash_ngrams(block, order), 1):
        ngram_responses = responses.filter(pc.equal(responses["n"], n)).sort_by("shard")
        ranks = dense_ranks(word_hashes).take(codes) if n == 1 else dense_ranks(keys)
        counts.append(_unpack_counts(ngram_responses[column]).take(ranks))
    return counts
