"""Byte-level BPE encoding and decoding, with merges applied to batches of words.

Each task collects the distinct words of thousands of texts into one linked list of symbols. An
inverted index maps each mergeable pair to its positions. Merges are applied in rank order, each
to all of its positions at once, and only the pairs adjacent to a merge are reindexed.
Token ids match ``tiktoken``, and no shuffle is required.
"""

import base64
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    positions_within_runs,
    row_sums,
    to_binary,
)
from playlens.llm.splitting import TOKEN_DTYPE, assemble_token_ids, split_words
from playlens.llm.texts import map_texts

# Bytes of text per merge batch. Larger batches are faster but use more memory.
MERGE_BATCH_BYTES = 12 << 20
_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by rank, and the pair of lower-rank tokens in each merge."""

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    merges: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Recover the merges from token ranks. Raises ``ValueError`` if they are not valid BPE."""
        if sum(len(token) == 1 for token in ranks) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        merges = [
            (*_find_merge_pair(token, ranks), ranks[token])
            for token in tokens
            if len(token) > 1
        ]
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pa.array(tokens), byte_ranks, np.array(merges, np.int32).reshape(-1, 3)
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file. The file only needs to exist on the driver."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        words = split_words(texts)
        return assemble_token_ids(words, _BpeMerger(words.distinct, self).run())

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = from_binary(packed_ids, TOKEN_DTYPE)
        tokens = pa.concat_arrays([self.tokens, pa.array([b""])])
        ids = np.minimum(ids, len(self.tokens))
        token_lengths = np.diff(from_binary(tokens, np.uint8)[1]).astype(np.int32)
        row_lengths = row_sums(token_lengths[ids], offsets, np.int32)
        content = np.frombuffer(
            tokens.take(ids).buffers()[2], np.uint8, row_lengths.sum()
        )
        return to_binary(content, lengths_to_offsets(row_lengths))


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Apply lower-rank merges to ``token`` and return the ranks of the two remaining parts."""
    rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, rank) for left, right in zip(parts, parts[1:])
        ]
        if (min_rank := min(pair_ranks)) >= rank:
            raise ValueError(f"token {rank} is not a merge of two tokens of lower rank")
        pos = pair_ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique integer key per pair. The odd multiplier improves hash distribution."""
    return left.astype(np.int64) * 0x9E3779B1 + right


class _BpeMerger:
    """Applies merges to a doubly linked list of symbols. Sentinels prevent merges across words."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        content, offsets = from_binary(words, np.uint8)
        self.symbols = np.insert(vocabulary.byte_ranks[content], offsets, _SENTINEL)
        self.gaps = offsets + np.arange(len(offsets))
        self.before = np.arange(-1, len(self.symbols) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.merges = vocabulary.merges
        self.merge_of_pair = pd.Index(_pair_keys(self.merges[:, 0], self.merges[:, 1]))
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def _index(self, positions: np.ndarray) -> None:
        """Index each position by the merge, if any, that applies to the pair starting there."""
        pairs = _pair_keys(self.symbols[positions], self.symbols[self.after[positions]])
        merge_ids = self.merge_of_pair.get_indexer(pairs)
        order = np.argsort(merge_ids)
        merge_ids = merge_ids[order]
        positions = positions[order]
        starts = np.flatnonzero(np.diff(merge_ids, prepend=-1)).tolist()
        for merge_id, start, stop in zip(
            merge_ids[starts].tolist(), starts, [*starts[1:], None]
        ):
            if merge_id not in self.positions:
                self.positions[merge_id] = []
                heapq.heappush(self.due, merge_id)
            self.positions[merge_id].append(positions[start:stop])

    def _apply(self, merge_id: int) -> None:
        left, right, merged = self.merges[merge_id].tolist()
        pos = np.concatenate(self.positions.pop(merge_id))
        pos = pos[
            (self.symbols[pos] == left) & (self.symbols[self.after[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            # Pairs overlap in a run such as "aaaaa", so merge every other pair from the left.
            pos = np.unique(pos)
            run_ids = np.cumsum(self.symbols[self.before[pos]] != left)
            pos = pos[positions_within_runs(run_ids) % 2 == 0]
        right_pos = self.after[pos]
        next_pos = self.after[right_pos]
        self.symbols[pos], self.symbols[right_pos] = merged, _SENTINEL
        self.after[pos], self.before[next_pos] = next_pos, pos
        self._index(np.concatenate([self.before[pos], pos]))

    def run(self) -> pa.BinaryArray:
        """Apply all merges and return the token ids of each word."""
        self._index(np.arange(len(self.symbols) - 1, dtype=np.int32))
        while self.due:
            self._apply(heapq.heappop(self.due))
        is_token = self.symbols != _SENTINEL
        lengths = row_sums(is_token, self.gaps, np.int32)
        return to_binary(
            self.symbols[is_token].astype(TOKEN_DTYPE), lengths_to_offsets(lengths)
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize the full text into an ``ids`` column of little-endian unsigned 32-bit integers.

    Null or empty text produces no ids. Special tokens are unsupported and encoded as plain text.
    """
    return map_texts(
        docs,
        lambda texts: [vocabulary.encode(texts)],
        "ids binary",
        keep,
        MERGE_BATCH_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null and unknown ids produce no bytes."""
    ids = F.coalesce("ids", F.lit(b""))
    return map_texts(
        df, lambda batch: [vocabulary.decode(batch)], "decoded binary", keep, text=ids
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def encode_and_decode(texts):
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return map_texts(
        docs, encode_and_decode, "ids binary, decoded binary", keep, MERGE_BATCH_BYTES
    )
