"""Executor-side ALS computation on blocks of users or songs.

Each task processes one partition. It keeps its rating pairs in compressed batches and unpacks one
block at a time. The ``home`` column holds the block id and ``district`` holds the partition id.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from playlens.functions.parcels import (
    coalesce_batches,
    argsort_pairs,
    group_indices_by_key,
)
from playlens.functions.vectors import from_matrix, to_matrix
from playlens.recommender.model import PAIR_KEY, Settings
from playlens.recommender.normal_equations import (
    FIT_SCHEMA,
    TOTAL_COLUMNS,
    accumulate_sums,
    solve,
    get_sums_length,
)
from playlens.recommender.parcels import (
    WEIGHTED_PAIR_DTYPE,
    pack_factors,
    pack_pairs,
    unpack_factors,
    unpack_pairs,
)

_PAIR_BATCH_SIZE = 16_384

PACKED_BLOCK_SCHEMA = "side string, home int, number int, pairs binary"
# A message holds factors, partial sums, a partial Gram matrix (``background``), or the fit result
# for an ``id``. Rows with a null ``district`` are final output and are not routed any further.
MESSAGE_SCHEMA = pa.schema(
    [
        ("district", "i4"),
        *((name, "binary") for name in ("factors", "sums", "background")),
        ("side", "string"),
        ("id", "i8"),
        *FIT_SCHEMA,
    ]
)

Lookup = Callable[[np.ndarray], np.ndarray]


def _build_messages(
    partition_ids: np.ndarray, column: str, serialize: Callable[[np.ndarray], bytes]
) -> pa.Table:
    rows = [
        {"district": dest, column: serialize(indices)}
        for dest, indices in group_indices_by_key(partition_ids)
    ]
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def _decode_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.drop_null().to_pylist()), dtype)


def _to_packed_block_rows(
    side: str, block_ids: list[int], parcels: list[bytes]
) -> pa.Table:
    batch_numbers = np.arange(len(block_ids), dtype=np.int32)
    columns = [
        [side] * len(block_ids),
        np.array(block_ids, np.int32),
        batch_numbers,
        parcels,
    ]
    return pa.table(columns, ["side", "home", "number", "pairs"])


def _aggregate_duplicate_pairs(pairs: np.ndarray) -> np.ndarray:
    """Sort pairs by id and merge duplicates by summing their totals."""
    order = argsort_pairs(pairs["id"].copy(), pairs["other"].copy())
    ids = pairs["id"][order]
    other_ids = pairs["other"][order]
    group_starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (other_ids[1:] != other_ids[:-1]))
    )
    aggregated = pairs.take(order[group_starts])
    for name in TOTAL_COLUMNS:
        aggregated[name] = np.add.reduceat(pairs[name][order], group_starts)
    return aggregated


def _iter_pair_batches(pairs: np.ndarray) -> Iterator[np.ndarray]:
    return (
        pairs[start : start + _PAIR_BATCH_SIZE]
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE)
    )


def _get_block_ids(pairs: np.ndarray, partial_sums: np.ndarray) -> np.ndarray:
    """Return the distinct user or song ids in a block, in ascending order."""
    ids_per_batch = [pd.unique(batch["id"]) for batch in _iter_pair_batches(pairs)]
    return np.unique(np.concatenate([*ids_per_batch, partial_sums["id"]]))


def sort_pairs(parcels: pa.Table) -> pa.Table:
    """Sort the pairs of one block and side by id, sum duplicates and repack as numbered batches."""
    pairs = _aggregate_duplicate_pairs(unpack_pairs(parcels["pairs"]))
    payloads = [pack_pairs(batch) for batch in _iter_pair_batches(pairs)]
    side, block_id = (parcels[name][0].as_py() for name in ("side", "home"))
    return _to_packed_block_rows(side, [block_id] * len(payloads), payloads)


@dataclass(frozen=True)
class HalfStep:
    """An ALS half-step that refits one ``side``. Per-id results are emitted only if ``wanted``.

    If ``tally`` is set, each block's fit totals are emitted with that number as their id and are
    carried forward in the messages.
    """

    side: str
    first: bool
    last: bool
    wanted: bool
    tally: int | None = None


def _summarize_fit(step: HalfStep, fit: pa.Table) -> pa.Table:
    totals = {
        name: [fit[name].to_numpy().sum()]
        for name in FIT_SCHEMA.names
        if name != "features"
    }
    return pa.table({"side": [step.side], "id": [step.tally], **totals})


def _route_to_partition(table: pa.Table, partition_id: int) -> pa.Table:
    return table.append_column(
        "district", pa.repeat(np.int32(partition_id), len(table))
    )


@dataclass(frozen=True)
class BlockSolver:
    """ALS solver for ``count`` blocks, assigned round-robin to ``districts`` partitions."""

    count: int
    districts: int
    settings: Settings

    @property
    def _partial(self) -> np.dtype:
        sums_field = ("sums", "f8", (get_sums_length(self.settings.rank),))
        return np.dtype([("id", "i8"), ("sender", "i8"), sums_field])

    def _home_of(self, ids: np.ndarray) -> np.ndarray:
        return (pd.util.hash_array(ids.copy()) % self.count).astype(np.int64)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each pair to its user and song blocks. If only one id is hot, skip its block."""
        for batch in coalesce_batches(batches):
            for key, other_key in (PAIR_KEY, PAIR_KEY[::-1]):
                is_hot, other_is_hot = (
                    np.asarray(batch[f"hot_{name}"]) for name in (key, other_key)
                )
                columns = [
                    batch[key],
                    batch[other_key],
                    other_is_hot & ~is_hot,
                    *(batch[n] for n in TOTAL_COLUMNS),
                ]
                pairs = np.asarray(np.rec.fromarrays(columns, WEIGHTED_PAIR_DTYPE))
                if len(pairs := pairs.compress(other_is_hot | ~is_hot)):
                    pairs = _aggregate_duplicate_pairs(pairs)
                    indices_by_block = dict(
                        group_indices_by_key(self._home_of(pairs["id"]))
                    )
                    payloads = [
                        pack_pairs(pairs.take(indices))
                        for indices in indices_by_block.values()
                    ]
                    yield from _to_packed_block_rows(
                        key, list(indices_by_block), payloads
                    ).to_batches()

    def start(
        self, partition_id: int, parcels: pa.Table, incoming: pa.Table
    ) -> pa.Table:
        """Emit partial sums over the initial factors, which are derived from the ids, not sent."""
        outgoing = []
        gram = np.zeros((self.settings.rank, self.settings.rank))
        for pairs, partial_sums in self._unpack(parcels, incoming):
            ids = _get_block_ids(pairs, partial_sums)
            features = self._starting(ids).astype(np.float64)
            gram += features.T @ features
            outgoing.append(self._lent_sums(pairs, self._starting))
            del pairs
        return pa.concat_tables([*outgoing, self._background_part(partition_id, gram)])

    def refit(
        self, step: HalfStep, partition_id: int, parcels: pa.Table, incoming: pa.Table
    ) -> pa.Table:
        """Solve for each id's factors from the other side's factors and incoming partial sums."""
        lookup_factors = self._starting if step.first else self._received(incoming)
        global_gram = self._background(incoming)
        rank = self.settings.rank
        results = incoming.select(["side", "id", *FIT_SCHEMA.names]).filter(
            incoming["id"].is_valid()
        )
        outgoing = [MESSAGE_SCHEMA.empty_table()]
        summaries = []
        gram = np.zeros((rank, rank))
        for pairs, partial_sums in self._unpack(parcels, incoming):
            ids, fit = self._fit(pairs, partial_sums, lookup_factors, global_gram)
            features = to_matrix(fit["features"])
            gram += features.T @ features
            if not step.last:
                outgoing.append(self._outbox(pairs, partial_sums, ids, features))
            if step.tally:
                summaries.append(_summarize_fit(step, fit))
            if step.wanted:
                fit = fit.append_column("id", pa.array(ids))
                fit = fit.append_column("side", pa.repeat(step.side, len(ids)))
                if step.side == "song_id":
                    # Pass song results through the user half-step so one query returns both sides.
                    fit = _route_to_partition(fit, partition_id)
                outgoing.append(fit)
            # Free this block's memory before unpacking the next one.
            del pairs
        results = pa.concat_tables([results, *summaries], promote_options="default")
        if not step.last:
            outgoing.append(self._background_part(partition_id, gram))
            if step.tally:
                results = _route_to_partition(results, partition_id)
        return pa.concat_tables([*outgoing, results], promote_options="default")

    def _starting(self, ids: np.ndarray) -> np.ndarray:
        """Return initial factors: one constant, to capture the other side's mean, then noise."""
        rng = np.random.default_rng(abs(self.settings.seed))
        salts = rng.integers(2**63, size=self.settings.rank)
        noise = pd.util.hash_array((ids[:, None] ^ salts).ravel()).view(np.int64) / 1e20
        features = noise.reshape(len(ids), len(salts)).astype(np.float32)
        features[:, 0] = 1
        return features

    def _received(self, incoming: pa.Table) -> Lookup:
        ids, features = unpack_factors(incoming["factors"], self.settings.rank)
        index = pd.Index(ids, copy=False)
        return lambda lookup_ids: features.take(index.get_indexer(lookup_ids), axis=0)

    def _background_part(self, partition_id: int, gram: np.ndarray) -> pa.Table:
        """Send this partition's Gram matrix to every partition (implicit feedback only)."""
        payload = np.append(partition_id, gram[np.triu_indices(len(gram))]).tobytes()
        dest_partitions = np.arange(self.districts if self.settings.implicit else 0)
        return _build_messages(dest_partitions, "background", lambda _: payload)

    def _background(self, incoming: pa.Table) -> np.ndarray:
        """Sum the partial Gram matrices into the global one that accounts for unobserved pairs."""
        triangle_size = self.settings.rank * (self.settings.rank + 1) // 2
        partial_grams = _decode_records(
            incoming["background"], np.dtype(("f8", (1 + triangle_size,)))
        )
        return partial_grams[np.argsort(partial_grams[:, 0]), 1:].sum(axis=0)

    def _unpack(
        self, parcels: pa.Table, incoming: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs and partial sums of one block at a time."""
        partial_sums = _decode_records(incoming["sums"], self._partial)
        partial_sums = partial_sums[
            np.lexsort((partial_sums["sender"], partial_sums["id"]))
        ]
        batch_blocks = parcels["home"].to_numpy()
        partial_blocks = self._home_of(partial_sums["id"])
        for block_id in np.union1d(batch_blocks, partial_blocks):
            batches = parcels.filter(batch_blocks == block_id).sort_by("number")
            yield unpack_pairs(batches["pairs"]), partial_sums[
                partial_blocks == block_id
            ]

    def _fit(
        self,
        pairs: np.ndarray,
        partial_sums: np.ndarray,
        lookup_factors: Lookup,
        global_gram: np.ndarray,
    ) -> tuple[np.ndarray, pa.Table]:
        ids = _get_block_ids(pairs, partial_sums)
        fits = []
        pair_idx = np.searchsorted(ids, pairs["id"])
        partial_idx = np.searchsorted(ids, partial_sums["id"])
        batch_starts = np.union1d(0, pair_idx[::_PAIR_BATCH_SIZE])
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(ids)]):
            pair_rows, partial_rows = (
                slice(*np.searchsorted(idx, [start, stop]))
                for idx in (pair_idx, partial_idx)
            )
            unique_idx, group_starts = np.unique(pair_idx[pair_rows], return_index=True)
            sums = np.zeros((stop - start, get_sums_length(self.settings.rank)))
            sums[unique_idx - start] = accumulate_sums(
                pairs[pair_rows],
                lookup_factors(pairs["other"][pair_rows]),
                group_starts,
            )
            np.add.at(
                sums,
                partial_idx[partial_rows] - start,
                partial_sums["sums"][partial_rows],
            )
            fits.append(solve(sums, global_gram, self.settings))
        return ids, pa.concat_tables(fits).combine_chunks()

    def _outbox(
        self,
        pairs: np.ndarray,
        partial_sums: np.ndarray,
        ids: np.ndarray,
        features: np.ndarray,
    ) -> pa.Table:
        """Send a block's factors once per partition that needs them, plus hot ids' partial sums."""

        def encode_routes(
            source_ids: np.ndarray, dest_blocks: np.ndarray
        ) -> np.ndarray:
            return pd.unique(
                np.searchsorted(ids, source_ids) * self.districts
                + dest_blocks % self.districts
            )

        replicated_pairs = (
            batch.compress(~batch["lent"]) for batch in _iter_pair_batches(pairs)
        )
        routes = [
            encode_routes(batch["id"], self._home_of(batch["other"]))
            for batch in replicated_pairs
        ]
        routes.append(encode_routes(partial_sums["id"], partial_sums["sender"]))
        rows, dest_partitions = np.divmod(
            pd.unique(np.concatenate(routes)), self.districts
        )
        factor_messages = _build_messages(
            dest_partitions,
            "factors",
            lambda indices: pack_factors(ids[rows[indices]], features[rows[indices]]),
        )
        sum_messages = self._lent_sums(
            pairs, lambda lookup_ids: features[np.searchsorted(ids, lookup_ids)]
        )
        return pa.concat_tables([factor_messages, sum_messages])

    def _lent_sums(self, pairs: np.ndarray, lookup_factors: Lookup) -> pa.Table:
        hot_pairs = pairs.compress(pairs["lent"])
        hot_pairs = hot_pairs.take(np.argsort(hot_pairs["other"], kind="stable"))
        hot_ids, group_starts = np.unique(hot_pairs["other"], return_index=True)
        sums = accumulate_sums(hot_pairs, lookup_factors(hot_pairs["id"]), group_starts)
        sums = np.rec.fromarrays(
            [hot_ids, self._home_of(hot_pairs["id"][group_starts]), sums], self._partial
        )
        dest_partitions = self._home_of(hot_ids) % self.districts
        return _build_messages(
            dest_partitions, "sums", lambda indices: sums.take(indices).tobytes()
        )
