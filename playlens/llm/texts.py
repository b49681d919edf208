"""Helpers for applying NumPy functions to whole texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.llm.ragged import from_binary, lengths_to_offsets

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that the texts in the last column total at most ``max_bytes`` per batch.

    A text that exceeds the limit gets its own batch.
    """
    pending, bytes_left = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_row_bytes(batch))
        start = 0
        while start < len(batch):
            max_stop = (
                int(np.searchsorted(offsets, offsets[start] + bytes_left, "right")) - 1
            )
            if pending and max_stop <= start:
                yield _concat_batches(pending)
                pending, bytes_left = [], max_bytes
            else:
                stop = max(max_stop, start + 1)
                pending.append(batch[start:stop])
                bytes_left = bytes_left - (offsets[stop] - offsets[start])
                start = stop
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches) if len(batches) > 1 else batches[0]


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch.columns[-1]).to_numpy() + _ROW_OVERHEAD_BYTES


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
    text: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning ``keep_cols`` then the ``result_ddl`` columns.

    Requires no shuffle. A task's memory scales with ``slice_bytes`` or its longest text.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_names = {name.lower() for name in result_schema.names}
    passthrough_cols = [
        column_named(name) for name in keep_cols if name.lower() not in result_names
    ]
    source = docs.select(*passthrough_cols, text_or_empty() if text is None else text)
    schema = StructType(source.schema.fields[:-1] + result_schema.fields)
    names = schema.names
    dtypes = to_arrow_schema(result_schema).types

    def map_batches(batches):
        for batch in rebatch_by_bytes(batches, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            results = [
                pa.array(values, dtype) for values, dtype in zip(func(texts), dtypes)
            ]
            yield pa.record_batch(passthrough_arrays + results, names)

    return source.toDF(*(f"_{i}" for i in range(len(passthrough_cols) + 1))).mapInArrow(
        map_batches, schema
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts as a flat array, with per-text offsets."""
    data, _ = from_binary(texts, np.uint8)
    codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(codes: np.ndarray, func: Callable[[str], int], dtype) -> np.ndarray:
    """Map ``func`` over all characters, calling it once per distinct character."""
    codes = codes.astype(np.intp)
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), dtype)
    distinct_codes = np.flatnonzero(counts)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the given words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        words = lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ]
        return cls.of(words if non_empty.all() else words.filter(non_empty), offsets)

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split them on any Unicode whitespace."""
        # Arrow's Unicode splitter can miss whitespace at the very end of its input.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\PZ ]|\x85", " "
        )
        return cls.from_lists(pc.ascii_split_whitespace(normalized))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
