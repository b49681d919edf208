"""Small synthetic corpora and shared test helpers."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = (
    *(
        "score",
        "Label",
        "ids",
        "spans",
        "node",
        "root",
        "key",
        "keys",
        "block",
        "row",
        "role",
    ),
    *(
        "identity",
        "digest",
        "words",
        "count",
        "size",
        "print",
        "weight",
        "start",
        "kept",
        "a.b",
    ),
)
_SYLLABLES = (
    "an",
    "be",
    "co",
    "di",
    "el",
    "fa",
    "gu",
    "hi",
    "jo",
    "ka",
    "lu",
    "me",
    "no",
    "pi",
)


def words(seed: int, num_words: int) -> list[str]:
    """Generate a mix of frequent short words and rarer long words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int = 80) -> str:
    return " ".join(words(seed, num_words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "x"),
    (5, "İstanbul ǅ ß 漢字 😀 é   \x00   It's 12½"),
    (6, make_text(6, 60_000)),
    (7, "a" * 50_000),
    (8, make_text(8)),
    (8, make_text(8)),
    (8, make_text(9)),
    (None, make_text(10)),
    (-(2**63), "<|endoftext|> 123 !!!"),
]


def table(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns to expose column name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).select(
        "*", *(F.lit("x").alias(n) for n in _CONFLICTING_COLUMNS)
    )


def labels(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int")


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def edit_distance(left, right, swaps: bool = False) -> int:
    """Compute Levenshtein distance over the full DP table; with ``swaps``, adjacent transpositions cost 1."""
    prev_row, row = None, list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
            if swaps and i > 1 and j and (a, b) == (right[j - 1], left[i - 2]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def least_reachable(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component; ``adjacency`` needs a true diagonal."""
    roots = np.arange(len(adjacency))
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(adjacency, roots, len(roots)).min(axis=1), roots
    return roots
