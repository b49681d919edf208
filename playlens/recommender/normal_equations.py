"""Build and solve the ALS normal equations for users or songs within a task.

The terms are sums over ratings, so they can be partially aggregated across any number of tasks.
Each row of sums holds the upper triangle of the Gram matrix, the right-hand side, the constant term
of the squared error (``energy``) and the rating count.
"""

import numpy as np
import pyarrow as pa

from playlens.functions.vectors import from_matrix
from playlens.recommender.model import Settings

# Rating aggregates stored for each user-song pair.
TOTAL_COLUMNS = ("weight", "target", "energy", "rating_count")
FIT_SCHEMA = pa.schema(
    {
        "rating_count": pa.int64(),
        "features": pa.list_(pa.float32()),
        "squared_error": pa.float64(),
        "penalty": pa.float64(),
    }
)


def get_sums_length(rank: int) -> int:
    """Return the length of a row of sums for the given ``rank``."""
    return rank * (rank + 1) // 2 + rank + 2


def accumulate_sums(
    pairs: np.ndarray, features: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Compute a row of sums per group of weighted ``pairs`` from the other side's ``features``."""
    columns = np.ascontiguousarray(features.T, np.float64)
    weight, target, *totals = (
        np.ascontiguousarray(pairs[name]) for name in TOTAL_COLUMNS
    )

    def iter_terms():
        for i, column in enumerate(columns):
            yield weight * column * columns[i:]
        yield target * columns
        yield np.array(totals)

    return np.concatenate(
        [np.add.reduceat(term, group_starts, axis=1) for term in iter_terms()]
    ).T


def solve(
    sums: np.ndarray, global_gram: np.ndarray | float, settings: Settings
) -> pa.Table:
    """Solve the normal equations for each row of sums, adding ``global_gram`` to its Gram matrix.

    Returns a ``FIT_SCHEMA`` table. The squared error and regularisation penalty are derived from
    the sums, without another pass over the ratings.
    """
    rank = settings.rank
    gram_upper, rhs, constant_term, counts = np.hsplit(sums, [-rank - 2, -2, -1])
    ridge = settings.reg_param * counts[:, 0]
    gram, (i, j) = np.empty((len(sums), rank, rank)), np.triu_indices(rank)
    gram[:, i, j] = gram[:, j, i] = gram_upper + global_gram
    # With extremely large ratings, the ridge term alone would be lost to floating-point rounding.
    damping = np.maximum(ridge, 1e-13 * np.trace(gram, axis1=1, axis2=2))
    solution = np.linalg.solve(
        gram + damping[:, None, None] * np.eye(rank), rhs[..., None]
    )
    features = solution[..., 0].astype(np.float32)
    x = features.astype(np.float64)
    squared_error = constant_term[:, 0] + (
        x * ((gram @ x[..., None])[..., 0] - 2 * rhs)
    ).sum(axis=1)
    fit = {
        "rating_count": counts[:, 0].astype(np.int64),
        "features": from_matrix(features),
        "squared_error": squared_error.clip(min=0),
        "penalty": ridge * (x * x).sum(axis=1),
    }
    return pa.table(fit)
