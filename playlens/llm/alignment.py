"""Edit distance threshold checks using banded sequence alignment."""

import numpy as np

_NARROW_BAND = 24


def max_edit_distance(length, similarity: float):
    """Return the largest edit distance that meets ``similarity`` for the given ``length``."""
    return np.floor((1 - similarity) * length + 1e-9).astype(np.int64)


def _is_within_banded_distance(
    longer: list, shorter: list, max_edits: int, slack: int
) -> bool:
    """Check for an alignment within ``max_edits``, using ``slack`` extra diagonals on each side.

    Each column of the band is stored as a bit vector (Hyyrö, 2003). The distance is tracked
    along the diagonal that ends in the last cell, where it is non-decreasing.
    """
    distance = len(longer) - len(shorter)
    last_bit = distance + 2 * slack
    band_mask = (2 << last_bit) - 1
    final_diagonal = 1 << (distance + slack)
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each symbol to a start position in the band and a bitmask of its occurrences from there.
    symbol_masks: dict[int, tuple[int, int]] = {}
    next_pos = 0
    for top, symbol in enumerate(shorter, -slack):
        for incoming in longer[next_pos : top + last_bit + 1]:
            start, bits = symbol_masks.get(incoming, (top, 0))
            if start < top:
                start, bits = top, bits >> (top - start)
            symbol_masks[incoming] = (
                (start, bits | 1 << (next_pos - start)) if bits else (next_pos, 1)
            )
            next_pos += 1
        start, bits = symbol_masks.get(symbol, (top, 0))
        matches = bits << (start - top) if start >= top else bits >> (top - start)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_zero >> 1 | horiz_pos))
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. The result is exact.

    Tries a narrow band first, which is enough for most near-duplicates, then falls back to a
    band wide enough for any alignment within ``max_edits``.
    """
    longer, shorter = sorted((left, right), key=len, reverse=True)
    max_slack = (max_edits - len(longer) + len(shorter)) // 2
    if max_slack < 0:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(longer, shorter)
        longer, shorter = longer[prefix_length:][::-1], shorter[prefix_length:][::-1]
    longer, shorter = longer.tolist(), shorter.tolist()
    slacks = sorted({min(_NARROW_BAND, max_slack), max_slack})
    return any(
        _is_within_banded_distance(longer, shorter, max_edits, slack)
        for slack in slacks
    )


def is_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max_length`` is at least ``similarity``."""
    return is_within_edit_distance(
        left, right, int(max_edit_distance(max(len(left), len(right)), similarity))
    )
