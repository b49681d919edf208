"""Pre-tokenization: split texts into the words that byte-level BPE encodes separately."""

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from playlens.llm.ragged import (
    slice_by_size,
    from_binary,
    lengths_to_offsets,
    row_sums,
    to_binary,
)
from playlens.llm.texts import SLICE_BYTES, Words, code_points, map_characters

# Words are the matches of this pattern. Matching uses vectorised array operations, which are
# several times faster than a regex engine.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHARACTER_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    """Return each character's index in ``_CHARACTER_CLASS_PATTERNS``.

    Uses the tokenizer libraries' Unicode version rather than Python's.
    """
    removers = [
        Replace(Regex(pattern), "").normalize_str
        for pattern in _CHARACTER_CLASS_PATTERNS
    ]
    return map_characters(
        codes,
        lambda char: next(i for i, remove in enumerate(removers) if not remove(char)),
        np.uint8,
    )


def _find_word_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a match of ``PATTERN``."""
    classes = _classify_characters(codes)
    is_whitespace = classes == 0
    is_text_start = np.zeros(len(codes) + 1, bool)
    is_text_start[offsets] = True
    starts = is_text_start.copy()
    # A word starts where the character class changes, and includes one leading space.
    starts[1:-1] |= (classes[1:] != classes[:-1]) & (codes[:-1] != ord(" "))
    # Split a whitespace run before its last character unless the run ends the text.
    starts[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    apostrophes = np.flatnonzero(starts[:-1] & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[codes[matches + step] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts[:-1]


def split_words(texts: pa.Array) -> Words:
    """Split each text into the matches of ``PATTERN``, as bytes. The split is lossless."""
    data, offsets = from_binary(texts, np.uint8)
    bounds = []
    for rows in slice_by_size(np.diff(offsets), SLICE_BYTES):
        byte_start = offsets[rows.start]
        byte_stop = offsets[rows.stop]
        starts = (data[byte_start:byte_stop] & 0xC0) != 0x80
        starts[starts.copy()] = _find_word_starts(*code_points(texts[rows]))
        bounds.append((np.flatnonzero(starts) + byte_start).astype(np.int32))
    bounds = np.concatenate([*bounds, offsets[-1:].astype(np.int32)])
    return Words.of(
        to_binary(data, bounds), np.searchsorted(bounds, offsets.astype(np.int32))
    )


def assemble_token_ids(words: Words, word_token_ids: pa.BinaryArray) -> pa.BinaryArray:
    """Assemble each text's token ids from the token ids of each distinct word."""
    token_counts = np.diff(from_binary(word_token_ids, TOKEN_DTYPE)[1]).astype(np.int32)
    lengths = row_sums(token_counts.take(words.codes), words.offsets, np.int64)
    data = word_token_ids.take(words.codes).buffers()[2]
    return to_binary(
        np.frombuffer(data, TOKEN_DTYPE, lengths.sum()), lengths_to_offsets(lengths)
    )
