"""Normalization of obfuscated spellings used to evade word filters."""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps digits, symbols and Cyrillic or Greek letters to the Latin letters they resemble.
_HOMOGLYPH_TABLE = str.maketrans(
    {
        **{
            "0": "o",
            "1": "i",
            "3": "e",
            "4": "a",
            "5": "s",
            "7": "t",
            "@": "a",
            "$": "s",
        },
        **{
            "а": "a",
            "е": "e",
            "і": "i",
            "о": "o",
            "р": "p",
            "с": "c",
            "у": "y",
            "х": "x",
        },
        **{"α": "a", "ι": "i", "ο": "o"},
    }
)
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1{2,}")
# An obfuscated word contains some form of Latin letter, plus either a letter repeated 3+ times or
# a character that is not a plain Latin letter. Both checks run in Arrow so few words reach Python.
_LATIN_CHAR_PATTERN = r"[\p{Latin}\x{1D400}-\x{1D6A3}]"
_OBFUSCATION_PATTERN = "|".join(
    [r"[^a-zß-ž]", *(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz")]
)


def is_mask_char(char: str) -> bool:
    """Return whether ``char`` counts as part of a word when it appears between two letters."""
    return char in "@$*" or unicodedata.category(char) == "Cf"


def _normalize_word(word: str) -> str:
    visible = "".join(char for char in word if unicodedata.category(char) != "Cf")
    normalized = unicodedata.normalize("NFKC", visible).lower()
    return _REPEATED_LETTER_PATTERN.sub(r"\1", normalized.translate(_HOMOGLYPH_TABLE))


def deobfuscate_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the indices and normalized forms of the lowercase words that may be obfuscated.

    Removes invisible characters, maps full-width, bold and homoglyph characters to plain letters,
    and collapses runs of 3+ identical letters to one. Numbers and non-Latin words are skipped.
    """
    is_candidate = pc.and_(
        *(
            pc.match_substring_regex(words, pattern)
            for pattern in (_LATIN_CHAR_PATTERN, _OBFUSCATION_PATTERN)
        )
    )
    normalized = [
        _normalize_word(word) for word in words.filter(is_candidate).to_pylist()
    ]
    return np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)), pa.array(
        normalized, pa.string()
    )
