"""Match lexicon terms in texts and estimate from their context whether each use is abusive."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.disguises import is_mask_char
from playlens.llm.lexicon import Lexicon
from playlens.llm.logistic import sigmoid
from playlens.llm.ragged import from_binary, to_binary
from playlens.llm.texts import Words, code_points, map_characters

FEATURE_NAMES = (
    "abuse",
    "abuse_per_hundred_words",
    "abuse_in_worst_window",
    "quotation",
)
_OTHER, _WORD, _MASK, _QUOTE, _SPACE = range(5)


@dataclass(frozen=True)
class ContextConfig:
    """Log-odds that a term is abusive, adjusted by cues within ``window`` words on either side."""

    window: int = 8
    plain: float = 3.0
    quoted: float = -4.5
    reported: float = -3.5
    addressed: float = 1.0
    # Cue words for reporting or discussing speech, and for addressing the reader.
    reporting: tuple[str, ...] = (
        *(
            "said",
            "says",
            "called",
            "calling",
            "wrote",
            "quote",
            "quoted",
            "shouted",
            "reported",
        ),
        *("word", "words", "term", "slur", "insult"),
        *(
            "sagte",
            "nannte",
            "wort",
            "dit",
            "traité",
            "mot",
            "dijo",
            "llamó",
            "palabra",
        ),
    )
    addressing: tuple[str, ...] = (
        "you",
        "your",
        "yourself",
        "dich",
        "bist",
        "toi",
        "vous",
        "eres",
    )


def _classify_char(char: str) -> int:
    if unicodedata.category(char)[0] in "LMN":
        return _WORD
    if is_mask_char(char):
        return _MASK
    return _QUOTE if char in "\"'`“”„‘’«»" else _SPACE if char.isspace() else _OTHER


class Tokens:
    """Lowercase alphanumeric tokens and quotation mark positions for a batch of texts.

    A single mask or invisible character between two letters, as in ``f*ol``, does not split a token.
    """

    def __init__(self, texts: pa.Array):
        padded_texts = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        codes, offsets = code_points(padded_texts)
        char_classes = map_characters(codes, _classify_char, np.int8)
        is_word_char = char_classes == _WORD
        mask_indices = np.flatnonzero(char_classes == _MASK)
        is_word_char[mask_indices] = (
            is_word_char[mask_indices - 1] & is_word_char[mask_indices + 1]
        )
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        utf8_bytes, _ = from_binary(padded_texts, np.uint8)
        byte_boundaries = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)[boundaries]
        runs = to_binary(utf8_bytes, np.append(byte_boundaries, len(utf8_bytes)))
        token_starts = np.ascontiguousarray(boundaries[::2])
        words = runs.take(np.arange(0, len(runs), 2)).view(pa.string())
        self.words = Words.of(words, np.searchsorted(token_starts, offsets))
        quote_indices = np.flatnonzero(char_classes == _QUOTE)
        is_opening = is_word_char[quote_indices + 1] & ~is_word_char[quote_indices - 1]
        is_closing = ~is_word_char[quote_indices + 1] & (
            char_classes[quote_indices - 1] != _SPACE
        )
        # Store each quote as the number of tokens before it. The two sentinels enclose nothing.
        quote_positions = np.searchsorted(
            token_starts, quote_indices[is_opening | is_closing]
        )
        self._marks = np.concatenate([[-1], quote_positions, [len(token_starts) + 1]])
        self._opens = np.concatenate(
            [[False], is_opening[is_opening | is_closing], [True]]
        )

    def quoted(
        self, positions: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return whether each token is enclosed in quotes within its ``[start, stop)`` window."""
        next_quote = np.searchsorted(self._marks, positions, "right")
        is_enclosed = self._opens[next_quote - 1] & ~self._opens[next_quote]
        return (
            is_enclosed
            & (self._marks[next_quote - 1] >= start)
            & (self._marks[next_quote] <= stop)
        )

    def any_of(
        self, cues: tuple[str, ...], start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return whether each ``[start, stop)`` token window contains any of ``cues``."""
        is_cue = pc.is_in(self.words.distinct, pa.array(cues, pa.string()))
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[self.words.codes]
        )
        return np.searchsorted(cue_positions, stop) > np.searchsorted(
            cue_positions, start
        )


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, context: ContextConfig
) -> np.ndarray:
    """Return one row of log-scaled ``FEATURE_NAMES`` values per text, all 0 if no term matches."""
    tokens = Tokens(texts)
    offsets = tokens.words.offsets
    weights = lexicon.match(tokens.words.distinct)[tokens.words.codes]
    match_positions = np.flatnonzero(weights)
    text_indices = np.searchsorted(offsets, match_positions, "right") - 1
    start = np.maximum(match_positions - context.window, offsets[text_indices])
    stop = np.minimum(match_positions + context.window + 1, offsets[text_indices + 1])
    abuse_probs = sigmoid(
        context.plain
        + context.quoted * tokens.quoted(match_positions, start, stop)
        + context.reported * tokens.any_of(context.reporting, start, stop)
        + context.addressed * tokens.any_of(context.addressing, start, stop)
    )
    abuse_scores = weights[match_positions] * abuse_probs
    prefix_sums = np.append(0, np.cumsum(abuse_scores))
    max_window_abuse = np.zeros(len(texts))
    window_abuse = (
        prefix_sums[np.searchsorted(match_positions, stop)]
        - prefix_sums[np.searchsorted(match_positions, start)]
    )
    np.maximum.at(max_window_abuse, text_indices, window_abuse)
    total_abuse = np.bincount(text_indices, abuse_scores, len(texts))
    quotation = np.bincount(
        text_indices, weights[match_positions] - abuse_scores, len(texts)
    )
    density = 100 * total_abuse / np.maximum(np.diff(offsets), 1)
    return np.log1p(
        np.column_stack([total_abuse, density, max_window_abuse, quotation])
    )
