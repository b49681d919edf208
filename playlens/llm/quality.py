"""Score document quality with an additive model over language-agnostic text statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playlens.functions.vectors import from_matrix
from playlens.llm.additive import AdditiveModel, fit_additive_model
from playlens.llm.ragged import offsets_to_row_indices, row_sums
from playlens.llm.sampling import collect_features, sample_labelled_docs
from playlens.llm.texts import Words, code_points, map_characters, map_texts, splitmix64

_CHARACTER_KINDS = {
    "capitals": str.isupper,
    "other_letters": str.isalpha,
    "digits": str.isnumeric,
    "white_space": str.isspace,
    "punctuation": ".,;:?'\"()-".__contains__,
    "symbols": bool,
}
# Names for the columns of ``compute_text_statistics`` and the ``features`` of a model's terms.
STATISTICS = (
    *_CHARACTER_KINDS,
    "words",
    "word_length",
    "short_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_triples",
    "words_per_line",
    "distinct_lines",
)


def _count_distinct_and_max_frequency(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and maximum frequency for each row of 32-bit codes."""
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | codes, return_counts=True
    )
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    codes, offsets = code_points(texts)
    predicates = list(_CHARACTER_KINDS.values())
    kinds = map_characters(
        codes,
        lambda char: [predicate(char) for predicate in predicates].index(True),
        np.int8,
    )
    counts = [
        row_sums(kinds == kind, offsets, np.int32) for kind in range(len(predicates))
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)


def _lag_within_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one position within each row, filling the first position with 0."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text; most are character, word or line ratios."""
    words = Words.between_white_space(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    word_count = np.diff(words.offsets)
    line_count = np.maximum(np.diff(lines.offsets), 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    hashes = words.hashes()[words.codes]
    prev_hashes = _lag_within_rows(hashes, words.offsets)
    trigram_hashes = splitmix64(
        hashes
        + splitmix64(
            prev_hashes + splitmix64(_lag_within_rows(prev_hashes, words.offsets))
        )
    )
    word_totals = [
        row_sums(word_lengths, words.offsets),
        row_sums(is_alpha & (word_lengths <= 3), words.offsets),
        row_sums(is_alpha, words.offsets),
        *_count_distinct_and_max_frequency(words.codes, words.offsets),
        row_sums(hashes == prev_hashes, words.offsets),
        _count_distinct_and_max_frequency(
            trigram_hashes.astype(np.uint32), words.offsets
        )[0],
    ]
    return np.column_stack(
        [
            *_compute_character_ratios(texts),
            word_count,
            *np.array(word_totals) / np.maximum(word_count, 1),
            word_count / line_count,
            _count_distinct_and_max_frequency(lines.codes, lines.offsets)[0]
            / line_count,
        ]
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> AdditiveModel:
    """Fit a quality model on up to ``max_rows`` documents with a ``label`` (1 = good) in ``labels``.

    With no labelled documents, the model predicts 0.5 for every text that contains words.
    """
    training_data = map_texts(
        sample_labelled_docs(docs, labels, max_rows),
        lambda texts: [from_matrix(compute_text_statistics(texts))],
        "features array<double>",
        ["label"],
    )
    return fit_additive_model(*collect_features(training_data, len(STATISTICS)))


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality; 0 if null or blank."""

    def score_batch(texts):
        statistics = compute_text_statistics(texts)
        return [
            model.predict(statistics) * (statistics[:, STATISTICS.index("words")] > 0)
        ]

    return map_texts(docs, score_batch, "score double", keep)
