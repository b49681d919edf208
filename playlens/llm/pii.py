"""Detect and redact PII using boosted trees over candidate spans.

Well-formed emails, IP addresses, card numbers and international phone numbers are always flagged.
In addition, high-recall patterns generate overlapping candidate spans, which boosted trees score by
format and context. Candidates whose calibrated probability exceeds the threshold for their PII kind
are selected in descending order of probability.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm import pii_spans
from playlens.llm.boosting import BoostedTrees, fit_boosted_trees
from playlens.llm.logistic import fit_monotone_logistic, sigmoid
from playlens.llm.pii_examples import SPAN_TYPE
from playlens.llm.pii_spans import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    extract_span_features,
)
from playlens.llm.sampling import bounded_sample, collect_features
from playlens.llm.texts import map_texts
from playlens.storage.scratch import workspace

_DETECTED_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, chance: double>>"
_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with a calibration intercept and slope, and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        return sigmoid(
            self.calibration[0] + self.calibration[1] * self.trees.margins(features)
        )


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest probability threshold of at least 0.5 that meets the target precision."""
    for threshold in np.unique(
        np.append(probabilities[(probabilities > 0.5) & (labels == 0)], 0.5)
    ):
        accepted_labels = labels[probabilities > threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            break
    return float(threshold)


def fit_detector(
    labelled_docs: DataFrame, precision: float = 0.98, max_rows: int = 60_000
) -> PiiDetector:
    """Fit a detector on texts whose ``spans`` (``kind``, ``start``, ``end``) label all their PII.

    ``pii_examples.generate_synthetic_examples`` builds such texts from any corpus. At most
    ``max_rows`` candidates are sampled and split by text. About 75% train the trees; the holdout
    calibrates them and sets each kind's threshold for the target ``precision``. Without training
    examples, the detector adds no spans beyond the strict matches.
    """

    def featurize_candidates(texts):
        candidates_per_text = [
            [
                (span, list(map(float, extract_span_features(text, span))))
                for span in find_candidate_spans(text)
            ]
            for text in texts.to_pylist()
        ]
        return [candidates_per_text]

    keyed_docs = labelled_docs.select(
        F.xxhash64("text").alias("origin"),
        F.col("spans").cast(f"array<{SPAN_TYPE}>"),
        "text",
    )
    candidates_schema = (
        f"candidates array<struct<span: {SPAN_TYPE}, features: array<double>>>"
    )
    is_pii = F.coalesce(F.array_contains("spans", F.col("span")), F.lit(False))
    candidates = (
        map_texts(
            keyed_docs,
            featurize_candidates,
            candidates_schema,
            ["origin", "spans"],
            slice_bytes=1 << 16,
        )
        .select("origin", "spans", F.inline("candidates"))
        .select("origin", "span", "features", is_pii.cast("double").alias("label"))
    )
    num_features = len(extract_span_features("0", ("phone", 0, 1)))
    is_holdout = F.col("origin") % 4 == 0
    with workspace(labelled_docs.sparkSession) as materialize:
        sample = materialize(
            bounded_sample(materialize(candidates), max_rows, "origin", "span")
        )
        trees = fit_boosted_trees(
            *collect_features(sample.filter(~is_holdout), num_features)
        )
        features, labels = collect_features(sample.filter(is_holdout), num_features)
    calibration = fit_monotone_logistic(trees.margins(features), labels, penalty=1.0)
    probabilities = PiiDetector(trees, calibration, {}).chances(features)
    thresholds = {
        kind: _find_precision_threshold(
            probabilities[kind_indicator > 0], labels[kind_indicator > 0], precision
        )
        for kind, kind_indicator in zip(PII_KINDS, features.T)
    }
    return PiiDetector(trees, calibration, thresholds)


def _filter_candidates(
    texts: dict[int, str], detector: PiiDetector
) -> Iterator[tuple[int, Span, float]]:
    """Yield the row index, span and probability of each candidate above its threshold."""
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        features = np.array(
            [extract_span_features(texts[row], span) for row, span in batch], float
        )
        for (row, span), probability in zip(batch, detector.chances(features).tolist()):
            if probability > detector.thresholds[span[0]]:
                yield row, span, probability


def _chosen(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    """Return the strict matches plus the accepted candidates that cover additional text.

    Overlaps between candidates are resolved greedily, highest probability first.
    """
    spans = [(*span, True, 1.0) for span in pii_spans.find_strict_spans(text)]
    strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in spans:
        strict_mask[start:end] = True
    for (kind, start, end), probability in sorted(
        accepted, key=lambda candidate: (-candidate[1], candidate[0])
    ):
        if not candidate_mask[start:end].any():
            candidate_mask[start:end] = True
            if not strict_mask[start:end].all():
                spans.append((kind, start, end, False, probability))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:3]))


def _detect_spans(texts: pa.Array, detector: PiiDetector) -> list[list[tuple]]:
    prefilter_mask = pc.match_substring_regex(texts, pii_spans.PREFILTER_PATTERN)
    candidate_texts = dict(
        zip(
            pc.indices_nonzero(prefilter_mask).to_pylist(),
            texts.filter(prefilter_mask).to_pylist(),
        )
    )
    accepted_by_row = defaultdict(list)
    for row, span, probability in _filter_candidates(candidate_texts, detector):
        accepted_by_row[row].append((span, probability))
    spans_by_row = {
        row: _chosen(text, accepted_by_row[row])
        for row, text in candidate_texts.items()
    }
    return [spans_by_row.get(row, []) for row in range(len(texts))]


def detect_pii(
    docs: DataFrame, detector: PiiDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each full text, sorted by kind and start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag
    for strict format matches, and a probability in ``chance``. Strict matches of different kinds may
    overlap, and a model-detected span may extend a strict match. Null or empty texts have no spans.
    """
    return map_texts(
        docs,
        lambda texts: [_detect_spans(texts, detector)],
        f"spans {_DETECTED_SPANS_TYPE}",
        keep,
    )


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(
    docs: DataFrame, detector: PiiDetector, length: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder. Null
    texts and texts without PII are unchanged. For redacted texts, the column named by ``length``
    is updated to the new character count.
    """

    def redact_batch(texts):
        spans_per_text = _detect_spans(texts, detector)
        return [
            [
                _redact_text(t.as_py(), spans) if spans else None
                for t, spans in zip(texts, spans_per_text)
            ]
        ]

    rows = docs.select(F.struct("*").alias("row"), "text")
    redacted_rows = map_texts(rows, redact_batch, "redacted string", ["row"])
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length in docs.columns:
        row = row.withField(
            length, F.coalesce(F.length("redacted"), F.col("row")[length])
        )
    return redacted_rows.select(row.alias("row")).select("row.*")
