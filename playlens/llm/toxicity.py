"""Document-level toxicity scoring with fuzzy, context-aware lexicon matching."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playlens.functions.vectors import from_matrix
from playlens.llm.lexicon import Lexicon
from playlens.llm.logistic import fit_monotone_logistic, sigmoid
from playlens.llm.sampling import collect_features, sample_labelled_docs
from playlens.llm.texts import map_texts
from playlens.llm.toxic_context import (
    FEATURE_NAMES,
    ContextConfig,
    extract_toxicity_features,
)
from playlens.llm.toxic_terms import learn_lexicon
from playlens.storage.scratch import workspace

# Bytes of text per batch. Each distinct word is matched once per batch.
_MATCH_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context settings and logistic regression weights (intercept first)."""

    lexicon: Lexicon
    context: ContextConfig
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Iterable[str] = (),
    context: ContextConfig = ContextConfig(),
    max_rows: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents with a ``label`` (1 is toxic) in ``labels``.

    The lexicon contains the supplied ``terms`` and at most ``max_terms`` learned ones. If there
    are no labelled documents, the model scores every text 0.5.
    """
    with workspace(docs.sparkSession) as store:
        sample = store(sample_labelled_docs(docs, labels, max_rows))
        lexicon = learn_lexicon(
            sample, {term.lower(): 1.0 for term in terms}, max_terms
        )
        features_df = map_texts(
            sample,
            lambda texts: [
                from_matrix(extract_toxicity_features(texts, lexicon, context))
            ],
            "features array<double>",
            ["label"],
            _MATCH_BATCH_BYTES,
        )
        features, targets = collect_features(features_df, len(FEATURE_NAMES))
    return ToxicityModel(
        lexicon, context, fit_monotone_logistic(features, targets, penalty=0.1)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, and two supporting features.

    Each matched term's weight is split by context and summed into ``abuse`` and ``quotation``.
    Null or empty text has no matches, so it gets the model's lowest score.
    """

    def score_batch(texts):
        features = extract_toxicity_features(texts, model.lexicon, model.context)
        totals = [
            np.expm1(features[:, FEATURE_NAMES.index(name)])
            for name in ("abuse", "quotation")
        ]
        return sigmoid(model.weights[0] + features @ model.weights[1:]), *totals

    output_schema = "score double, abuse double, quotation double"
    return map_texts(docs, score_batch, output_schema, keep, _MATCH_BATCH_BYTES)
