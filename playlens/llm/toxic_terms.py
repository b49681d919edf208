"""Learn a lexicon of the words and stems that are strongly overrepresented in toxic documents."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix
from playlens.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from playlens.llm.order_minhash import sketch
from playlens.llm.ragged import offsets_to_row_indices
from playlens.llm.texts import map_texts, rebatch_by_bytes, text_or_empty
from playlens.llm.toxic_context import Tokens
from playlens.storage.scratch import workspace

# Minimum ratio of a term's relative frequency in toxic documents to that in clean documents.
_MIN_RATIO = 20
_STEM_LENGTHS = range(3, 9)
_COUNT_BATCH_BYTES = 4 << 20


def _compute_document_weights(sample: DataFrame) -> DataFrame:
    """Weight each document by the inverse of its estimated near-duplicate count.

    Otherwise every word in a heavily duplicated toxic document would look toxic.
    """
    sketches = map_texts(
        sample,
        lambda texts: [from_matrix(sketch(texts, 3, 1, 5))],
        "keys array<long>",
        ["doc_id"],
    )
    postings = sketches.select("doc_id", F.explode("keys").alias("key"))
    bucket_sizes = F.sort_array(F.collect_list("count"), asc=False)
    postings_with_counts = postings.join(postings.groupBy("key").count(), "key")
    return postings_with_counts.groupBy("doc_id").agg(
        (1 / bucket_sizes[1]).alias("weight")
    )


def _compute_word_frequencies(sample: DataFrame) -> DataFrame:
    """Return the weighted ``toxic`` and ``clean`` document frequencies of each word (``term``)."""

    def count_terms(batches):
        for batch in rebatch_by_bytes(batches, _COUNT_BATCH_BYTES):
            words = Tokens(batch["text"]).words
            doc_term_keys, _ = np.unique(
                offsets_to_row_indices(words.offsets) << 32 | words.codes,
                return_counts=True,
            )
            columns = {"term": words.distinct}
            for name in ("toxic", "clean"):
                frequencies = np.bincount(
                    doc_term_keys & 0xFFFFFFFF,
                    batch[name].to_numpy()[doc_term_keys >> 32],
                )
                columns[name] = pa.array(frequencies, pa.float64())
            yield pa.record_batch(columns)

    weighted_docs = sample.join(
        F.broadcast(_compute_document_weights(sample)), "doc_id"
    ).select(
        (F.col("weight") * F.col("label")).alias("toxic"),
        (F.col("weight") * (1 - F.col("label"))).alias("clean"),
        text_or_empty().alias("text"),
    )
    return _sum_by_term(
        weighted_docs.mapInArrow(count_terms, "term string, toxic double, clean double")
    )


def _sum_by_term(term_freqs: DataFrame) -> DataFrame:
    return term_freqs.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _compute_stem_frequencies(word_freqs: DataFrame) -> DataFrame:
    stems = [
        F.when(
            F.length("term") >= n,
            F.concat(F.substring("term", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    ]
    return _sum_by_term(
        word_freqs.withColumn("term", F.explode(F.array(*stems))).dropna()
    )


def _prune_redundant_stems(
    candidates: Sequence[Row], prior_odds: float
) -> dict[str, float]:
    """Return weights for words, and for stems that still qualify without longer terms' counts."""
    term_weights = {}
    covered_counts = defaultdict(lambda: np.zeros(2))
    by_specificity = sorted(
        candidates, key=lambda row: (row.term.endswith(STEM_WILDCARD), -len(row.term))
    )
    for term, *counts in by_specificity:
        toxic, clean = residual = np.maximum(np.array(counts) - covered_counts[term], 0)
        if toxic >= max(2, _MIN_RATIO * prior_odds * clean):
            term_weights[term] = toxic / (toxic + _MIN_RATIO * prior_odds * clean)
            for n in _STEM_LENGTHS:
                covered_counts[term[:n] + STEM_WILDCARD] += residual * (
                    n <= len(term.removesuffix(STEM_WILDCARD))
                )
    return term_weights


def learn_lexicon(
    sample: DataFrame, seed_terms: Mapping[str, float], max_terms: int
) -> Lexicon:
    """Extend ``seed_terms`` with up to ``max_terms`` terms learned from a bounded, labelled sample.

    A term is learned if its association with toxic documents is significant after adjusting for
    vocabulary size. Words that match a term but are used in clean documents are allowlisted, up to
    the ``10 * max_terms`` most frequent.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    with workspace(sample.sparkSession) as store:
        word_freqs = store(_compute_word_frequencies(sample))
        vocab_size, total_toxic, total_clean = word_freqs.agg(
            F.count("*"), F.sum(toxic), F.sum(clean)
        ).first()
        if not total_toxic or not total_clean:
            return Lexicon(seed_terms)
        prior_odds = total_toxic / total_clean
        meets_min_ratio = toxic >= _MIN_RATIO * prior_odds * clean
        log_likelihood_ratio = sum(
            observed
            * F.log(
                F.greatest(observed / (toxic + clean), F.lit(1e-300)) / expected_rate
            )
            for observed, expected_rate in (
                (toxic, prior_odds / (1 + prior_odds)),
                (clean, 1 / (1 + prior_odds)),
            )
        )
        candidates = (
            word_freqs.filter(F.length("term") <= MAX_TERM_LENGTH)
            .union(_compute_stem_frequencies(word_freqs))
            .filter(
                meets_min_ratio & (log_likelihood_ratio >= math.log(vocab_size) - 2)
            )
            .orderBy(F.round(log_likelihood_ratio, 6).desc(), "term")
            .limit(max_terms)
        )
        candidate_lexicon = Lexicon(
            _prune_redundant_stems(candidates.collect(), prior_odds) | dict(seed_terms)
        )
        scored_words = map_texts(
            word_freqs.filter(~meets_min_ratio),
            lambda terms: [candidate_lexicon.match(terms)],
            "weight double",
            ["term", "clean"],
            text=F.col("term"),
        )
        false_positives = scored_words.filter(F.col("weight") > 0).orderBy(
            F.round(clean, 6).desc(), "term"
        )
        allowlist = {
            row.term for row in false_positives.limit(10 * max_terms).collect()
        }
    return Lexicon(candidate_lexicon.terms, allowlist - seed_terms.keys())
