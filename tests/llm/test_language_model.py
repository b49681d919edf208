import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens.llm import language_model, queries
from playlens.llm.language_model import fit_mixture_weights, score_corpus
from playlens.llm.ngram_counts import dense_ranks
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_null_safe, make_text, table

ROWS = EDGE_CASE_DOCUMENTS + [
    (i, make_text(i % 70, i % 40).title() + " The END") for i in range(10, 400)
]
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def trigrams(text):
    """Return the token trigrams of ``text``, using None for start padding and the end token."""
    tokens = [
        None,
        None,
        *re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)),
        None,
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def compute_reference_scores(rows, weights):
    ngram_counts = Counter()
    context_counts = Counter()
    for ngram in (
        g for i, text in rows if i is not None and i % 7 for g in trigrams(text)
    ):
        ngram_counts.update(ngram[start:] for start in range(3))
        context_counts.update(ngram[start:2] for start in range(3))
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_probability(ngram):
        suffixes = [
            ngram[start:] for start in (2, 1, 0) if context_counts[ngram[start:2]]
        ]
        count_bucket = context_counts[suffixes[-1][:-1]].bit_length() * (
            len(suffixes) > 1
        )
        estimates = [
            1 / (vocab_size + 1),
            *(ngram_counts[g] / context_counts[g[:-1]] for g in suffixes),
        ]
        bucket_weights = weights[64 * len(suffixes) + count_bucket][: len(estimates)]
        assert abs(bucket_weights.sum() - 1) < 1e-9
        return bucket_weights @ estimates

    for doc_id, text in rows:
        unigram_counts = [ngram_counts[ngram[2:]] for ngram in trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(math.log10(compute_probability(ngram)) for ngram in trigrams(text))
        yield doc_id, len(unigram_counts), np.count_nonzero(
            unigram_counts
        ), total_tokens, base_score, score


def test_scores_match_reference_regardless_of_task_size(spark, monkeypatch):
    original_fit = language_model._bucket_weights
    fitted_weights = []

    def capture_weights(*args):
        fitted_weights.append(original_fit(*args))
        return fitted_weights[-1]

    monkeypatch.setattr(language_model, "_bucket_weights", capture_weights)
    docs_df = table(spark, ROWS)
    is_train = F.col("doc_id") % 7 != 0
    unsharded = sort_null_safe(score_corpus(docs_df, is_train).collect())
    sharded = sort_null_safe(
        score_corpus(docs_df, is_train, block_bytes=3000, shard_tokens=2000).collect()
    )
    expected = [
        pytest.approx(row)
        for row in sort_null_safe(compute_reference_scores(ROWS, fitted_weights[0]))
    ]
    assert unsharded == expected and sharded == expected


def test_handles_block_with_no_ngram_lookups_in_a_pass(spark):
    docs_df = table(spark, [(1, None), (2, "a a a a a a a a"), (3, "b")])
    expected = sort_null_safe(score_corpus(docs_df, F.lit(True)).collect())
    sharded_df = score_corpus(docs_df, F.lit(True), block_bytes=1, shard_tokens=2)
    assert sort_null_safe(sharded_df.collect()) == [
        pytest.approx(row) for row in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_dense_ranks_distinguishes_hashes_differing_only_in_low_bits(hashes):
    ranks = dense_ranks(np.array(hashes, np.uint64))
    assert ranks.tolist() == [sorted(set(hashes)).index(value) for value in hashes]


def test_expectation_maximisation_recovers_true_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    true_weights = np.array([[0.25, 0.75], [0.9, 0.1]])
    event_counts = 1e6 * (true_weights @ components.T).ravel()
    groups = np.repeat([0, 1], 3)
    probabilities = np.tile(components, (2, 1))
    fitted_weights = fit_mixture_weights(
        groups, event_counts, probabilities, np.ones((3, 2))
    )
    assert fitted_weights == pytest.approx(np.r_[true_weights, [[0.5, 0.5]]], abs=1e-3)


def test_weights_are_fitted_on_held_out_counts(spark):
    """Words are sampled independently, so overweighting trigrams would sharply lower held-out likelihood."""
    docs_df = table(spark, [(i, make_text(i, 100)) for i in range(300)])
    held_out_pdf = (
        score_corpus(docs_df, F.col("doc_id") >= 30).where("doc_id < 30").toPandas()
    )
    assert held_out_pdf.score.sum() / held_out_pdf.base_score.sum() < 1.01


@pytest.mark.parametrize("order", [1, 2])
def test_word_order_affects_bigram_but_not_unigram_scores(spark, order):
    docs_df = table(spark, [(i, "a b c d" if i else "d c b a") for i in range(60)])
    reversed_row, forward_row, *_ = sort_null_safe(
        score_corpus(docs_df, F.col("doc_id") > 1, order).collect()
    )
    assert (reversed_row[-1] < forward_row[-1] - 1) == (order == 2)


def test_handles_empty_training_set_and_empty_corpus(spark):
    scores_df = score_corpus(table(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert sort_null_safe(scores_df.collect()) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]
    assert score_corpus(table(spark, []), F.lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_pdf = (
        queries.language_model_scores(spark, data_dir).where("held_out").toPandas()
    )
    assert held_out_pdf.base_score.sum() * 0.9 < held_out_pdf.score.sum() < 0
