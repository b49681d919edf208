"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens.llm import pii, pii_spans, queries
from playlens.llm.boosting import fit_boosted_trees
from playlens.llm.pii_examples import (
    generate_synthetic_example,
    generate_synthetic_examples,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_null_safe, make_text, table

FRAGMENTS = [*"aé_@.- +(0", "25", "256", "b.c", "1.2", "4111", "1111"]
FRAGMENT_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=25
).map("".join)


def find_reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        terms = (
            n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(digits[::-1])
        )
        return sum(terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(
        generate_synthetic_examples(table(spark, EDGE_CASE_DOCUMENTS))
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(FRAGMENT_TEXTS)
def test_strict_spans_match_reference_patterns(text):
    assert pii_spans.find_strict_spans(text) == find_reference_pii_spans(text)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["ab", " ", ".", " at ", "[at]", " dot ", "(dot)", "AKIA" * 5])
    )
)
def test_prefilter_matches_every_text_with_candidate_spans(parts):
    if any(pii_spans.find_candidate_spans(text := "".join(parts))):
        assert pc.match_substring_regex(
            pa.scalar(text), pii_spans.PREFILTER_PATTERN
        ).as_py()


@pytest.mark.parametrize(
    "unit", [*"a7= ", "1.", "a@", "+1 ", "a.", "a:", "A1", " at ", ":."]
)
def test_span_search_is_not_quadratic_on_adversarial_input(unit):
    text = "+1" + unit * (60_000 // len(unit)) + "@"
    start_time = time.process_time()
    assert len(
        [*pii_spans.find_strict_spans(text), *pii_spans.find_candidate_spans(text)]
    ) < len(text)
    assert time.process_time() - start_time < 2


def test_boosted_trees_generalise():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = ((features**2).sum(axis=1) < 0.8).astype(float)
    model = fit_boosted_trees(features[:3000], labels[:3000])
    assert ((model.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.93


REDACTIONS = {
    "mail 😀 jo.do@example.com now": "mail 😀 [EMAIL] now",
    "ask josé.90@example.org first": "ask [EMAIL] first",
    "write to jo [at] example [dot] com today": "write to [EMAIL] today",
    "we rang (415) 555-0132 twice": "we rang [PHONE] twice",
    "my phone: 4155550132 thanks": "my phone: [PHONE] thanks",
    "both +1 (269) 555-3296 4111111111111111 leaked": "both [PHONE] [CARD] leaked",
    "seen from 2001:db8:85a3::370 and 192.0.2.17.": "seen from [IP] and [IP].",
    "pay DE89370400440532013000 soon": "pay [IBAN] soon",
    "her ssn is 123-45-6789 sadly": "her ssn is [SSN] sadly",
    'set token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6" here': 'set token = "[SECRET]" here',
}
NON_PII_TEXTS = [
    "my order: 4155550132 thanks",
    "see commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb6 here",
    "born on 1984-03-12 at 12:30:45 in the years 1980-2010",
    "it cost 1 250 000 000 under Version 2.0. of 4111111111111112 items",
    "look at example.com or Note: something else",
]


def test_redacts_pii_based_on_format_and_context(spark, detector):
    rows = [*enumerate([*REDACTIONS, *NON_PII_TEXTS], 100), *EDGE_CASE_DOCUMENTS]
    rows.append((99, make_text(1, 50_000) + " we rang (415) 555-0132 twice"))
    docs_df = table(spark, rows).withColumn("n_chars", F.lit(-1))
    redacted_df = pii.redact(docs_df, detector, length="n_chars")
    redactions = REDACTIONS | {
        rows[-1][1]: rows[-1][1].replace("(415) 555-0132", "[PHONE]")
    }
    expected = [
        (i, redactions.get(t, t), len(redactions[t]) if t in redactions else -1)
        for i, t in rows
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert sort_null_safe(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_null_safe(expected)


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = [
        generate_synthetic_example(make_text(seed), seed) for seed in range(600)
    ]
    true_spans = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    docs_df = table(spark, [(i, example["text"]) for i, example in enumerate(examples)])
    spans = (
        pii.detect_pii(docs_df, detector).select("doc_id", F.inline("spans")).collect()
    )
    model_results = [
        (span[:4] in true_spans, span.chance) for span in spans if not span.certain
    ]
    assert len(true_spans & {span[:4] for span in spans}) > 0.93 * len(true_spans)
    precision, confidence = np.mean(model_results, axis=0)
    assert precision > 0.95 and abs(precision - confidence) < 0.05


def test_untrained_detector_finds_only_strict_spans(spark):
    untrained_detector = pii.fit_detector(generate_synthetic_examples(table(spark, [])))
    assert pii.detect_pii(table(spark, []), untrained_detector).collect() == []
    detected_df = pii.detect_pii(
        table(spark, [(1, "a@b.c (415) 555-0132")]), untrained_detector
    )
    assert detected_df.first().spans == [("email", 0, 5, True, 1.0)]


def test_pii_query_includes_all_strict_spans(spark, data_dir, detector, monkeypatch):
    monkeypatch.setattr(pii, "fit_detector", lambda examples_df: detector)
    docs_df = queries.read(spark, data_dir, "documents")
    for row in (
        queries.personal_data_spans(spark, data_dir).join(docs_df, "doc_id").collect()
    ):
        strict_spans = [
            ":".join(map(str, span)) for span in find_reference_pii_spans(row.text)
        ]
        counts = [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in pii_spans.PII_KINDS[:4]
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(strict_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in strict_spans
        ] == strict_spans
