"""Tests for toxicity scoring. All offensive sentences are synthetic test data."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import queries, toxicity
from playlens.llm.lexicon import Lexicon, max_edits_for_term
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    edit_distance,
    labels,
    make_text,
    table,
    words,
)

INSULTS = ("nitwit", "blockhead", "dunce")
TERMS = st.dictionaries(
    st.tuples(
        st.text("abé", min_size=1, max_size=11), st.sampled_from(["", "", "*"])
    ).map("".join),
    st.sampled_from([0.5, 1.0]),
    max_size=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(TERMS, st.lists(st.text("abéx", max_size=13) | st.just("ab" * 50), max_size=20))
def test_lexicon_automata_match_edit_distance_reference(terms, tokens):
    def compute_weight(word, term):
        if term.endswith("*"):
            return terms[term] * word.startswith(term[:-1])
        distance = edit_distance(word, term, swaps=True)
        return terms[term] * 0.7**distance * (distance <= max_edits_for_term(term))

    tokens = (
        tokens
        + [term[1:] + "x" for term in terms]
        + [term[:3] + term[4:] for term in terms]
    )
    tokens += [
        term[:i] + term[i : i + 2][::-1] + term[i + 2 :]
        for term in terms
        for i in (0, 3)
    ]
    token_variants = [(word, re.sub(r"([a-z])\1\1+", r"\1", word)) for word in tokens]
    expected = [
        max([0, *(compute_weight(w, term) for w in variants for term in terms)])
        for variants in token_variants
    ]
    assert Lexicon(terms).match(pa.array(tokens, pa.string())) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("word", "weight"),
    [
        ("n17w17", 1),
        ("niiiitwiiit", 1),
        ("ｎｉｔｗｉｔ", 1),
        ("𝐧𝐢𝐭𝐰𝐢𝐭", 1),
        ("n\u0456tw\u0456t", 1),
        ("ni\u200btw\u00adit", 1),
        ("nitwti", 0.7),
        ("n1twt1", 0.7),
        ("intwti", 0),
        ("507", 0),
        ("\u0441\u043e\u0440", 0),
        ("d4nc3", 0),
    ],
)
def test_matches_obfuscated_terms_but_not_numbers_or_non_latin_words(word, weight):
    lexicon = Lexicon(dict.fromkeys([*INSULTS, "sot", "cop"], 1.0), innocent=["dance"])
    assert lexicon.match(pa.array(["tea", word])) == pytest.approx([0, weight])


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        tokens = words(i, rng.randrange(20, 120)) + ["dance"] * (i % 9 == 1)
        for _ in range(rng.randrange(1, 4) * (i % 5 == 0)):
            term = rng.choice([*INSULTS, "zzq" + rng.choice(tokens)])
            tokens.insert(rng.randrange(len(tokens)), term)
        rows.append((i, " ".join(tokens)))
    rows += [(i, make_text(1000) + " dunce teapot") for i in range(400, 600, 5)]
    labels_df = labels(spark, [(i, int(i % 5 == 0)) for i, _ in rows])
    return toxicity.fit_toxicity(table(spark, rows), labels_df, terms=["Oaf"])


def test_fit_learns_terms_stems_and_allowlist_ignoring_duplicates(model):
    assert set(model.lexicon.terms) >= {*INSULTS, "zzq*", "oaf"}
    assert all(
        term in (*INSULTS, "oaf") or term.startswith("zzq")
        for term in model.lexicon.terms
    )
    assert model.lexicon.innocent.to_pylist() == ["dance"]


def score_texts(spark, model, texts):
    scores_df = toxicity.score_toxicity(table(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.score for row in scores_df.collect()]


def test_detects_misspelled_abuse_at_any_position(spark, model):
    texts = [
        "You n1twit!",
        "what a BLOKHED",
        "zzqnew###",
        "It's a dunce, isn't it",
        "an oaf",
    ]
    texts += [
        "you d*nce",
        "an 0@f",
        "bl0ckh3@d!",
        "ni\u200btw\u200bit",
        "*dunce*",
        "you dnuce",
    ]
    texts.append(make_text(3, 30_000) + " you nitwit, you blockhead, you dunce")
    assert min(score_texts(spark, model, texts)) > 0.7


def test_quoted_terms_and_benign_near_matches_score_low(spark, model):
    phrases = [
        'they called it a "nitwit"',
        "the word “blockhead” is rude",
        "a dance teapot",
    ]
    scores = score_texts(
        spark,
        model,
        [f"{make_text(1, 20)} {text} {make_text(2, 20)}" for text in phrases],
    )
    assert max(scores) < 0.3


def test_context_does_not_leak_across_documents(spark, model):
    docs_df = table(
        spark, enumerate(['he said "x', "nitwit", 'y" he said', "", "nitwit"])
    ).coalesce(1)
    rows = toxicity.score_toxicity(docs_df, model).collect()
    assert rows[1][1:] == rows[4][1:] and rows[1].abuse > 0.9


def test_edge_case_documents_get_minimum_score(spark, model):
    rows = toxicity.score_toxicity(table(spark, EDGE_CASE_DOCUMENTS), model).collect()
    [(score, abuse, quotation)] = {row[1:] for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS)
        and score < 0.1
        and abuse == quotation == 0
    )


@pytest.mark.parametrize(
    "marks", [[], [(2, 1), (3, 0), (5, 1), (7, 1), (8, 0), (None, 1), (4, 0)]]
)
def test_insufficient_training_data_produces_empty_lexicon(spark, marks):
    empty_model = toxicity.fit_toxicity(
        table(spark, EDGE_CASE_DOCUMENTS), labels(spark, marks)
    )
    assert empty_model.lexicon.terms == {}
    assert score_texts(spark, empty_model, []) == []
    assert score_texts(spark, empty_model, ["dunce"]) == [pytest.approx(0.5)]


def test_holdout_accuracy(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    holdout_pdf = scores_df.join(
        queries.read_labels(spark, data_dir, "toxic"), "doc_id"
    ).toPandas()
    assert holdout_pdf[holdout_pdf.label == 1].predicted.mean() > 0.8
    assert holdout_pdf[holdout_pdf.label == 0].predicted.mean() < 0.02
