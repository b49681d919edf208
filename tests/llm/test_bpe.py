import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import bpe, queries
from playlens.llm.splitting import PATTERN, TOKEN_DTYPE, split_words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_null_safe, table

EDGE_CASE_TEXT = st.text("ab stdmrevl'1²\n\t 　\x1c\x85.é漢😀", max_size=30)
TEXTS = st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6)
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(
        queries.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        "oracle", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference.encode_ordinary(text or ""), TOKEN_DTYPE
    ).tobytes()


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(texts))
    actual = [word.decode() for word in words.distinct.take(words.codes).to_pylist()]
    words_by_text = [
        actual[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [regex.findall(PATTERN, text) for text in texts]


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text() | st.text("a .", max_size=60), min_size=1, max_size=8
    )
)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_apply_by_rank_then_left_to_right():
    ranks = BYTE_VOCAB | {b"aa": 256, b"ab": 257, b"aaaa": 258}
    ids = bpe.Vocabulary.from_ranks(ranks).encode(pa.array(["aaaaaaab", "aab"]))
    assert [np.frombuffer(row, TOKEN_DTYPE).tolist() for row in ids.to_pylist()] == [
        [258, 256, 257],
        [256, ord("b")],
    ]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks(ranks)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids, rows):
    encoded_df = bpe.encode(
        table(spark, rows), vocabulary, keep=["doc_id", "ids", "a.b"]
    )
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns)
    assert decoded_df.columns == ["doc_id", "a.b", "ids", "decoded"]
    expected = [(i, "x", expected_ids(text), (text or "").encode()) for i, text in rows]
    assert sort_null_safe(decoded_df.collect()) == sort_null_safe(expected)


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary):
    ids = np.array([2**32 - 1, 0], TOKEN_DTYPE).tobytes()
    encoded_df = spark.createDataFrame([(1, None), (2, ids)], "doc_id long, ids binary")
    assert sort_null_safe(bpe.decode(encoded_df, vocabulary).collect()) == [
        (1, b""),
        (2, b"!"),
    ]


def test_round_trip_query_hashes_every_document(spark, tiny_dir, expected_ids):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)) // 4,
            sha256_hex(ids),
            sha256_hex(text.encode()),
        )
        for doc_id, text, *_ in queries.read(spark, tiny_dir, "documents").collect()
    ]
    assert sort_null_safe(
        queries.bpe_round_trip(spark, tiny_dir).collect()
    ) == sort_null_safe(expected)
