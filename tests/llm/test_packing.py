import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlens.llm import packing, queries
from playlens.llm.packing import SequenceLimits
from playlens.llm.splitting import TOKEN_DTYPE
from playlens.llm.tokenizing import (
    build_prompt_response_pairs,
    tokenize,
    tokenize_instructions,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_null_safe, make_text, table


def make_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


def group_by_sequence(chunks):
    """Group chunks by sequence ID, asserting that each sequence is contiguous from offset 0."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenized_df = tokenize(
        table(spark, EDGE_CASE_DOCUMENTS), queries.resolve_tokenizer_path(name), 0
    )
    encode = make_encoder(name)
    expected = [(i, packed([*encode(text), 0])) for i, text in EDGE_CASE_DOCUMENTS]
    assert sort_null_safe(tokenized_df.collect()) == sort_null_safe(expected)


def test_bin_packing_selects_chunk_matching_remaining_capacity():
    demands = np.array([[5, 1, 5], [6, 1, 0], [4, 1, 1], [5, 1, 0]])
    assert list(packing.bin_pack_sequences(demands, np.array([10, 4, 5]))) == [
        [0, 3],
        [1, 2],
    ]
    with pytest.raises(ValueError, match="larger than a sequence"):
        list(packing.bin_pack_sequences(demands, np.array([10, 4, 4])))


@pytest.mark.parametrize(
    ("prompt", "pieces"),
    [
        (None, [(0, 4, 4), (4, 4, 4), (8, 4, 4), (12, 3, 3)]),
        (8, [(0, 10, 2), (10, 4, 4), (14, 1, 1)]),
        (10, [(0, 10, 0), (10, 4, 4), (14, 1, 1)]),
        (99, [(0, 10, 0), (10, 5, 0)]),
    ],
)
def test_chunks_respect_token_and_loss_token_limits(spark, prompt, pieces):
    rows = [(1, packed(range(15)), prompt), (2, None, 1), (3, b"", 1)]
    examples_df = spark.createDataFrame(rows, "doc_id long, ids binary, asked int")
    actual = packing.split_into_chunks(
        examples_df, SequenceLimits(10, 2, 4), "asked"
    ).collect()
    expected = [
        (1, start, n, loss, 15, packed(range(start, start + n)))
        for start, n, loss in pieces
    ]
    assert sort_null_safe(actual) == expected


def test_instruction_packing_respects_all_sequence_limits(spark):
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    # The prompts and responses are synthetic test data.
    rows = [
        (i, make_text(i, rng.integers(0, 30)), make_text(-i, rng.integers(0, 18)))
        for i in range(400)
    ]
    pairs_df = spark.createDataFrame(
        [*rows, (None, None, None)], ["doc_id", "prompt", "response"]
    )
    examples_df = tokenize_instructions(
        pairs_df, queries.resolve_tokenizer_path("byte_bpe_50k.json"), 0
    )
    chunks_df = packing.split_into_chunks(examples_df, limits, "prompt_tokens")
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, limits, pool_size=150)
    sequences = group_by_sequence(assigned_df.collect())
    demands = (
        [(c.length, 1, c.loss_tokens) for c in chunks] for chunks in sequences.values()
    )
    usage = np.array([np.sum(chunk_demands, axis=0) for chunk_demands in demands])
    encode = make_encoder()
    assert (
        usage[:, 2].sum()
        == sum(len(encode(response)) + 1 for _, _, response in rows) + 1
    )
    assert usage.max(axis=0).tolist() == [128, 4, 48]
    assert (usage.mean(axis=0) / [128, 4, 48]).max() > 0.88
    for row in packing.assemble_sequences(assigned_df, limits, pad_id=7).collect():
        ids = b"".join(chunk.ids for chunk in sequences.pop(row.sequence_id))
        num_tokens = sum(row.lengths)
        assert row.ids == ids + packed(
            [7] * (128 - num_tokens) * (num_tokens.bit_count() > 1)
        )
    assert not sequences


def test_pairs_each_response_with_preceding_prompt(spark):
    schema = "conv_id long, turn int, role string, text string"
    # The conversation turns are synthetic test data.
    rows = [
        *[
            (1, 0, "system", "s"),
            (1, 1, "user", "q"),
            (1, 1, "user", "r"),
            (1, 3, "user", "last"),
        ],
        *[(1, 2, "assistant", "a")] * 2,
        *[(2, 0, "assistant", "b"), (2, 1, "user", ""), (2, 2, "assistant", None)],
        *[(3, 0, None, "x"), (3, None, "assistant", "x"), (None, 1, "assistant", "x")],
    ]
    turns_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1 AS prompt", "2 AS doc_id"
    )
    expected = [((1, 2), "q", "a"), ((2, 0), None, "b"), ((2, 2), "", None)]
    assert sort_null_safe(build_prompt_response_pairs(turns_df).collect()) == expected
    assert build_prompt_response_pairs(turns_df.limit(0)).collect() == []


def test_conversation_packing_preserves_loss_tokens_with_high_utilization(
    spark, data_dir
):
    sequences = group_by_sequence(
        queries.packed_instructions(spark, data_dir).collect()
    )
    demands = (
        [(c.length, 1, c.loss_tokens) for c in chunks] for chunks in sequences.values()
    )
    usage = np.array([np.sum(chunk_demands, axis=0) for chunk_demands in demands])
    responses_df = queries.read(spark, data_dir, "conversations").filter(
        "role = 'assistant'"
    )
    encode = make_encoder()
    capacity = astuple(queries.INSTRUCTION_LIMITS)
    assert usage[:, 2].sum() == sum(
        len(encode(row.text)) + 1 for row in responses_df.collect()
    )
    assert (usage <= capacity).all() and (usage.mean(axis=0) / capacity).max() > 0.9


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS + [(9, "same")] * 300, []])
def test_each_token_of_edge_case_documents_is_in_exactly_one_chunk(spark, rows):
    chunks_df = queries.chunk_documents(table(spark, rows))
    chunks = packing.assign_chunks_to_sequences(chunks_df, pool_size=50).collect()
    encode, expected = make_encoder(), Counter()
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        for start in range(0, len(ids), 1024):
            chunk_tokens = ids[start : start + 1024]
            expected[
                doc_id,
                start,
                len(chunk_tokens),
                zlib.crc32(packed(chunk_tokens)),
                len(ids),
            ] += 1
    assert (
        Counter(
            tuple(c[name] for name in queries.PLACEMENT_COLUMNS[:5]) for c in chunks
        )
        == expected
    )
    assert all(
        sum(c.length for c in sequence) <= 1024
        for sequence in group_by_sequence(chunks).values()
    )


def test_document_packing_needs_under_one_percent_padding(spark, data_dir):
    sequences = group_by_sequence(queries.packed_pieces(spark, data_dir).collect())
    lengths = [sum(chunk.length for chunk in chunks) for chunks in sequences.values()]
    assert 0.99 * 1024 < np.mean(lengths) and max(lengths) == 1024
