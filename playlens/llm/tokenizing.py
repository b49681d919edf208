"""Tokenize texts with a ``tokenizers`` file to produce input examples for ``packing``."""

from array import array
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playlens.llm.ragged import from_binary, lengths_to_offsets, to_binary
from playlens.llm.splitting import TOKEN_DTYPE, assemble_token_ids, split_words
from playlens.llm.texts import map_texts, text_or_empty

# Bytes of text per batch. Each distinct word is encoded once per batch.
_SHARED_BYTES = 6 << 20


def _splits_like_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = tokenizer.normalizer is None and isinstance(
        pre_tokenizer, ByteLevel
    )
    return (
        is_plain_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _byte_alphabet() -> np.ndarray:
    """Return the byte-to-code-point mapping used by byte-level BPE.

    Space and non-printable bytes get consecutive code points from 256; the rest map to themselves.
    """
    alphabet = np.arange(256, dtype="<u4")
    needs_remap = np.array(
        [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
    )
    alphabet[needs_remap] = 256 + np.arange(needs_remap.sum())
    return alphabet


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.BinaryArray:
    if not _splits_like_bpe(tokenizer):
        encodings = (
            tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )
    words = split_words(texts)
    data, offsets = from_binary(words.distinct, np.uint8)
    byte_chars = str(_byte_alphabet()[data], "utf-32-le")
    tokenize_word = tokenizer.model.tokenize
    ids, token_offsets = array("I"), array("q", [0])
    for start, stop in pairwise(offsets.data):
        ids.extend([token.id for token in tokenize_word(byte_chars[start:stop])])
        token_offsets.append(len(ids))
    return assemble_token_ids(
        words, to_binary(np.array(ids, TOKEN_DTYPE), token_offsets)
    )


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text into ``ids`` (little-endian uint32), appending ``eos_id`` if given.

    Null texts are treated as empty, and special token strings are encoded as ordinary text. The
    tokenizer file only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts):
        tokenizer.encode_special_tokens = True
        ids, offsets = from_binary(_encode_texts(texts, tokenizer), TOKEN_DTYPE)
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = lengths_to_offsets(np.diff(offsets) + 1)
        return [to_binary(ids, offsets)]

    return map_texts(
        docs, encode, "ids binary", keep_cols, _SHARED_BYTES, text_or_empty(text_col)
    )


def build_prompt_response_pairs(turns: DataFrame) -> DataFrame:
    """Pair each assistant turn (``response``) with the user turn directly before it (``prompt``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The output ``doc_id`` is a struct of
    the response's ``conv_id`` and ``turn``. The prompt is null if there is no such user turn. Rows
    with a null ``conv_id`` or ``turn`` are dropped, and duplicates of a turn and role resolve to
    the lexicographically smallest text. Rows are grouped per pair rather than per conversation,
    so conversations can be of any length.
    """
    is_user = F.col("role") == "user"
    is_assistant = F.col("role") == "assistant"
    text = F.col("text")
    return (
        turns.filter(is_user | is_assistant)
        .dropna(subset=["conv_id", "turn"])
        .groupBy("conv_id", (F.col("turn") + is_user.cast("long")).alias("turn"))
        .agg(
            F.min(F.when(is_user, text)).alias("prompt"),
            F.min(F.when(is_assistant, text)).alias("response"),
            F.max(is_assistant).alias("answered"),
        )
        .filter("answered")
        .select(F.struct("conv_id", "turn").alias("doc_id"), "prompt", "response")
    )


def tokenize_instructions(
    pairs: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Return ``doc_id``, the concatenated prompt and response ``ids``, and ``prompt_tokens``."""
    with_prompt_ids = tokenize(
        pairs, tokenizer_path, None, ["doc_id", "response"], "prompt"
    )
    with_prompt_ids = with_prompt_ids.withColumnRenamed("ids", "asked")
    return tokenize(
        with_prompt_ids, tokenizer_path, eos_id, ["doc_id", "asked"], "response"
    ).select(
        "doc_id",
        F.concat("asked", "ids").alias("ids"),
        (F.length("asked") / TOKEN_DTYPE.itemsize).cast("long").alias("prompt_tokens"),
    )
