"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.ragged import lengths_to_offsets, row_sums
from playlens.llm.texts import (
    SLICE_BYTES,
    code_points,
    map_characters,
    map_texts,
    rebatch_by_bytes,
    text_or_empty,
)

UNDETERMINED = "und"
# Caps the number of weights to bound the broadcast size. More languages means fewer buckets each.
_MAX_CELLS = 1 << 23
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-priors and a language-by-bucket log-probability matrix with a trailing zero column."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    longest: int


def _normalize_char(char: str) -> int:
    return (
        ord(char.lower()[0])
        if unicodedata.category(char)[0] in "LM"
        else _SPACE_CODE_POINT
    )


def _hash_ngrams(
    texts: pa.Array, max_n: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse n-gram matrix, as bucket ids and row offsets, for each n up to ``max_n``.

    Text is lowercased, and anything around or between words collapses to a single space. N-grams
    that extend past the end of their text go to the padding bucket at index ``num_buckets``.
    """
    codes, offsets = code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    codes = map_characters(codes, _normalize_char, np.uint32)
    keep_mask = codes != _SPACE_CODE_POINT
    keep_mask[1:] |= codes[:-1] != _SPACE_CODE_POINT
    keep_mask[offsets[:-1]] = True
    codes = codes[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets, np.int32))
    hashes = np.zeros(len(codes), np.uint32)
    for n in range(max_n):
        hashes = ((hashes ^ (hashes >> 15)) + np.roll(codes, -n)) * np.uint32(
            0x9E3779B1
        )
        bucket_ids = (hashes.astype(np.int64) * num_buckets) >> 32
        for from_end in range(1, n + 1):
            bucket_ids[np.maximum(offsets[1:] - from_end, offsets[:-1])] = num_buckets
        yield bucket_ids, offsets


def _count_ngrams_by_bucket(
    examples: DataFrame, max_n: int, num_buckets: int
) -> DataFrame:
    """Count n-grams by language and bucket, pre-aggregating each partition before the shuffle."""

    def count_partition(batches):
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in rebatch_by_bytes(batches, SLICE_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for bucket_ids, _ in _hash_ngrams(texts, max_n, num_buckets):
                    totals[language.as_py()] += np.bincount(
                        bucket_ids, minlength=num_buckets + 1
                    )
        for language, counts in totals.items():
            used_buckets = np.flatnonzero(counts[:-1])
            columns = [
                pa.repeat(language, len(used_buckets)),
                used_buckets,
                counts[used_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "ngrams"])

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, bucket long, ngrams long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("ngrams").alias("ngrams"))


def fit_languages(
    docs: DataFrame, max_n: int = 4, num_buckets: int = 1 << 17, smoothing: float = 0.1
) -> LanguageProfiles:
    """Fit n-gram language profiles on all documents with non-null ``lang`` and ``text``."""
    examples = docs.select("lang", "text").dropna()
    doc_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    num_buckets = max(1, min(num_buckets, _MAX_CELLS // max(len(languages), 1)))
    examples = examples.withColumn("text", text_or_empty())
    observed = _count_ngrams_by_bucket(examples, max_n, num_buckets).toArrow()
    counts = np.full((len(languages), num_buckets), smoothing)
    rows = pc.index_in(
        observed["lang"], pa.array(languages, observed["lang"].type)
    ).to_numpy()
    counts[rows, observed["bucket"].to_numpy()] += observed["ngrams"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    return LanguageProfiles(languages, priors, np.pad(weights, [(0, 0), (0, 1)]), max_n)


def identify_languages(
    docs: DataFrame, model: LanguageProfiles, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Ties go to the language that sorts first. The posterior includes an unknown language with a
    uniform n-gram distribution, so unseen scripts score near 0. Returns ``und`` with score 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    labels = np.array(model.languages, object)
    priors = model.priors
    max_n = model.longest
    num_buckets = model.weights.shape[1] - 1

    def predict_batch(texts):
        if not len(labels):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_joint = np.tile(priors[:, None], len(texts))
        log_unknown = np.full(len(texts), priors.min())
        for bucket_ids, offsets in _hash_ngrams(texts, max_n, num_buckets):
            for row, weights in zip(log_joint, broadcast_weights.value):
                row += row_sums(weights.take(bucket_ids), offsets)
            log_unknown -= np.log(num_buckets) * row_sums(
                bucket_ids < num_buckets, offsets, np.int32
            )
        scores = np.exp(
            log_joint.max(axis=0) - np.logaddexp.reduce([*log_joint, log_unknown])
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(has_letters, labels[log_joint.argmax(axis=0)], UNDETERMINED),
            scores * has_letters,
        )

    return map_texts(docs, predict_batch, "lang_pred string, score double", keep)
