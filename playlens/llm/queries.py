"""Predefined queries over ``documents``, ``labels``, ``embeddings`` and ``conversations``.

Each query runs one operator on a full table and returns output that is easy to verify: digests
instead of token ids, and a flag on documents held out from training. A document with a null id
belongs to no fold, so its flag is null and it is excluded from training.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import bpe, language, language_model, packing, pii, quality, toxicity
from playlens.llm.pii_examples import generate_synthetic_examples
from playlens.llm.sampling import in_fold
from playlens.llm.splitting import TOKEN_DTYPE
from playlens.llm.text_dedup import find_near_duplicate_clusters
from playlens.llm.tokenizing import (
    build_prompt_response_pairs,
    tokenize,
    tokenize_instructions,
)
from playlens.llm.top_k import exact_top_k
from playlens.llm.vector_dedup import find_near_duplicate_vectors
from playlens.sources.tables import table_path

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.7
END_OF_DOCUMENT = 0
PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=1024, segments=6, loss_tokens=896)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _with_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of four folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_predictions(quality.score_quality(docs, model), held_out)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity 0.95, its component and its keep flag."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.95
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth id by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id AND len(q.steps) = len(c.steps)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of at most 1,024 tokens, each with the CRC-32 of its ids."""
    tokens = tokenize(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return packing.split_into_chunks(tokens).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's placement."""
    chunks = chunk_documents(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assign_chunks_to_sequences(chunks.drop("ids")).select(
        *PLACEMENT_COLUMNS
    )


def packed_instructions(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limits: packing.SequenceLimits = INSTRUCTION_LIMITS,
) -> DataFrame:
    """Chunk and pack prompt-response pairs from ``conversations``, with loss on responses only."""
    examples = tokenize_instructions(
        build_prompt_response_pairs(read(spark, data_dir, "conversations")),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    packed = packing.assign_chunks_to_sequences(
        packing.split_into_chunks(examples, limits, "prompt_tokens"), limits
    )
    return packed.select("doc_id.*", *packed.columns[1:])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.fit_detector(generate_synthetic_examples(docs))
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind):
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans):
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of three folds."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_predictions(toxicity.score_toxicity(docs, model), held_out)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its keep flag."""
    return find_near_duplicate_clusters(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log-probability, holding out one of seven folds."""
    held_out = in_fold(2, 7)
    scores = language_model.score_corpus(
        read(spark, data_dir, "documents"), train=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
