"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``
and ``labels`` tables. Each stage is fitted on and applied to the full output of the previous one.
All stages except the last preserve their input columns, regardless of name, and all of them accept
an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import language, packing, pii, quality, queries
from playlens.llm.pii_examples import generate_synthetic_examples
from playlens.llm.text_dedup import drop_near_duplicates
from playlens.session import session_builder
from playlens.storage.scratch import materialize, release

MIN_LANGUAGE_SCORE = 0.65


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``text`` to avoid collisions with scores."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    If there are no labelled documents to train on, every document that contains words is kept.
    """
    model = quality.fit_quality(docs, queries.read_labels(spark, sf_dir, "quality"))
    threshold = queries.DECISION_THRESHOLD if model.examples else 0.5
    scored = quality.score_quality(_wrap_rows(docs), model, keep=["row"])
    return scored.filter(F.col("score") >= threshold).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Only the text is scored, since a document's own ``lang`` may be null or wrong. Texts without
    letters are dropped. If no document has a ``lang`` to train on, all other texts are kept.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = language.identify_languages(_wrap_rows(docs), model, keep=["row"])
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return pii.redact(
        docs, pii.fit_detector(generate_synthetic_examples(docs)), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position and token ``ids``.

    Null or empty text yields only the end token. ``packing.assemble_sequences`` joins the chunks.
    """
    packed_chunks = packing.assign_chunks_to_sequences(queries.chunk_documents(docs))
    return packed_chunks.select(*queries.PLACEMENT_COLUMNS, "loss_tokens", "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs


def main() -> None:
    """Run the stages on a data folder and write the padded sequences as a new table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    chunks = run(session_builder().getOrCreate(), args.data_dir)
    packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
