import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playlens.llm import queries
from playlens.sources.tables import table_path
from playlens.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_null_safe,
    make_text,
    table,
)

CORPUS_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("lang", pa.string()), ("n_chars", pa.int64())]
)
STAGES = dict(corpus_pipeline.STAGES)


def write_tables(data_dir, docs: pa.Table, labels: pa.Table) -> str:
    for name, arrow_table in (("documents", docs), ("labels", labels)):
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the expected output texts by document ID and the input data directory."""
    clean = {i: make_text(i, 300) for i in range(100, 200)}
    spam = {i: make_text(i, 20) + " $$$ buy" * 90 for i in range(200, 240)}
    # The email address is synthetic test data.
    edge_cases = {
        300: clean[100],
        301: clean[101] + " an an",
        302: make_text(302, 300) + " jo@example.com an",
        303: make_text(303, 300).translate(
            {code: code + 0x3CF for code in range(97, 123)}
        ),
        304: None,
    }
    texts = clean | spam | edge_cases
    rows = [
        (i, t, None if i in (150, 303) else "xx", len(t or ""))
        for i, t in texts.items()
    ]
    docs = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows + rows[:3]], CORPUS_SCHEMA
    )
    labels = pa.table({"doc_id": range(110, 230), "quality": [1] * 90 + [0] * 30})
    expected_texts = clean | {302: edge_cases[302].replace("jo@example.com", "[EMAIL]")}
    return expected_texts, write_tables(tmp_path_factory.mktemp("corpus"), docs, labels)


def test_pipeline_applies_all_stages_despite_executor_loss(
    spark, corpus, losing_executors
):
    expected_texts, input_dir = corpus
    with losing_executors():
        chunks = (
            corpus_pipeline.run(spark, input_dir).orderBy("doc_id", "start").collect()
        )
    ids_by_doc = {}
    for chunk in chunks:
        assert zlib.crc32(chunk.ids) == chunk.ids_crc32
        ids_by_doc.setdefault(chunk.doc_id, []).extend(memoryview(chunk.ids).cast("I"))
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    assert {
        i: tokenizer.decode(ids[:-1]) for i, ids in ids_by_doc.items()
    } == expected_texts


def test_main_writes_padded_sequences(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", corpus[1], str(tmp_path / "out")]
    )
    monkeypatch.setattr(corpus_pipeline, "session_builder", lambda: spark.builder)
    corpus_pipeline.main()
    sequences_pdf = pq.read_table(tmp_path / "out").to_pandas()
    assert sequences_pdf.ids.map(len).max() == 4 * 1024
    assert sequences_pdf.lengths.map(len).sum() == len(corpus[0])


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("quality", 3), ("language", 6), ("near_duplicates", 3), ("personal_data", 0)],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, corpus, name, dropped):
    rows = [
        (i, text, "xx" if i in (6, 7) else None, None)
        for i, text in EDGE_CASE_DOCUMENTS
    ]
    docs_df = table(spark, rows, CORPUS_SCHEMA)
    result_df = materialize(STAGES[name](spark, docs_df, corpus[1]))
    assert result_df.dtypes == docs_df.dtypes
    assert set(result_df.collect()) <= set(docs_df.collect())
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS) - dropped


def test_language_stage_keeps_texts_with_letters_without_training_data(spark, corpus):
    docs_df = table(
        spark, [(1, "é", None, 1), (2, "7", None, 1), (3, None, "xx", 0)], CORPUS_SCHEMA
    )
    assert [
        row.doc_id for row in STAGES["language"](spark, docs_df, corpus[1]).collect()
    ] == [1]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    input_dir = write_tables(tmp_path, CORPUS_SCHEMA.empty_table(), labels)
    assert corpus_pipeline.run(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path, query):
    baseline_df = materialize(query(spark, tiny_dir))
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in baseline_df.where("held_out").collect()]
    )
    docs_df = queries.read(spark, tiny_dir, "documents").withColumns(
        {
            "lang": F.when(is_held_out, "zz").otherwise(F.col("lang")),
            "source": F.lit("other"),
        }
    )
    flipped_labels = {
        name: F.abs(is_held_out.cast("int") - F.col(name))
        for name in ("quality", "toxic")
    }
    labels_df = queries.read(spark, tiny_dir, "labels").withColumns(flipped_labels)
    rerun_df = query(
        spark, write_tables(tmp_path, docs_df.toArrow(), labels_df.toArrow())
    )
    assert sort_null_safe(rerun_df.collect()) == [
        pytest.approx(row) for row in sort_null_safe(baseline_df.collect())
    ]
