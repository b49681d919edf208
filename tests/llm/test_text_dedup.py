import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import queries, text_links
from playlens.llm.alignment import is_within_edit_distance
from playlens.llm.order_minhash import sketch
from playlens.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    edit_distance,
    sort_null_safe,
    least_reachable,
    table,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def assert_distance_is_found(left, right):
    distance = edit_distance(left, right)
    results = [
        is_within_edit_distance(np.array(left), np.array(right), distance + d)
        for d in (-1, 0, 1)
    ]
    assert results == [False, True, True]


@settings(max_examples=600, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_matches_full_matrix(left, right):
    assert_distance_is_found(left, right)


def test_banded_edit_distance_handles_large_shift():
    assert_distance_is_found(list(range(400)), list(range(70, 470)))


def compute_shared_key_fraction(left, right, size=1):
    keys = sketch(
        pa.array([" ".join(left), "other text", " ".join(right)]), size, 3, 600
    )
    return (keys[0] == keys[2]).mean()


def test_minhash_keys_are_sensitive_to_order_and_repetition():
    tokens = [f"w{i}" for i in range(300)]
    assert (
        compute_shared_key_fraction(
            tokens, [word.upper() + "\n" for word in tokens], size=5
        )
        == 1
    )
    assert compute_shared_key_fraction(tokens, tokens[::-1]) == 0
    assert compute_shared_key_fraction(tokens, tokens[:240]) == pytest.approx(
        0.8**3, abs=0.06
    )
    assert compute_shared_key_fraction(["a"] * 100, ["a"] * 200) == pytest.approx(
        0.5**3, abs=0.05
    )


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"new{rng.random()}"
        ] * rng.randrange(2)
    return tokens


@pytest.fixture(scope="module")
def families():
    """Build a corpus with a large cluster, an edit chain, shared passages, swapped halves and exact duplicates."""
    rng = random.Random(0)
    original = words(1, 60)
    chain = [words(2, 60)]
    for _ in range(7):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        apply_random_edits(original, rng.randrange(5), rng) for _ in range(45)
    ] + chain
    texts += [words(3, 45) + words(100 + i, 14) for i in range(40)]
    texts += [
        original[30:] + original[:30],
        *[words(4, 30)] * 50,
        apply_random_edits(texts[-1], 1, rng),
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.fixture(scope="module")
def true_classes(families):
    shingles = [list(zip(*(text.split()[i:] for i in range(5)))) for text in families]
    adjacency = np.eye(len(families), dtype=bool)
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if len(set(left) & set(right)) > len(left) / 2:
            is_similar = left == right or 5 * edit_distance(left, right) <= max(
                len(left), len(right)
            )
            adjacency[i, j] = adjacency[j, i] = is_similar
    return [(i, root, i == root) for i, root in enumerate(least_reachable(adjacency))]


def test_clusters_match_brute_force(spark, families, true_classes):
    clusters_df = find_near_duplicate_clusters(
        table(spark, enumerate(families)), SimilarityConfig(keys=48)
    )
    assert sort_null_safe(clusters_df.collect()) == true_classes


def test_skewed_buckets_are_fully_searched_with_bounded_tile_size(
    spark, families, true_classes, monkeypatch
):
    original_link_tile = text_links.link_tile

    def link_tile_with_size_check(tile, *args):
        assert len(tile) <= 16
        return original_link_tile(tile, *args)

    monkeypatch.setattr(text_links, "link_tile", link_tile_with_size_check)
    config = SimilarityConfig(keys=48, block_words=3 * 512)
    clusters_df = find_near_duplicate_clusters(
        table(spark, enumerate(families)), config
    )
    assert sort_null_safe(clusters_df.collect()) == true_classes


def test_deduplicates_edge_case_documents(spark):
    long_text = dict(EDGE_CASE_DOCUMENTS)[6]
    extra_rows = [
        (20, "X"),
        (21, "x x"),
        (22, f"a {long_text[:200_000]} b {long_text[200_000:]} c"),
        (None, "x"),
    ]
    extra_rows.append((23, long_text[:150_000]))
    docs_df = table(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    duplicate_to_root = {2: 1, 3: 1, 20: 4, 22: 6}
    doc_ids = [
        i for i, text in EDGE_CASE_DOCUMENTS + extra_rows if (i, text) != (None, "x")
    ]
    expected = [
        (None, 4, False),
        *(
            (i, duplicate_to_root.get(i, i), i not in duplicate_to_root)
            for i in doc_ids
        ),
    ]
    assert sort_null_safe(
        find_near_duplicate_clusters(docs_df).collect()
    ) == sort_null_safe(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_docs = {
        row
        for row in EDGE_CASE_DOCUMENTS + extra_rows
        if row[0] not in duplicate_to_root
    } - {(None, "x")}
    assert sort_null_safe(
        deduped_df.select("doc_id", "text").collect()
    ) == sort_null_safe(expected_docs)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []


def test_document_duplicates_keeps_one_document_per_cluster(spark, data_dir):
    docs_df = queries.read(spark, data_dir, "documents")
    clusters_pdf = (
        queries.document_duplicates(spark, data_dir).join(docs_df, "doc_id").toPandas()
    )
    assert (
        len(clusters_pdf) == docs_df.count()
        and clusters_pdf.groupby("text").class_id.nunique().max() == 1
    )
    assert sorted(clusters_pdf.doc_id[clusters_pdf.kept]) == sorted(
        clusters_pdf.groupby("class_id").doc_id.min()
    )
    assert (
        0.8 * len(clusters_pdf) < clusters_pdf.kept.sum() < clusters_pdf.text.nunique()
    )
