import math
from dataclasses import replace

import numpy as np
import pytest

from playlens.llm import queries, vector_dedup
from playlens.llm.components import find_component_roots
from playlens.llm.top_k import exact_top_k
from playlens.llm.vector_dedup import PivotIndex, find_near_duplicate_vectors
from playlens.sources.tables import table_path
from tests.comparing import assert_matches_sql
from tests.llm.corpus import VECTOR_SCHEMA, sort_null_safe, least_reachable, table

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def brute_force(matrix, threshold=0.95):
    normalized = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= threshold
    rows = zip(
        range(len(normalized)), adjacency.sum(axis=1) - 1, least_reachable(adjacency)
    )
    return [(i, degree, root, i == root) for i, degree, root in rows]


def make_vector_df(spark, matrix):
    return table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)


def rotate_vectors(vectors, cosines, rng):
    """Rotate unit ``vectors`` in random directions to the given cosine similarities."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_unit_vectors(rng, count, dim=64):
    matrix = rng.normal(size=(count, dim))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(path, path[1:]), (7, 7), (900, 900), (None, 3)]
    edges += [(299, n) for n in range(200, 299)] + [
        (300, n) for n in range(301, 400)
    ] * 2
    roots_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    nodes = [*range(1, 60), *range(201, 300), *range(301, 400)]
    assert sort_null_safe(roots_df.collect()) == [
        (node, node // 100 * 100) for node in nodes
    ]


def test_recall_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = make_unit_vectors(rng, 1500)
    cosines = np.where(np.arange(1500) % 3, 0.9502, 0.9498)
    matrix = np.r_[originals, rotate_vectors(originals, cosines, rng) * 7].astype(
        np.float32
    )
    actual = np.array(
        sort_null_safe(
            find_near_duplicate_vectors(make_vector_df(spark, matrix)).collect()
        )
    )
    exact = np.array(brute_force(matrix))
    assert (actual[:, 1] <= exact[:, 1]).all()
    assert actual[:, 1].sum() >= 0.97 * exact[:, 1].sum() > 0


def test_large_cluster_is_fully_counted_with_bounded_tile_size(spark, monkeypatch):
    rng = np.random.default_rng(2)
    background = make_unit_vectors(rng, 200, 16)
    cluster = rotate_vectors(
        np.tile(background[0], (150, 1)), rng.uniform(0.97, 0.999, 150), rng
    )
    matrix = rng.permutation(
        np.r_[background, cluster, np.tile(cluster[0], (100, 1))]
    ).astype(np.float32)
    assert sort_null_safe(
        find_near_duplicate_vectors(make_vector_df(spark, matrix)).collect()
    ) == brute_force(matrix)
    index = PivotIndex(described_by=4, filed_under=2)
    expected = sort_null_safe(
        find_near_duplicate_vectors(
            make_vector_df(spark, matrix), index=index
        ).collect()
    )
    original_verify = vector_dedup._verify

    def verify_with_size_check(tile, *args):
        assert len(tile) <= 100
        return original_verify(tile, *args)

    monkeypatch.setattr(vector_dedup, "_verify", verify_with_size_check)
    tiled_df = find_near_duplicate_vectors(
        make_vector_df(spark, matrix), index=replace(index, block_rows=30)
    )
    assert sort_null_safe(tiled_df.collect()) == expected


def test_handles_edge_case_vectors_and_transitive_duplicates(spark):
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(3)]
    singletons = [
        *INVALID_VECTORS,
        [0.0, 0.0],
        [0.0, 0.0],
        [],
        [1.0, 0.0, 0.0],
        [-3e38, 1e-40],
    ]
    rows = [
        (12, chain[0]),
        (11, chain[1]),
        (10, chain[2]),
        (10, chain[2]),
        (None, chain[0]),
    ]
    clusters_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(singletons), *rows], VECTOR_SCHEMA)
    )
    assert sort_null_safe(clusters_df.collect()) == [
        *((i, 0, i, True) for i in range(len(singletons))),
        *[(10, 2, 10, True)] * 2,
        (11, 3, 10, False),
        (12, 1, 10, False),
        (None, 0, None, False),
    ]


def compute_reference_top_k(query_rows, corpus_rows, k):
    def quantize(vector):
        return [math.floor(256 * float(np.float32(x))) for x in vector]

    for query_id, query_vector in query_rows:
        candidates = [
            (i, v)
            for i, v in corpus_rows
            if i != query_id and len(v) == len(query_vector)
        ]
        dot_products = [
            (sum(a * b for a, b in zip(quantize(query_vector), quantize(v))), i)
            for i, v in candidates
        ]
        ranked = sorted(
            (-max(min(p, 2**63 - 1), 1 - 2**63), i) for p, i in dot_products
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "tiling", [{}, {"block_rows": 7, "shard_rows": 9, "fan_in": 4}]
)
def test_top_k_matches_brute_force(spark, tiling):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-2, 3, (240, 3)) / 300
    matrix[:80] = matrix[-1]
    edge_cases = [
        [3e6, -1e6, 7.0],
        [2e6 + 1, 3e5, -1.0],
        [1e30, 0.0, 1.0],
        [0.5],
        [-0.5],
        [],
        [],
    ]
    corpus_rows = list(
        zip((rng.permutation(247) * 2**40 - 5).tolist(), matrix.tolist() + edge_cases)
    )
    query_rows = corpus_rows[70:90] + corpus_rows[-7:]
    extra_rows = [*enumerate(INVALID_VECTORS), (None, [9.0, 9.0, 9.0]), *query_rows]
    top_k_df = exact_top_k(
        *(
            table(spark, rows + extra_rows, VECTOR_SCHEMA)
            for rows in (query_rows, corpus_rows)
        ),
        **tiling,
    )
    assert sort_null_safe(top_k_df.collect()) == sorted(
        compute_reference_top_k(query_rows, corpus_rows, 5)
    )


def test_empty_input_or_no_candidates_returns_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert exact_top_k(*inputs).collect() == []


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    from_clause = f"FROM '{table_path(data_dir, 'embeddings')}'"
    sql = queries.NEAREST_EMBEDDINGS_SQL.replace("FROM embeddings", from_clause)
    assert_matches_sql(queries.nearest_embeddings(spark, data_dir), data_dir, sql)
