"""Test near-duplicate embedding detection and top-k search against brute-force results."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, find_component_roots, table
from tillworks.llm import vector_duplicates
from tillworks.llm.ball_tree import NO_SCORE, SCORE_RANGE, TopKInnerProductSearch
from tillworks.llm.search import quantize, top_inner_products
from tillworks.llm.vector_duplicates import find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
VECTORS_SCHEMA = "vec_id long, vector array<long>"
NAN, INF = float("nan"), float("inf")


def assert_matches_brute_force(spark, ids, vectors, labels, min_cosine, cell_rows):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    assert adjacency.any()
    roots = find_component_roots(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), roots.values())

    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist())),
    )
    result_df = find_near_duplicate_vectors(embeddings_df, min_cosine, cell_rows)
    assert sort_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("cell_rows", [2048, 25, 5])
def test_links_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    cluster = [1, 2, 3, 4] + rng.normal(0, 0.4, (300, 4))
    vectors = np.vstack(
        [rng.normal(size=(700, 4)), cluster, np.repeat(cluster[:3], 40, axis=0)]
    )
    labels = rng.integers(2, size=len(vectors))
    ids = rng.permutation(len(vectors)) - 100
    assert_matches_brute_force(spark, ids, vectors, labels, 0.98, cell_rows)


@pytest.mark.parametrize("min_cosine", [0.97, -0.31])
def test_links_are_counted_once_for_vectors_on_cell_boundaries(spark, min_cosine):
    lattice = np.array(
        [point for point in product(range(-3, 4), repeat=3) if any(point)], float
    )
    ids = np.arange(len(lattice))
    assert_matches_brute_force(spark, ids, lattice, 0 * ids, min_cosine, cell_rows=8)


def test_uniform_vectors_probe_few_cells_without_missing_links():
    rng = np.random.default_rng(5)
    pivots, vectors, directions = (
        vector_duplicates._normalize_rows(rng.normal(size=(2000, 64))) for _ in range(3)
    )
    orthogonal = vector_duplicates._normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.98 * vectors + (1 - 0.98**2) ** 0.5 * orthogonal
    cells, _, probed = vector_duplicates._assign_cells(vectors, pivots, 0.2)
    neighbor_cells, _, neighbor_probed = vector_duplicates._assign_cells(
        neighbors, pivots, 0.2
    )
    cross_cell = np.flatnonzero(cells != neighbor_cells)
    assert len(cross_cell) > 100 and probed.mean() < 0.03
    assert (
        probed[cross_cell, neighbor_cells[cross_cell]]
        | neighbor_probed[cross_cell, cells[cross_cell]]
    ).all()


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_tiled = vector_duplicates.tiled

    def tiled_spy(*args):
        tiled_df = original_tiled(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(vector_duplicates, "tiled", tiled_spy)
    cluster = np.random.default_rng(4).normal(1, 0.03, (3000, 16)).tolist()
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster)],
    )
    result_df = find_near_duplicate_vectors(embeddings_df, 0.98, cell_rows=100)
    assert sort_rows(result_df.groupBy("n_links", "component_id").count()) == [
        (2999, 0, 3000)
    ]
    assert tiled_row_counts == [0]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [
        (10 + n, vector, 1)
        for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id) for vec_id, *_ in rows]
    rows += [(1, [1.0, 1.0], 1)] * 2 + [
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    rows += [(None, [1.0, 1.0], 1)]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"node": F.lit(0), "root": F.lit(0)}
    )
    expected = [*singletons, (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert sort_rows(find_near_duplicate_vectors(embeddings_df, 0.98)) == sort_rows(
        expected
    )


def find_top_k_brute_force(queries, candidates, k):
    min_score, max_score = SCORE_RANGE
    for query_id, query in queries:
        scored = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), min_score), max_score
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread, shard_rows", [(2, 5000), (2, 70), (2**29, 600)])
def test_search_matches_brute_force_with_ties_and_large_scores(
    spark, spread, shard_rows
):
    rng = np.random.default_rng(2)
    candidates = list(
        enumerate(rng.integers(-spread, spread + 1, (1500, 4)).tolist(), -50)
    )
    queries = [*candidates[::20], (9999, [0, 0, 0, 0])]
    input_dfs = (table(spark, VECTORS_SCHEMA, rows) for rows in (queries, candidates))
    result_df = top_inner_products(*input_dfs, 5, shard_rows, block_rows=30)
    assert sort_rows(result_df) == sort_rows(
        find_top_k_brute_force(queries, candidates, 5)
    )


def test_search_excludes_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [-1.0, 1.0, 9.0]),
    ]
    rows += [(5, None), (6, [NAN]), (7, [-INF]), (8, [None]), (None, [1.0])]
    embeddings_df = table(spark, "vec_id long, floor array<double>", rows)
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("floor"), 256))
    valid_rows = [(1, [128, -1]), (2, [256]), (3, []), (4, [-256, 256, 2304])]
    expected = find_top_k_brute_force(valid_rows, valid_rows, 5)
    assert sort_rows(top_inner_products(vectors_df, vectors_df, 5)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("k, shard_rows", [(2, 3), (9, 100)])
def test_search_includes_finite_vectors_of_any_magnitude(spark, k, shard_rows):
    rows = [
        [1.0, 2.0],
        [-3.0, 1.0],
        [1e9, 1e9],
        [1e9, 1 - 1e9],
        [-1e9, -1e9],
        [1e30],
        [-1e308],
    ]
    embeddings_df = table(
        spark, "vec_id long, embedding array<double>", list(enumerate(rows))
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("embedding"), 256))
    quantized = [
        [min(max(256 * int(x), -(2**63)), 2**63 - 1) for x in row] for row in rows
    ]
    expected = find_top_k_brute_force(
        list(enumerate(quantized)), list(enumerate(quantized)), k
    )
    result_df = top_inner_products(vectors_df, vectors_df, k, shard_rows)
    assert sort_rows(result_df) == sort_rows(expected)


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-200, 200, (32, 8))
    vectors = np.repeat(centroids, 128, axis=0) + rng.integers(-3, 4, (4096, 8))

    def count_inner_products(score_thresholds):
        searcher = TopKInnerProductSearch(vectors, centroids, np.full(32, -1), 5)
        searcher.search(score_thresholds, leaf_rows=16)
        return searcher.products_computed

    baseline_count = count_inner_products(np.full(32, NO_SCORE))
    assert (
        count_inner_products((centroids @ vectors.T).max(axis=1) + 1)
        < baseline_count
        < 0.5 * 32 * 4096
    )


def test_empty_inputs_return_empty_results(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert top_inner_products(vectors_df, empty_df, 5).count() == 0
    assert top_inner_products(empty_df, vectors_df, 5).count() == 0
    assert (
        find_near_duplicate_vectors(table(spark, EMBEDDINGS_SCHEMA, []), 0.98).count()
        == 0
    )
