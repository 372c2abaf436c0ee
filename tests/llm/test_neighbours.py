"""Nearest-neighbour tests: recall against brute force, exact scores, ties and invalid vectors."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm.frames import read_table
from claimlake.llm.kmeans_tree import build_kmeans_tree
from claimlake.llm.neighbours import nearest_neighbours
from claimlake.llm.queries import embedding_neighbours
from claimlake.llm.vector_index import TreeConfig, build_vector_index
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import make_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def compute_recall(results, vectors, query_ids, k):
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    similarities = compute_cosine_similarities(vectors)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query, key) for query, _, key, _ in results}) == len(results)
    assert all(
        abs(score - similarities[query, key]) < 1e-12
        for query, _, key, score in results
    )
    return np.mean(
        [
            score > np.sort(similarities[query])[-k] - 1e-12
            for query, _, _, score in results
        ]
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 12))
    return centroids[rng.integers(0, 30, count)] + 0.4 * rng.normal(size=(count, 12))


def test_best_bin_first_starts_at_assigned_leaf_and_finds_neighbours_early():
    points = make_clustered_vectors(3000)
    tree = build_kmeans_tree(points, branching=4, leaf_size=20)
    leaf_ids = tree.leaves_of(points)
    probe_positions = []
    for point, leaf_id in zip(points[:100], leaf_ids):
        probe_order = list(tree.best_bins(point))
        assert probe_order[0] == leaf_id and sorted(probe_order) == sorted(
            set(leaf_ids)
        )
        probe_positions.append(
            probe_order.index(
                leaf_ids[np.argsort(((points - point) ** 2).sum(axis=1))[1]]
            )
        )
    assert np.quantile(probe_positions, 0.9) < len(set(leaf_ids)) / 10


def test_recall_holds_beyond_calibration_sample_and_across_cells(many_tasks):
    vectors = make_clustered_vectors(3000)
    vectors[2000:] = vectors[0] + 1e-3 * np.random.default_rng(2).normal(
        size=(1000, 12)
    )
    df = make_df(many_tasks, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    sampling_options = {"shape": TreeConfig(sample=800), "calibration_queries": 100}
    search = partial(
        nearest_neighbours, df, F.col("vec_id") % 5 == 0, 5, **sampling_options
    )
    results = to_sorted_tuples(search(cell_rows=40, cell_queries=30))
    assert compute_recall(results, vectors, range(0, 3000, 5), 5) >= 0.9
    assert results == to_sorted_tuples(search())


def test_splits_oversized_leaves_until_within_row_limit(many_tasks):
    vectors = make_clustered_vectors(3000)
    df = make_df(
        many_tasks, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    index = build_vector_index(df, TreeConfig(sample=40, leaf_rows=60))
    assert index.sizes.max() <= 60 and index.sizes.sum() == len(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    leaf_ids = [next(index.tree.best_bins(vector)) for vector in unit_vectors]
    assert to_sorted_tuples(index.rows, "id", "leaf") == list(enumerate(leaf_ids))


def test_unsplittable_leaves_retain_all_rows(spark):
    def indexed(vectors, **tree_options):
        df = make_df(
            spark, enumerate(vectors.tolist()), "id long, vector array<double>"
        )
        return build_vector_index(
            df, TreeConfig(branching=4, sample=10, leaf_rows=5, **tree_options)
        )

    assert indexed(np.outer(np.arange(1, 201), [3.0, 4.0])).sizes.tolist() == [200]
    size_limited_index = indexed(make_clustered_vectors(200), tree_bytes=2500)
    assert len(size_limited_index.sizes) == 9 and size_limited_index.sizes.sum() == 200


def test_recall_holds_after_leaf_splitting(many_tasks):
    vectors = make_clustered_vectors(3000)
    vectors[2000:] = vectors[0] + 1e-3 * np.random.default_rng(2).normal(
        size=(1000, 12)
    )
    df = make_df(many_tasks, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    tree_config = TreeConfig(sample=40, leaf_rows=60)
    results = to_sorted_tuples(
        nearest_neighbours(df, F.col("vec_id") % 5 == 0, 5, shape=tree_config)
    )
    assert compute_recall(results, vectors, range(0, 3000, 5), 5) >= 0.9


def test_breaks_ties_between_identical_vectors_by_smallest_key(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    neighbours_df = nearest_neighbours(df, F.col("vec_id").isin(3, 300), 3)
    assert [row[2] for row in to_sorted_tuples(neighbours_df)] == [0, 6, 9, 0, 3, 6]


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [0, 1e-300]),
        (3, [-2, 0]),
    ]
    rows += [(None, [1, 0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "id", "vector", "score", "rank"
    )
    neighbours_df = nearest_neighbours(df, ~F.col("vec_id").isin(1, 2, 3), 5)
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, 0),
        (0, 3, 3, -1),
    ]


def test_single_vector_has_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_df(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA), F.lit(True), 5
        ).count()
        == 0
    )


def test_embedding_neighbours_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = to_sorted_tuples(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    results = to_sorted_tuples(embedding_neighbours(spark, data_dir))
    assert compute_recall(results, vectors, range(0, len(rows), 50), 5) >= 0.9
