import math

import numpy as np
import pytest

from crosstally.llm import neighbours, queries
from crosstally.llm.kmeans_tree import KMeansTree
from crosstally.llm.neighbours import VectorIndex, find_nearest_neighbours
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, is_query, k=10):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_id, query in sorted(dict(zip(ids.tolist(), points)).items()):
        if is_query(query_id):
            distances = np.sqrt(np.square(points - query).sum(axis=1))
            top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
            yield from (
                (query_id, rank, ids[i], distances[i])
                for rank, i in enumerate(top_k, 1)
            )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_rows(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return list(enumerate(points.tolist()))


def test_traversal_visits_every_leaf_once():
    points = np.array([vector for _, vector in generate_clustered_rows(500)])
    tree = KMeansTree(points, branching=3, leaf_size=10)
    assert np.bincount(tree.leaves_of(points)).max() <= 15
    assert sorted(tree.best_bins_first(points[0])) == list(range(len(tree.leaves)))


def test_probing_all_leaves_is_exact_with_skewed_leaf(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 8)
    rows = [
        (vec_id, vector if vec_id % 3 else [1.0] * 16)
        for vec_id, vector in generate_clustered_rows(1200)
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = VectorIndex.build(df, sample_values=300 * 16)
    actual_df = index.search(
        df.where("vec_id % 50 = 0"), 10, len(index.tree.leaves)
    ).drop("leaf")
    assert sorted(actual_df.collect()) == list(
        brute_force_knn(rows, lambda vec_id: vec_id % 50 == 0)
    )


def test_calibration_scales_probe_count_to_target_recall(spark):
    rows = generate_clustered_rows(4000)
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = VectorIndex.build(df, leaf_size=20)
    query_df = df.where("vec_id % 10 = 0")
    low_probes, high_probes = (
        index.calibrate(query_df, 10, target, sample_size=100) for target in (0.5, 0.95)
    )
    assert low_probes < high_probes < len(index.tree.leaves) / 5
    assert (
        recall(
            index.search(query_df, 10, high_probes).collect(),
            list(brute_force_knn(rows, lambda n: n % 10 == 0)),
        )
        >= 0.93
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (4, [4.0, 4.0]),
        (0, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    actual_df = find_nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10")
    ).drop("leaf")
    assert sorted(actual_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 4, 5.0),
    ]


@pytest.mark.parametrize(
    ("rows", "asking"),
    [([], "true"), ([(0, [1.0])], "true"), ([(0, [1.0]), (1, [2.0])], "false")],
)
def test_returns_empty_without_queries_or_candidates(spark, rows, asking):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(df, df.where(asking)).collect() == []


def test_query_recall(spark, sample_dir, sample_rows):
    expected = list(
        brute_force_knn(
            sample_rows("embeddings", "vec_id", "embedding"),
            lambda vec_id: vec_id % 100 == 0,
        )
    )
    actual = queries.approximate_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
