from math import dist, inf, nan

import numpy as np
import pytest

from reelsync.llm import jobs, nearest
from reelsync.llm.nearest import NeighbourGraph, build_graph, recall
from tests.llm.support import with_conflicting_columns

METHODS = ["search", "checked_search", "scan"]
NEIGHBOUR_COLUMNS = ["query_id", "rank", "vec_id", "distance"]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def brute_force_knn(vectors, query_ids, k=10):
    results = []
    for query_id in sorted(query_ids):
        neighbours = sorted(
            (dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:k], 1)
        ]
    return results


def test_recall_on_random_vectors_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 48))
    matrix[::3] = matrix[0] + rng.normal(scale=0.01, size=(2000, 48))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = table(spark, [*vectors.items()])
    graph = build_graph(df)
    queries = df.where("vec_id % 100 = 0")
    neighbours_df = graph.search(queries)

    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_knn(vectors, range(0, 6000, 100))
    }
    results = neighbours_df.collect()
    true_recall = len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) / len(ground_truth)
    assert len(results) == len(ground_truth) and true_recall >= 0.95
    assert recall(graph, queries, neighbours_df) == pytest.approx(true_recall)
    for query_id, _, vec_id, distance in results:
        assert distance == pytest.approx(
            dist(vectors[query_id], vectors[vec_id]), 1e-12
        )
    assert recall(graph, queries, graph.search(queries, beam=1)) < true_recall


def generate_random_vectors(size, dimension):
    matrix = np.random.default_rng(0).normal(size=(size, dimension))
    return dict(enumerate(matrix.astype(np.float32).tolist()))


def compute_recall(neighbours_df, vectors):
    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_knn(vectors, range(0, len(vectors), 100))
    }
    return len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    ) / len(ground_truth)


def test_job_falls_back_to_scan_when_graph_recall_is_low(spark, tmp_path, monkeypatch):
    vectors = generate_random_vectors(2000, 32)
    df = spark.createDataFrame(
        [*vectors.items()], "vec_id long, embedding array<float>"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    # A sparse random graph makes a small table as hard to search as a very large one.
    monkeypatch.setattr(
        jobs, "build_graph", lambda df: build_graph(df, 2, max_rounds=0)
    )
    neighbours_df = jobs.nearest_embeddings(spark, str(tmp_path))
    assert compute_recall(neighbours_df, vectors) == 1
    assert neighbours_df.select("path", "recall").distinct().collect() == [("scan", 1)]


def test_checked_search_widens_beam_when_recall_is_low(spark, monkeypatch):
    vectors = generate_random_vectors(4000, 64)
    df = table(spark, [*vectors.items()])
    graph = build_graph(df)
    queries = df.where("vec_id % 100 = 0")
    monkeypatch.delattr(NeighbourGraph, "scan")
    assert compute_recall(graph.search(queries, beam=12), vectors) < 0.99
    neighbours_df = graph.checked_search(queries, beam=12, min_recall=1)
    ((path, beam, reported_recall),) = (
        neighbours_df.select("path", "beam", "recall").distinct().collect()
    )
    assert (
        path == "graph"
        and beam > 12
        and reported_recall == compute_recall(neighbours_df, vectors) == 1
    )


def test_scan_is_exact_across_blocks_with_large_coordinates(spark, monkeypatch):
    vectors = {
        n: [2.0**30, *vector] for n, vector in generate_random_vectors(400, 7).items()
    }
    df = table(spark, [*vectors.items()])
    graph = build_graph(df, max_rounds=0)
    monkeypatch.setattr(nearest, "_BLOCK_VALUES", 1000)
    expected = [
        (*row[:3], pytest.approx(row[3]))
        for row in brute_force_knn(vectors, vectors, 3)
    ]
    assert sorted(graph.scan(df, k=3).collect()) == expected


@pytest.mark.parametrize("method", METHODS)
def test_handles_duplicates_ties_and_invalid_vectors(spark, as_if_large, method):
    valid = {n: [1.0, 1.0] for n in range(40, 10, -1)}
    valid |= {
        1: [2.0, 1.0],
        2: [1.0, 2.0],
        3: [2.0, 2.0],
        50: [3.0, 2.0],
        -4: [2.0**100, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    ignored_rows = [(3, valid[3]), (None, [1.0, 1.5]), *enumerate(invalid, 60)]
    df = table(spark, [*valid.items(), *ignored_rows])
    actual = sorted(
        getattr(build_graph(df), method)(df, k=4).select(NEIGHBOUR_COLUMNS).collect()
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3])) for row in brute_force_knn(valid, valid, 4)
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_vectors_than_neighbours(spark, size):
    vectors = {n: [n + 1.0] for n in range(size)}
    df = table(spark, [*vectors.items()])
    graph = build_graph(df)
    for method in METHODS:
        neighbours_df = getattr(graph, method)(df).select(NEIGHBOUR_COLUMNS)
        assert sorted(neighbours_df.collect()) == brute_force_knn(vectors, vectors)
