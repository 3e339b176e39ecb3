from collections import defaultdict

import numpy as np
import pytest

from dialtone.llm.neighbours.descent import run_nn_descent
from dialtone.llm.neighbours.index import build_index
from dialtone.llm.neighbours.search import find_nearest_neighbours
from dialtone.llm.queries import similar_vectors
from tests.llm.corpus import read_table_rows, with_clashing_columns
from tests.support import frame

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(vectors: dict, query_id: int, k: int) -> list[int]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    scores = (
        np.array([vectors[vec_id] for vec_id in ids], float) * vectors[query_id]
    ).sum(axis=1)
    return ids[np.lexsort([ids, -scores])[:k]].tolist()


def collect_and_verify_results(result, vectors: dict) -> dict[int, list[int]]:
    """Verify ranks, ordering and scores, then return the neighbour IDs for each query."""
    hits = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.rank == len(hits[row.query_id]) + 1 and row.vec_id != row.query_id
        dot_product = np.dot(
            np.array(vectors[row.query_id], float), vectors[row.vec_id]
        )
        assert row.score == pytest.approx(dot_product, rel=1e-12)
        hits[row.query_id].append((-row.score, row.vec_id))
    assert all(query_hits == sorted(set(query_hits)) for query_hits in hits.values())
    return {
        query_id: [vec_id for _, vec_id in query_hits]
        for query_id, query_hits in hits.items()
    }


def recall(actual: dict, vectors: dict, k: int) -> float:
    matches = [
        set(ids) & set(exact_neighbours(vectors, query, k))
        for query, ids in actual.items()
    ]
    return sum(map(len, matches)) / (k * len(actual))


def test_nn_descent_converges_to_knn_graph(spark):
    points = np.random.default_rng(0).normal(size=(1500, 6))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    nodes = frame(spark, vectors.items(), "node long, vector array<double>")
    graph = run_nn_descent(
        nodes, len(vectors), 6, degree=10, settled=0.02, max_passes=20
    ).collect()
    actual = {row.node: [edge.node for edge in row.neighbours] for row in graph}
    assert sorted(actual) == list(vectors)
    assert (
        recall({node: actual[node] for node in range(0, 1500, 10)}, vectors, 10) > 0.95
    )


def test_recall_with_clusters_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 24))[rng.integers(0, 12, 4000)] + rng.normal(
        0, 0.4, (4000, 24)
    )
    points = (points * rng.lognormal(0, 0.5, (4000, 1))).astype(np.float32)
    vectors = dict(enumerate(points.tolist() + [points[0].tolist()] * 2000))
    df = frame(spark, vectors.items(), VECTOR_SCHEMA)
    result = find_nearest_neighbours(build_index(df), df.filter("vec_id % 40 = 0"))
    actual = collect_and_verify_results(result, vectors)
    assert {query: len(ids) for query, ids in actual.items()} == dict.fromkeys(
        range(0, 6000, 40), 20
    )
    assert (
        recall(
            {query: ids for query, ids in actual.items() if query <= 4000}, vectors, 20
        )
        >= 0.95
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, like_a_cluster
):
    vectors = {
        -20: [1, 0],
        0: [1, 0],
        1: [0, 1],
        2: [0, -1],
        3: [-2, 0],
        4: [1, 0],
        5: [3, 0],
    }
    invalid = [None, [], [0, 0], [1, None], [1, float("nan")], [float("-inf"), 1]]
    rows = [
        *vectors.items(),
        (4, [1, 0]),
        (None, [9, 9]),
        *enumerate(invalid, 20),
        (6, [2]),
    ]
    df = with_clashing_columns(frame(spark, rows, VECTOR_SCHEMA))
    vectors[6] = [2, 0]
    actual = collect_and_verify_results(
        find_nearest_neighbours(build_index(df), df), vectors
    )
    assert actual == {query: exact_neighbours(vectors, query, 20) for query in vectors}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    df = frame(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(df), df).collect() == []


def test_query_meets_recall_target(spark, small_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_data, "embeddings")
    }
    result = similar_vectors(spark, small_data)
    actual = collect_and_verify_results(result, vectors)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert set(actual) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall(actual, vectors, 20) >= 0.98
