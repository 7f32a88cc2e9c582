"""Tests for exact and approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from gangway.llm import queries
from gangway.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from gangway.llm.exact_search import quantize, top_k
from gangway.llm.neighbours import build_index, nearest_neighbours
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import run_sql_definition, create_df, read_input_rows

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    (None, [9.0, 9.0]),
    (90, None),
    (91, [None, 9.0]),
    (92, [float("nan"), 9.0]),
    (93, [float("-inf"), 9.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [2.0, 5.0]),
    (1, [2.0, 5.0]),
    (2, [2.0]),
    (3, [-1.0, 0.0]),
    (3, [7.0]),
    (4, [0.0, 0.0]),
    (5, []),
]


def brute_force_knn(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def assert_approximate_neighbours(
    actual: list[tuple], vectors: np.ndarray, query_stride: int, k: int
) -> None:
    """Assert that each query has `k` ranked neighbours with exact scores, and that overall recall is at least 90%."""
    expected = brute_force_knn(vectors, query_stride, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        query_id != vec_id
        and score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def create_edge_case_df(spark):
    return create_df(
        spark,
        f"{SCHEMA}, score int, bucket int, terms int",
        [(*row, 1, 2, 3) for row in EDGE_CASE_VECTORS + INVALID_VECTORS],
    )


@pytest.mark.parametrize("postings_per_block", [40, 10**6])
def test_top_k_matches_brute_force_on_sparse_vectors_with_ties(
    spark, postings_per_block
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (200, 6)) * (rng.random((200, 6)) < 0.4) / 4
    quantized_df = quantize(
        create_df(spark, SCHEMA, list(enumerate(vectors.tolist()))), scale=2
    )
    neighbours_df = top_k(
        quantized_df,
        quantized_df.where("vec_id % 7 = 0"),
        10,
        postings_per_block=postings_per_block,
    )
    assert to_sorted_tuples(neighbours_df) == brute_force_knn(
        np.floor(2 * vectors), 7, 10
    )


def test_top_k_handles_edge_case_vectors_and_empty_input(spark):
    quantized_df = quantize(create_edge_case_df(spark), scale=1)
    neighbours_df = top_k(
        quantized_df, quantized_df.where("vec_id = 0 OR vec_id >= 90"), 10
    )
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 4, 0),
        (0, 4, 5, 0),
        (0, 5, 3, -1),
    ]
    assert (
        to_sorted_tuples(top_k(quantized_df.limit(0), quantized_df, 3))
        == to_sorted_tuples(top_k(quantized_df, quantized_df.limit(0), 3))
        == []
    )


def test_top_k_raises_on_score_overflow(spark):
    quantized_df = quantize(
        create_df(spark, SCHEMA, [(0, [1e12]), (1, [1e12])]), scale=1
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k(quantized_df, quantized_df, 1).collect()


def test_fast_hadamard_transform_matches_matrix_multiplication():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    columns = np.random.default_rng(0).normal(size=(8, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / np.sqrt(8))


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    lsh = CrossPolytopeHash.draw(3, tables=2, buckets=100, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 4))
    assert (lsh.axes, lsh.buckets) == ((4, 4, 1), 128)
    probes = lsh.probes(vectors, 128)
    assert (probes[:, :, :1] == lsh.probes(3 * vectors, 1)).all()
    assert (np.sort(probes.reshape(5, -1)) == np.arange(256)).all()


def test_nearest_neighbours_handles_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[1::3] = vectors[1]
    vectors_df = create_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, tables=4, bucket_rows=8)
    assert index.rows.count() == len(vectors)
    neighbours_df = nearest_neighbours(
        index,
        vectors_df.where("vec_id % 5 = 0"),
        10,
        sample_size=100,
        cell_shape=(100, 40),
    )
    assert_approximate_neighbours(to_sorted_tuples(neighbours_df), vectors, 5, 10)


def test_nearest_neighbours_handles_edge_case_vectors_and_empty_input(spark):
    vectors_df = create_edge_case_df(spark)
    index = build_index(vectors_df)
    neighbours_df = nearest_neighbours(
        index, vectors_df.where("vec_id = 0 OR vec_id >= 4"), 20
    )
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert to_sorted_tuples(nearest_neighbours(index, vectors_df.limit(0), 3)) == []
    assert (
        to_sorted_tuples(
            nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df, 3)
        )
        == []
    )


def test_exact_neighbours_match_reference_sql_on_sample_data(spark, large_site):
    assert_same_rows(
        queries.exact_neighbours(spark, large_site),
        run_sql_definition("exact_neighbours", large_site),
    )


def test_approximate_neighbours_recall_on_sample_data(spark, large_site):
    rows = sorted(
        read_input_rows(large_site, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = to_sorted_tuples(queries.approximate_neighbours(spark, large_site))
    assert_approximate_neighbours(
        actual, np.array([row["embedding"] for row in rows]), 20, 20
    )
