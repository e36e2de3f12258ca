"""Tests for Hilbert curve keys and nearest-neighbour search, validated against brute force."""

from itertools import product

import numpy as np
import pytest

from phraselight.llm import plans
from phraselight.llm.hilbert import hilbert_keys
from phraselight.llm.neighbours import nearest_neighbours
from tests.comparing import assert_same_rows
from tests.llm.helpers import add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results, matrix, query_ids, k):
    """Return recall@k, asserting that scores are exact and ranks follow score order."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        rows = sorted(
            (row["rank"], row.vec_id, row.score)
            for row in results
            if row.query_id == query_id
        )
        ids = sorted(
            {vec_id for _, vec_id, _ in rows} - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert len(ids) == k and rows == [
            (rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(ids, 1)
        ]
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k].tolist()))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_recall_on_sample_embeddings(spark, data_root):
    rows = sorted(plans.read_table(spark, f"{data_root}/sf0.1", "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    results = plans.nearest_embeddings(spark, f"{data_root}/sf0.1").collect()
    assert recall(results, matrix, range(0, len(rows), 20), 20) >= 0.9


@pytest.mark.parametrize("n_copies", [0, 2000])
def test_clustered_vectors_reach_target_recall_with_small_window(
    spark, caplog, n_copies
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 24))
    matrix = centroids[rng.integers(100, size=6000)] + rng.normal(0, 0.1, (6000, 24))
    matrix[: 3 * n_copies : 3] = matrix[0]
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    with caplog.at_level("INFO", "phraselight.llm.neighbours"):
        results = nearest_neighbours(
            vectors, vectors.filter("vec_id % 20 = 0"), k=10
        ).collect()
    assert recall(results, matrix.astype(float), range(0, 6000, 20), 10) >= 0.9
    assert caplog.records[-1].args[0] < 100


def test_recall_with_varying_norms_and_duplicate_vectors(spark, at_scale):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 8)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 3
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    results = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=5
    ).collect()
    assert recall(results, matrix.astype(float), range(0, 1500, 20), 5) >= 0.9


def test_identical_vectors_return_lowest_ids_excluding_self(spark):
    vectors = spark.createDataFrame(
        [(vec_id, [1.0, 2.0]) for vec_id in range(500)], SCHEMA
    )
    expected = [
        (query_id, rank, vec_id, 5.0)
        for query_id in range(500)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in range(4) if vec_id != query_id][:3], 1
        )
    ]
    assert_same_rows(nearest_neighbours(vectors, vectors, k=3), expected)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [9.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id vector score rank"
    )
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2, 3)"))
    assert_same_rows(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id = 0"))
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
