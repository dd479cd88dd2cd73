"""Test KD-tree search against brute-force pairwise scoring."""

import numpy as np
import pytest

from feedgate.llm.kd_search import METRICS, KdTree, top_k
from tests.llm.corpus import create_test_df

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def collect_top_k(vectors, queries, k, **options):
    return sorted(map(tuple, top_k(vectors, queries, k, **options).collect()))


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_with_many_shards_and_ties(spark, metric):
    points = np.random.default_rng(0).integers(-4, 5, (900, 3))
    points[::3] = points[0]
    vectors = create_test_df(spark, enumerate(points.tolist()), INTEGER_VECTOR_SCHEMA)
    scores = points @ points.T
    if metric == "euclidean":
        scores = -((points[:, None] - points) ** 2).sum(axis=2)
    expected = [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id])
        for query_id in range(0, 900, 7)
        for rank, neighbour_id in enumerate(
            [n for n in np.argsort(-scores[query_id], kind="stable") if n != query_id][
                :6
            ],
            1,
        )
    ]
    options = {"metric": metric, "values_per_task": 250, "leaf_size": 4}
    assert (
        collect_top_k(vectors, vectors.where("vec_id % 7 = 0"), 6, **options)
        == expected
    )


@pytest.mark.parametrize("metric", METRICS)
def test_prunes_by_bounding_box_and_known_kth_score(metric):
    points = np.random.default_rng(1).normal(size=(20_000, 3))
    tree = KdTree(points, np.arange(len(points)), leaf_size=32)

    def count_scored_pairs(kth_score):
        initial_top_k = np.full((1, 5), kth_score), np.zeros((1, 5), int)
        return tree.search(points[:1], None, metric, *initial_top_k)

    assert 0 == count_scored_pairs(1e6) < count_scored_pairs(-np.inf) < len(points) / 10


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [np.nan]),
        (8, [-np.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [7.0]),
        (2, [0.5]),
        (3, []),
        (4, [1.0] * 50_000),
    ]
    vectors = create_test_df(spark, rows + invalid_rows, DOUBLE_VECTOR_SCHEMA)
    actual = collect_top_k(vectors, vectors.where("vec_id = 1 or vec_id > 4"), 20)
    assert actual == [(1, 1, 4, 3.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0)]


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    vectors = create_test_df(
        spark, [(1, [2**30, 1]), (2, [2**30, 2])], INTEGER_VECTOR_SCHEMA
    )
    actual = collect_top_k(vectors, vectors.where("vec_id = 1"), 2, exclude_self=False)
    assert actual == [(1, 1, 2, 2**60 + 2), (1, 2, 1, 2**60 + 1)]


def test_handles_empty_tables(spark):
    single_row_df = create_test_df(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = create_test_df(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        collect_top_k(single_row_df, empty_df, 3)
        == collect_top_k(empty_df, single_row_df, 3)
        == []
    )
