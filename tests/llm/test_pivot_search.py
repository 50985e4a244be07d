"""Tests that compare pivot-based top-k search with brute force."""

import math

import numpy as np
import pytest

from tallyloom.llm.pivot_search import PivotBlock, build_index, quantize, search
from tests.support import collect_tuples, collect_values

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, query_ids, k):
    vectors = dict(rows)
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [150, 5])
@pytest.mark.parametrize("spread", [2, 300, 10**9])
def test_results_match_brute_force_with_ties_and_unequal_norms(
    table, spread, block_rows
):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (400, 6)) // rng.integers(1, 4, (400, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(rows, SCHEMA)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    result_df = search(
        build_index(vectors_df, pivots=8), queries_df, 5, block_rows=block_rows
    )
    assert collect_tuples(result_df) == brute_force_top_k(rows, range(0, 400, 2), 5)


def test_bounds_prune_most_candidates_on_clustered_vectors(table):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 32))
    vectors = centroids[rng.integers(20, size=2000)] + rng.normal(0, 0.05, (2000, 32))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    block = PivotBlock(
        build_index(table(enumerate(vectors.tolist()), SCHEMA)).table.toArrow()
    )
    _, scores, num_scored = block.best(block.vectors[7], block.distances[:, 7], 5)
    assert scores.tolist() == sorted(vectors @ vectors[7], reverse=True)[:5]
    assert num_scored < 200


def test_score_lower_bound_prunes_block_of_distant_vectors(table):
    rng = np.random.default_rng(1)
    vectors = np.vstack([[[200] * 8], rng.integers(-200, -150, (300, 8))])
    index_df = build_index(table(enumerate(vectors.tolist()), SCHEMA)).table
    query_block = PivotBlock(index_df.filter("vec_id = 0").toArrow())
    distant_block = PivotBlock(index_df.filter("vec_id > 0").toArrow())
    ids, _, num_scored = distant_block.best(
        query_block.vectors[0], query_block.distances[:, 0], 5, floor=0
    )
    assert (len(ids), num_scored) == (0, 0)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 0, 5])]
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
        (7, [2**40, 1]),
        (1, [1, 2]),
        (2, [2]),
    ]
    vectors_df = table(valid_rows + invalid_rows, SCHEMA).selectExpr(
        "*", "0 as score", "0 as block"
    )
    result_df = search(build_index(vectors_df), vectors_df, 5)
    assert collect_tuples(result_df) == brute_force_top_k(valid_rows, [1, 2, 3, 4], 5)


@pytest.mark.parametrize("rows", [[], [(1, [4, 2])]])
def test_returns_empty_result_without_candidates(table, rows):
    vectors_df = table(rows, SCHEMA)
    assert search(build_index(vectors_df), vectors_df, 5).count() == 0


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(table):
    floats_df = table(
        [([0.5, -0.001, math.nan, -math.inf, None],), (None,)], "v array<float>"
    )
    assert collect_values(floats_df, quantize("v", 256)) == [
        [128, -1, None, None, None],
        None,
    ]
