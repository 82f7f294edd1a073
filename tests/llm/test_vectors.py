import math
from itertools import combinations

import numpy as np
import pytest

from ordermart.llm import grid_join, kd_search
from tests.llm.corpora import collect_by_id, find_connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label string"
INVALID_VECTORS = [None, [1.0, None, 1.0], [math.nan, 1.0, 1.0], [1.0, 1.0, -math.inf]]


def create_df_with_conflicting_columns(spark, rows, schema):
    extra_columns = (
        f"0 AS {name}"
        for name in ("node", "block", "shard", "score", "rank", "query_id")
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", *extra_columns)


@pytest.mark.parametrize("block_rows", [1_024, 16])
def test_grid_join_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    points = [
        *rng.normal(size=(350, 3)).tolist(),
        *[[1.0, 2.0, 3.0]] * 150,
        [1.0, 2.0, 3.0, 0.0],
    ]
    valid_rows = [(i - 9, point, "aab"[i % 3]) for i, point in enumerate(points)]
    valid_rows += [
        (2**40, [7.0, 1.0, 0.0], "at 0.98"),
        (2**41, [7.0, 0.0, 1.0], "at 0.98"),
    ]
    isolated_rows = [
        (1_000 + i, vector, "a")
        for i, vector in enumerate(2 * [*INVALID_VECTORS, [], [0.0] * 3])
    ]
    isolated_rows += [(2_000, points[0], None), (2_001, points[0], None)]
    edges = [
        (i, j)
        for (i, a, label), (j, b, other_label) in combinations(valid_rows, 2)
        if (label, len(a)) == (other_label, len(b))
        and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.98
    ]
    component_ids = find_connected_components(
        [row[0] for row in valid_rows + isolated_rows], edges
    )
    rows = [*valid_rows, *isolated_rows, valid_rows[0], (None, points[0], "a")]
    result_df = grid_join.near_duplicate_vectors(
        create_df_with_conflicting_columns(spark, rows, SCHEMA), block_rows=block_rows
    )
    expected = {
        i: (sum(i in edge for edge in edges), component_id)
        for i, component_id in component_ids.items()
    }
    assert collect_by_id(result_df, "n_links", "component_id") == expected
    assert expected[2**41] == (1, 2**40)


def test_grid_join_prunes_distant_blocks(spark):
    angles = np.linspace(0, 2 * np.pi, 640).tolist()
    points_df = spark.createDataFrame(
        [
            (i, 1, 0, [math.cos(angle), math.sin(angle)])
            for i, angle in enumerate(angles)
        ],
        "node long, weight long, kind long, embedding array<double>",
    )
    blocks_df = grid_join._blocks_in_grid_order(
        points_df, np.eye(2), 0.2, block_rows=10
    )
    assert (
        grid_join._candidate_block_pairs(blocks_df, 64, 2, 0.2).count()
        < 0.25 * 64 * 65 / 2
    )


@pytest.mark.parametrize(("shard_rows", "scale"), [(8_192, 1), (60, 2**27 + 1)])
def test_top_k_matches_brute_force(spark, shard_rows, scale):
    points = (scale * np.random.default_rng(2).integers(-3, 4, size=(700, 3))).tolist()
    valid_rows = list(enumerate([*points, [], [2], [0, 0, 0]]))
    rows = [
        *valid_rows,
        valid_rows[0],
        (800, None),
        (820, [9, None, 9]),
        (None, [9, 9, 9]),
    ]
    vectors_df = create_df_with_conflicting_columns(
        spark, rows, "vec_id long, embedding array<long>"
    )
    result_df = kd_search.top_k(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, shard_rows
    )
    expected = []
    for query_id, query in valid_rows[::20]:
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:7], 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_top_k_returns_all_other_vectors_when_fewer_than_k(spark):
    rows = [
        (i, vector, None)
        for i, vector in enumerate([[0.5, 1.0], [-1.0, 0.25], *INVALID_VECTORS])
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_rows(kd_search.top_k(vectors_df, vectors_df, 20)) == [
        (0, 1, 1, -0.25),
        (1, 1, 0, -0.25),
    ]


def test_tree_search_visits_few_leaves_and_prunes_below_score_bound():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4_096, 3))
    queries = rng.normal(size=(50, 3))
    tree = kd_search.build_tree(np.arange(4_096), points, leaf_rows=16)
    dummy_query_ids = np.full(50, -1)
    scores = np.full((50, 5), -np.inf)
    ids = np.zeros((50, 5), np.int64)
    assert (
        kd_search.search_tree(tree, dummy_query_ids, queries, scores, ids)
        < 0.1 * 50 * 256
    )
    assert (ids == np.argsort(-queries @ points.T)[:, :5]).all()
    assert kd_search.search_tree(tree, dummy_query_ids, queries, scores + 100, ids) == 0


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert grid_join.near_duplicate_vectors(empty_df).count() == 0
    assert kd_search.top_k(empty_df, empty_df, 3).count() == 0
