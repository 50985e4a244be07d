"""Tests for routing on grids that span many blocks, checked against brute-force results."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.functions.hexagons import DISTANCE_METRICS, col_of, row_of
from tallyloom.operators import paths
from tallyloom.operators.grids import greedy_tour, nearest_target
from tallyloom.operators.joins import cogroup
from tallyloom.plans.mazes import routes, sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    run_duckdb_sql,
    collect_tuples,
    write_table,
)

SCHEMA = "maze_id long, grid_row int, grid_col int, kind string"
CELL_KIND_WEIGHTS = {
    "empty": 50,
    "obstacle": 15,
    "trap2": 15,
    "reward1": 15,
    "treasure": 5,
}
SMALL_BLOCK_SIZE = 3


def _make_random_maze(seed, size):
    rng = random.Random(seed)
    cells = {
        (r, c): rng.choices(list(CELL_KIND_WEIGHTS), CELL_KIND_WEIGHTS.values())[0]
        for r in range(size)
        for c in range(size)
    }
    return cells | {
        (1, 1): "entry",
        (size - 2, 3): "entry",
        (size + 3, size // 2): "treasure",
    }


MAZES = {
    1: _make_random_maze(1, 18),
    2: _make_random_maze(2, 7),
    3: {(0, 0): "treasure"},
    4: {(0, 0): "entry"},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (maze_id, *cell, kind)
        for maze_id, cells in MAZES.items()
        for cell, kind in cells.items()
    ]
    return write_table(tmp_path_factory.mktemp("mazes"), "maze_cells", rows, SCHEMA)


def _scaled_squared_distance(a, b):
    """Return four times the squared Euclidean distance between two hex cell centres."""
    return 3 * (a[1] - b[1]) ** 2 + (2 * (a[0] - b[0]) + a[1] % 2 - b[1] % 2) ** 2


def _compute_shortest_path_costs(cells, start):
    costs, queue = {start: 0.0}, [start]
    while queue:
        row, col = current = queue.pop(0)
        for neighbour in (
            (row + dr, col + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
        ):
            if (
                _scaled_squared_distance(current, neighbour) == 4
                and cells.get(neighbour, "obstacle") != "obstacle"
            ):
                cost = costs[current] + routes.STEP_COSTS.get(cells[neighbour], 1)
                if cost < costs.get(neighbour, cost + 1):
                    costs[neighbour] = cost
                    queue.append(neighbour)
    return costs


def _compute_expected_tour(cells):
    stops = sorted(cell for cell, kind in cells.items() if kind == "entry")[:1]
    unvisited = {cell for cell, kind in cells.items() if kind == "treasure"}
    while stops and unvisited:
        stops.append(
            min(
                unvisited,
                key=lambda cell: (_scaled_squared_distance(stops[-1], cell), cell),
            )
        )
        unvisited.remove(stops[-1])
    return stops


def test_costs_propagate_across_block_boundaries(spark, folder):
    costs_df = routes.maze_cost_map(spark, folder, side_bits=SMALL_BLOCK_SIZE)
    assert_same_rows(collect_dicts(costs_df), run_duckdb_sql(sql.MAZE_COST_MAP, folder))


def test_treasure_routes_are_shortest_paths_and_stop_at_unreachable_target(
    spark, folder
):
    expected = []
    for maze_id, cells in MAZES.items():
        for leg, (start, end) in enumerate(pairwise(_compute_expected_tour(cells)), 1):
            if (cost := _compute_shortest_path_costs(cells, start).get(end)) is None:
                break
            expected.append((maze_id, leg, *start, *end, cost))
    legs = collect_tuples(
        routes.maze_treasure_routes(spark, folder, side_bits=SMALL_BLOCK_SIZE)
    )
    assert len(expected) > 5
    assert [leg[:-1] for leg in legs] == expected
    for maze_id, _, *endpoints, cost, route in legs:
        cells = [tuple(map(int, cell.split(","))) for cell in route]
        assert [*cells[0], *cells[-1]] == endpoints
        assert all(
            _scaled_squared_distance(a, b) == 4 and MAZES[maze_id][b] != "obstacle"
            for a, b in pairwise(cells)
        )
        assert (
            sum(routes.STEP_COSTS.get(MAZES[maze_id][cell], 1) for cell in cells[1:])
            == cost
        )


def test_greedy_tour_in_small_batches_matches_brute_force(spark, folder):
    cells_df = routes.load_open_cells(spark, folder).filter("graph = 1")
    start_df = (
        cells_df.filter("kind = 'entry'")
        .groupBy("graph")
        .agg(F.min("node").alias("node"))
    )
    stops_df = cells_df.filter("kind = 'treasure'").withColumn("reachable", lit(True))
    legs_df = greedy_tour(start_df, stops_df, batch=9).select(
        "leg", row_of("target"), col_of("target")
    )
    assert [leg[1:] for leg in collect_tuples(legs_df)] == _compute_expected_tour(
        MAZES[1]
    )[1:]


@pytest.mark.parametrize("metric", DISTANCE_METRICS)
def test_refining_dense_tiles_does_not_change_nearest_target(spark, folder, metric):
    cells_df = routes.load_open_cells(spark, folder)
    args = (
        cells_df.select("graph", "node"),
        cells_df.filter("kind = 'treasure'"),
        DISTANCE_METRICS[metric],
    )
    assert collect_tuples(nearest_target(*args, max_tile_targets=3)) == collect_tuples(
        nearest_target(*args)
    )


def test_searches_in_hot_block_are_split_across_groups(table, monkeypatch):
    group_counts = []

    def cogroup_spy(searches, edges, keys):
        group_counts.append(searches.select(keys).distinct().count())
        return cogroup(searches, edges, keys)

    monkeypatch.setattr(paths, "cogroup", cogroup_spy)
    edge_rows = [(0, 0, node, node + 1, 0, 1.0) for node in range(9)]
    edges = table(
        edge_rows,
        "graph long, block long, src long, dst long, dst_block long, weight double",
    )
    source_rows = [(0, search_id, 0, search_id % 9, 9) for search_id in range(300)]
    sources = table(
        source_rows, "graph long, search long, block long, node long, target long"
    )
    costs = collect_tuples(paths.shortest_routes(edges, sources), "search", "cost")
    assert costs == [(search_id, 9 - search_id % 9) for search_id in range(300)]
    assert group_counts == [5]


@pytest.mark.parametrize(
    "job",
    [
        routes.maze_hex_edges,
        routes.maze_cost_map,
        routes.maze_treasure_routes,
    ],
)
def test_cells_are_not_auto_broadcast_based_on_file_size(
    spark, tmp_path, stored_plans, job
):
    rows = [(1, 0, 0, "entry"), (1, 0, 1, "empty"), (1, 0, 2, "treasure")]
    result_df = job(spark, write_table(tmp_path, "maze_cells", rows, SCHEMA))
    plan_lines = "".join([*stored_plans, get_executed_plan(result_df)]).splitlines()
    # Size-checked lookups may be broadcast; their null-safe join keys identify them in the plan.
    assert not [
        line
        for line in plan_lines
        if "BroadcastHashJoin" in line and "isnull(" not in line
    ]
