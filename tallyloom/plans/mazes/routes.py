"""Routing on hexagonal grid mazes, where the cost of entering a cell depends on its kind."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, element_at, lit, transform

from tallyloom.functions.hexagons import (
    DISTANCE_METRICS,
    col_of,
    encode_node_id,
    row_of,
    tile_origin,
)
from tallyloom.functions.numeric import map_values
from tallyloom.operators.grids import (
    BLOCK_SIDE_BITS,
    greedy_tour,
    hex_grid_edges,
    nearest_target,
)
from tallyloom.operators.joins import shuffle_join
from tallyloom.operators.paths import shortest_paths, shortest_routes
from tallyloom.operators.relational import union_results
from tallyloom.runtime import run_in_parallel, materialize_table
from tallyloom.sources.tables import load_table

# The cost of entering a cell of each kind. Other kinds cost 1, and obstacles cannot be entered.
STEP_COSTS = {
    "trap1": 4.0,
    "trap2": 4.0,
    "trap3": 4.0,
    "trap4": 4.0,
    "reward1": 0.5,
    "reward2": 0.5,
}
OBSTACLE = "obstacle"
ENTRY = "entry"
TREASURE = "treasure"
CELL_KEYS = ["graph", "node"]


def load_open_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Load the non-obstacle cells with columns ``graph``, ``node``, ``kind`` and ``weight``."""
    cells = load_table(spark, folder, "maze_cells").filter(col("kind") != OBSTACLE)
    return cells.select(
        col("maze_id").alias("graph"),
        encode_node_id("grid_row", "grid_col").alias("node"),
        "kind",
        coalesce(map_values("kind", STEP_COSTS), lit(1.0)).alias("weight"),
    )


def _filter_by_kind(cells: DataFrame, kind: str) -> DataFrame:
    return cells.filter(col("kind") == kind).select(CELL_KEYS)


def _maze_id() -> Column:
    return col("graph").alias("maze_id")


def _position(node: Column | str, prefix: str) -> tuple[Column, Column]:
    return row_of(node).alias(f"{prefix}_row"), col_of(node).alias(f"{prefix}_col")


def _format_cell(node: Column) -> Column:
    return concat_ws(",", row_of(node), col_of(node))


def _flood_fill(edges: DataFrame, sources: DataFrame, side_bits: int) -> DataFrame:
    """Compute shortest paths to every node reachable from any of a maze's ``sources``."""
    search_cols = {
        "search": lit(0).cast("long"),
        "block": tile_origin("node", side_bits),
    }
    return shortest_paths(edges, sources.withColumns(search_cols))


def maze_hex_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted, directed edges between neighbouring cells."""
    edges = hex_grid_edges(load_open_cells(spark, folder))
    return edges.select(
        _maze_id(), *_position("src", "from"), *_position("dst", "to"), "weight"
    )


def maze_cost_map(
    spark: SparkSession, folder: str, side_bits: int = BLOCK_SIDE_BITS
) -> DataFrame:
    """Return each reachable cell's minimum cost from any entry and its predecessor on that path."""
    cells = load_open_cells(spark, folder)
    edges = materialize_table(hex_grid_edges(cells, side_bits))
    reachable = shuffle_join(
        _flood_fill(edges, _filter_by_kind(cells, ENTRY), side_bits), cells, CELL_KEYS
    )
    return reachable.select(
        _maze_id(),
        *_position("node", "grid"),
        "kind",
        "cost",
        *_position("previous", "prev"),
    )


def maze_nearest_treasure(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's nearest treasure in its maze, by Euclidean and by hex-step distance."""
    cells = load_open_cells(spark, folder)
    treasures = _filter_by_kind(cells, TREASURE)
    results = run_in_parallel(
        spark,
        lambda metric: nearest_target(cells.select(CELL_KEYS), treasures, metric),
        DISTANCE_METRICS.values(),
    )
    return union_results(dict(zip(DISTANCE_METRICS, results)), "metric").select(
        _maze_id(),
        *_position("node", "grid"),
        "metric",
        *_position("target", "target"),
        "distance",
    )


def maze_treasure_routes(
    spark: SparkSession, folder: str, side_bits: int = BLOCK_SIDE_BITS
) -> DataFrame:
    """Build a greedy nearest-treasure tour from each maze's entry, using shortest paths per leg.

    The visit order depends only on Euclidean distance, so it is computed first. The legs of all
    mazes are then routed in a single batch.
    """
    cells = load_open_cells(spark, folder)
    edges = materialize_table(hex_grid_edges(cells, side_bits))
    entries = (
        _filter_by_kind(cells, ENTRY).groupBy("graph").agg(F.min("node").alias("node"))
    )
    reachable = _flood_fill(edges, entries, side_bits).select(
        *CELL_KEYS, lit(True).alias("reachable")
    )
    treasures = shuffle_join(
        _filter_by_kind(cells, TREASURE), reachable, CELL_KEYS, "left"
    ).fillna(False)
    legs = greedy_tour(entries, treasures).select(
        *CELL_KEYS,
        "target",
        col("leg").cast("long").alias("search"),
        tile_origin("node", side_bits).alias("block"),
    )
    return shortest_routes(edges, legs).select(
        _maze_id(),
        col("search").cast("int").alias("leg"),
        *_position(element_at("route", 1), "from"),
        *_position(element_at("route", -1), "to"),
        "cost",
        transform("route", _format_cell).alias("route"),
    )
