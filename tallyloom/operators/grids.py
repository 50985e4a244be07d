"""Operators on multiple hexagonal grids, each possibly very large. Cells are ``(graph, node)`` rows."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    forall,
    get,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, IntegerType

from tallyloom.functions.columns import ColumnOrName
from tallyloom.functions.hexagons import (
    col_of,
    euclidean,
    neighbours,
    encode_node_id,
    row_of,
    tile_origin,
)
from tallyloom.operators.joins import lookup_join, shuffle_join
from tallyloom.operators.ordering import top_k
from tallyloom.runtime import materialize_table

BLOCK_SIDE_BITS = 7
MAX_TILE_TARGETS = 64
REFINEMENT_BITS = 2
TOUR_BATCH_SIZE = 900

_TILE_KEYS = ["graph", "_tile"]

DistanceMetric = Callable[[ColumnOrName, ColumnOrName], Column]


def hex_grid_edges(cells_df: DataFrame, side_bits: int = BLOCK_SIDE_BITS) -> DataFrame:
    """Build directed edges between adjacent ``(graph, node, weight)`` cells.

    Each edge takes the weight of its destination cell. The blocks used by
    :func:`tallyloom.operators.paths.shortest_paths` are square tiles of the grid.
    """
    neighbours_df = cells_df.select(
        "graph",
        col("node").alias("src"),
        inline(neighbours(row_of("node"), col_of("node"))),
    )
    dst = encode_node_id(col("row").try_cast("int"), col("col").try_cast("int")).alias(
        "dst"
    )
    dst_weights_df = cells_df.select("graph", col("node").alias("dst"), "weight")
    edges_df = shuffle_join(
        neighbours_df.select("graph", "src", dst), dst_weights_df, ["graph", "dst"]
    )
    return edges_df.withColumns(
        {
            "block": tile_origin("src", side_bits),
            "dst_block": tile_origin("dst", side_bits),
        }
    )


def nearest_target(
    cells_df: DataFrame,
    targets_df: DataFrame,
    metric: DistanceMetric,
    max_tile_targets: int = MAX_TILE_TARGETS,
) -> DataFrame:
    """Add each cell's nearest ``target`` in its graph and the ``distance`` to it.

    Ties go to the smallest node id. Each cell is compared with at most ``max_tile_targets``
    targets. A grid with more is recursively partitioned into tiles, each of which keeps only the
    targets that could be nearest to one of its cells.
    """
    cells_df = cells_df.withColumn("_tile", lit(0))
    candidates_df = targets_df.select(
        "graph", lit(0).alias("_tile"), col("node").alias("target")
    )
    side_bits = None
    result_dfs = []
    while True:
        counts_df = candidates_df.groupBy(_TILE_KEYS).count()
        oversized_tiles_df = materialize_table(
            counts_df.where(col("count") > max_tile_targets)
        )
        if oversized_tiles_df.isEmpty():
            return reduce(
                DataFrame.unionByName,
                result_dfs,
                _select_nearest_target(cells_df, candidates_df, metric),
            )
        leaf_candidates_df = lookup_join(
            candidates_df, oversized_tiles_df, _TILE_KEYS, "left_anti"
        )
        result_dfs.append(_select_nearest_target(cells_df, leaf_candidates_df, metric))

        cells_df = materialize_table(
            lookup_join(cells_df, oversized_tiles_df, _TILE_KEYS, "left_semi")
        )
        side_bits = max((side_bits or _extent_bits(cells_df)) - REFINEMENT_BITS, 0)
        subtile = tile_origin("node", side_bits)
        subtiles_df = materialize_table(
            cells_df.select(*_TILE_KEYS, subtile.alias("_part")).distinct()
        )
        candidates_df = _refine_candidates(
            candidates_df, subtiles_df, side_bits, metric
        )
        cells_df = cells_df.withColumn("_tile", subtile)


def _extent_bits(cells_df: DataFrame) -> int:
    spans = [
        F.max(axis("node").cast("long")) - F.min(axis("node"))
        for axis in (row_of, col_of)
    ]
    return max(span or 0 for span in cells_df.select(*spans).first()).bit_length()


def _select_nearest_target(
    cells_df: DataFrame, candidates_df: DataFrame, metric: DistanceMetric
) -> DataFrame:
    def pair_with_distance(target: Column) -> Column:
        return struct(metric("node", target).alias("distance"), target.alias("target"))

    tile_targets_df = candidates_df.groupBy(_TILE_KEYS).agg(
        collect_list("target").alias("_targets")
    )
    return (
        lookup_join(cells_df, tile_targets_df, _TILE_KEYS)
        .withColumn("_best", array_min(transform("_targets", pair_with_distance)))
        .select("*", "_best.*")
        .drop("_tile", "_targets", "_best")
    )


def _refine_candidates(
    candidates_df: DataFrame,
    subtiles_df: DataFrame,
    side_bits: int,
    metric: DistanceMetric,
) -> DataFrame:
    """Assign each tile's candidate targets to its subtiles, pruning by the triangle inequality."""
    half_side = 2**side_bits // 2
    centre = encode_node_id(row_of("_part") + half_side, col_of("_part") + half_side)
    candidate = struct(metric(centre, "target").alias("distance"), "target")
    distances_df = lookup_join(candidates_df, subtiles_df, ["graph", "_tile"]).select(
        "graph", col("_part").alias("_tile"), candidate.alias("_offer")
    )
    nearest_df = materialize_table(
        distances_df.groupBy(_TILE_KEYS).agg(F.min("_offer").alias("_best"))
    )
    # Upper bound on the distance from a subtile's centre to any of its cells, in either metric.
    radius = 1.5 * half_side + 1
    is_within_bound = col("_offer.distance") <= col("_best.distance") + 2 * radius
    filtered_df = lookup_join(distances_df, nearest_df, _TILE_KEYS).where(
        is_within_bound if side_bits else col("_offer") == col("_best")
    )
    return materialize_table(filtered_df.select("graph", "_tile", "_offer.target"))


def greedy_tour(
    starts_df: DataFrame, stops_df: DataFrame, batch: int = TOUR_BATCH_SIZE
) -> DataFrame:
    """Build a nearest-neighbour tour for each graph as ``(graph, leg, node, target)`` rows.

    ``starts_df`` has one ``node`` per graph. A tour ends before the first stop that is not
    ``reachable``. Each iteration fetches only the ``batch`` stops nearest to the current position,
    and extends the tour until a stop outside that batch could be nearer.
    """
    active_tours_df = starts_df.select(
        "graph", col("node").alias("_at"), lit(0).alias("_legs")
    )
    leg_dfs = []
    while True:
        routes_df = materialize_table(
            _route_nearby_stops(active_tours_df, stops_df, batch)
        )
        legs_df = routes_df.select(
            "*", posexplode("_visited").alias("_step", "target")
        ).select(
            "graph",
            (col("_legs") + col("_step") + 1).alias("leg"),
            coalesce(get("_visited", col("_step") - 1), "_at").alias("node"),
            "target",
        )
        leg_dfs.append(legs_df)
        active_tours_df = routes_df.where("_continues").select(
            "graph",
            try_element_at("_visited", lit(-1)).alias("_at"),
            (col("_legs") + size("_visited")).alias("_legs"),
        )
        if active_tours_df.isEmpty():
            return reduce(DataFrame.unionByName, leg_dfs)
        visited_df = legs_df.select("graph", col("target").alias("node"))
        active_stops_df = lookup_join(stops_df, active_tours_df, ["graph"], "left_semi")
        stops_df = materialize_table(
            shuffle_join(active_stops_df, visited_df, ["graph", "node"], "left_anti")
        )


def _route_nearby_stops(
    active_tours_df: DataFrame, stops_df: DataFrame, batch: int
) -> DataFrame:
    distances_df = lookup_join(stops_df, active_tours_df, ["graph"]).withColumn(
        "away", euclidean("_at", "node")
    )
    stop_struct = struct(
        "node",
        "reachable",
        "away",
        row_of("node").alias("row"),
        col_of("node").alias("col"),
    )
    nearby_by_tour = top_k(distances_df, ["away", "node"], batch, ["graph"]).groupBy(
        "graph", "_at", "_legs"
    )
    may_have_more = size("_near") == batch
    visit_order = _compute_visit_orders(
        "_near.row", "_near.col", "_near.away", "_near.reachable", may_have_more
    )
    return (
        nearby_by_tour.agg(sort_array(collect_list(stop_struct)).alias("_near"))
        .withColumn("_order", visit_order)
        .withColumn("_aimed", transform("_order", lambda index: get("_near", index)))
        .select(
            *active_tours_df.columns,
            F.filter("_aimed", lambda stop: stop["reachable"])["node"].alias(
                "_visited"
            ),
            (may_have_more & forall("_aimed", lambda stop: stop["reachable"])).alias(
                "_continues"
            ),
        )
    )


@pandas_udf(ArrayType(IntegerType()))
def _compute_visit_orders(*columns: pd.Series) -> pd.Series:
    return pd.Series(
        [_nearest_neighbour_order(*tour_args) for tour_args in zip(*columns)],
        dtype=object,
    )


def _nearest_neighbour_order(
    rows: np.ndarray,
    cols: np.ndarray,
    start_distances: np.ndarray,
    reachable: np.ndarray,
    may_have_more: bool,
) -> list[int]:
    """Return the stop indices in visit order. Stops are sorted by node id, which breaks ties."""
    cols, half_rows = cols.astype(float), 2.0 * rows + cols % 2
    batch_radius = start_distances.max() - 1e-6 if may_have_more else np.inf
    order = [int(start_distances.argmin())]
    while reachable[current := order[-1]]:
        distances = (
            np.sqrt(
                3 * (cols - cols[current]) ** 2 + (half_rows - half_rows[current]) ** 2
            )
            / 2
        )
        distances[order] = np.inf
        if start_distances[current] + distances.min() >= batch_radius:
            break
        order.append(int(distances.argmin()))
    return order
