"""Distributed weighted shortest paths over multiple graphs of any size.

Nodes are partitioned into *blocks* of bounded size. In each iteration, every task runs Dijkstra's
algorithm within its blocks, and Spark shuffles the costs that cross a block boundary to the
neighbouring blocks as *candidates*. The iteration count therefore depends on the number of blocks
on a route rather than its edges, and a single-block graph finishes in one iteration. Between
iterations, node labels are stored as one row per search and block.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    nullif,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.columns import collect_list_ordered
from tallyloom.operators.joins import cogroup, shuffle_join
from tallyloom.runtime import IterationStateTable, to_arrow_table, materialize_table

SEARCH = ["graph", "search"]
BLOCK = ["graph", "block"]
PIECE = ["graph", "search", "block"]
SEARCHES_PER_LANE = 64

_IDS = pa.list_(pa.int64())
_LABEL = {
    "node": _IDS,
    "cost": pa.list_(pa.float64()),
    "previous": _IDS,
    "previous_block": _IDS,
}
_KEYS = dict.fromkeys([*PIECE, "target"], pa.int64())
# "frontier" is a candidate row's minimum cost; "arrival" is the target's cost, if the row has it.
_LABELS = pa.schema(
    _KEYS | {"frontier": pa.float64(), "arrival": pa.float64()} | _LABEL
)
_WALKS = pa.schema(_KEYS | {"nodes": _IDS})

# Maps a node to (cost, predecessor, predecessor's block). A source is its own predecessor.
NodeLabels = dict[int, tuple[float, int, int]]


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` and predecessor, ``previous``.

    Ties are broken by the smallest predecessor ID.

    ``edges`` has ``graph``, ``block``, ``src``, ``dst``, ``dst_block`` and a positive ``weight``,
    and is scanned once per iteration. ``sources`` has ``graph``, ``search``, ``block`` and
    ``node``, all bigint; a search may have multiple sources.
    """
    labels = _run_block_search(
        edges, sources.withColumn("target", lit(None).cast("long"))
    )
    nodes = labels.select(*SEARCH, inline(arrays_zip("node", "cost", "previous")))
    return nodes.withColumn("previous", nullif("previous", "node"))


def shortest_routes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``route`` (a node list) of each search that reaches its ``target``.

    Inputs are as for :func:`shortest_paths`. Paths that cost more than the target are pruned.
    """
    labels = materialize_table(_run_block_search(edges, sources))
    reached_targets = labels.dropna(subset="arrival")
    cursors = reached_targets.select(*_KEYS)
    route_segments = []
    while not route_segments or not cursors.isEmpty():
        cursor_labels = shuffle_join(labels.drop("target"), cursors, PIECE)
        backtracked = materialize_table(
            cursor_labels.mapInArrow(_backtrack_routes, from_arrow_schema(_WALKS))
        )
        route_segments.append(
            backtracked.withColumn("order", lit(-len(route_segments)))
        )
        cursors = backtracked.dropna(subset="target").drop("nodes")
    route = flatten(collect_list_ordered("nodes", "order"))
    routes = (
        reduce(DataFrame.unionByName, route_segments)
        .groupBy(SEARCH)
        .agg(route.alias("route"))
    )
    return shuffle_join(
        reached_targets.select(*SEARCH, col("arrival").alias("cost")), routes, SEARCH
    )


def _run_block_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Relax edges until convergence. Each iteration processes only blocks that have candidates."""
    active_blocks = active_labels = _build_initial_candidates(sources)
    inactive_labels, finished_labels = [], []
    state_table = IterationStateTable()
    active_blocks_table = IterationStateTable()
    while True:
        relaxed = _cogroup_with_salting(
            active_labels, edges, active_blocks
        ).applyInArrow(_relax_block, from_arrow_schema(_LABELS))
        state = state_table.replace(
            reduce(DataFrame.unionByName, inactive_labels, relaxed)
        )
        accepted_labels = state.where(isnull("frontier"))
        active_blocks = active_blocks_table.replace(_get_active_blocks(state))
        if active_blocks.isEmpty():
            return reduce(DataFrame.unionByName, finished_labels, accepted_labels)
        active_searches = active_blocks.select(SEARCH).distinct()
        finished_labels.append(
            materialize_table(
                shuffle_join(accepted_labels, active_searches, SEARCH, "left_anti")
            )
        )
        unfinished_labels = shuffle_join(
            accepted_labels, active_searches, SEARCH, "left_semi"
        )
        inactive_labels = [
            shuffle_join(unfinished_labels, active_blocks, PIECE, "left_anti")
        ]
        active_labels = shuffle_join(state, active_blocks, PIECE)


def _cogroup_with_salting(
    active_labels: DataFrame, edges: DataFrame, active_blocks: DataFrame
) -> PandasCogroupedOps:
    """Cogroup by block, salting blocks with many searches and replicating edges per ``lane``."""
    salt_counts = active_blocks.groupBy(BLOCK).agg(
        ceil(count("*") / SEARCHES_PER_LANE).alias("lanes")
    )
    search_salt = pmod(xxhash64("search"), col("lanes"))
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    return cogroup(
        shuffle_join(active_labels, salt_counts, BLOCK).withColumn("lane", search_salt),
        shuffle_join(edges, salt_counts, BLOCK).withColumn("lane", all_salts),
        [*BLOCK, "lane"],
    )


def _build_initial_candidates(sources: DataFrame) -> DataFrame:
    return sources.select(
        *_KEYS,
        lit(0.0).alias("frontier"),
        lit(math.inf).alias("bound"),
        F.array("node").alias("node"),
        F.array(lit(0.0)).alias("cost"),
        F.array("node").alias("previous"),
        F.array("block").alias("previous_block"),
    )


def _get_active_blocks(state: DataFrame) -> DataFrame:
    """Return blocks where a search has a candidate below ``bound``, its best known target cost."""
    bounds = state.groupBy(SEARCH).agg(
        coalesce(F.min("arrival"), lit(math.inf)).alias("bound")
    )
    candidates = shuffle_join(state, bounds, SEARCH).where(
        col("frontier") < col("bound")
    )
    return candidates.select(*PIECE, "bound").distinct()


def _unpack_labels(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[dict, NodeLabels]]:
    """Yield each row's scalar columns and its labels keyed by node."""
    label_arrays = zip(*(rows[name].to_numpy(zero_copy_only=False) for name in _LABEL))
    for row, arrays in zip(rows.drop_columns(list(_LABEL)).to_pylist(), label_arrays):
        nodes, *fields = (array.tolist() for array in arrays)
        yield row, dict(zip(nodes, zip(*fields)))


def _build_adjacency_list(edges: pa.Table) -> dict[int, list]:
    columns = [
        edges[name].to_numpy().tolist()
        for name in ("src", "dst", "dst_block", "weight")
    ]
    adjacency = defaultdict(list)
    for src, *edge in zip(*columns):
        adjacency[src].append(edge)
    return adjacency


def _relax_block(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one block for every search that has candidates in it."""
    if not rows.num_rows:
        return _LABELS.empty_table()
    graph, current_block = (rows[name][0].as_py() for name in BLOCK)
    adjacency = _build_adjacency_list(edges)
    labels_by_search = defaultdict(dict)
    candidates_by_search = defaultdict(list)
    for row, labels in _unpack_labels(rows):
        if row["frontier"] is None:
            labels_by_search[row["search"]] = labels
        else:
            candidates_by_search[
                row["search"], row["target"], row["bound"]
            ] += labels.items()
    results = []
    for (search, target, bound), candidates in candidates_by_search.items():
        for block, labels in _dijkstra(
            adjacency,
            current_block,
            labels_by_search[search],
            candidates,
            target,
            bound,
        ).items():
            costs, *predecessor_fields = zip(*labels.values())
            frontier = None if block == current_block else min(costs)
            arrival = (
                labels[target][0]
                if block == current_block and target in labels
                else None
            )
            results.append(
                (
                    graph,
                    search,
                    block,
                    target,
                    frontier,
                    arrival,
                    [*labels],
                    costs,
                    *predecessor_fields,
                )
            )
    return to_arrow_table(results, _LABELS)


def _dijkstra(
    adjacency: dict[int, list],
    current_block: int,
    current_labels: NodeLabels,
    candidates: list,
    target: int | None,
    bound: float,
) -> dict[int, NodeLabels]:
    """Return the current block's updated labels and the new candidates for other blocks."""
    labels_by_block = defaultdict(dict, {current_block: current_labels})
    queue = []

    def relax(block: int, node: int, label: tuple[float, int, int]) -> None:
        best = labels_by_block[block].get(node, (math.inf,))
        if label < best:
            labels_by_block[block][node] = label
            if block == current_block and label[0] < best[0]:
                heapq.heappush(queue, (label[0], node))

    for node, label in candidates:
        relax(current_block, node, label)
    while queue:
        cost, node = heapq.heappop(queue)
        if cost >= bound or node == target:
            break
        if cost == current_labels[node][0]:
            for neighbour, block, weight in adjacency[node]:
                relax(block, neighbour, (cost + weight, node, current_block))
    return labels_by_block


def _backtrack_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backtrack from each target to a source or block boundary.

    Each output row holds the route segment, plus the block and node to resume from. The node is
    null once a source is reached.
    """
    for batch in batches:
        route_segments = []
        for row, labels in _unpack_labels(batch):
            node = row["target"]
            block = row["block"]
            nodes = []
            while node is not None and block == row["block"]:
                nodes.append(node)
                _, previous, block = labels[node]
                node = None if previous == node else previous
            route_segments.append(
                (row["graph"], row["search"], block, node, nodes[::-1])
            )
        yield from to_arrow_table(route_segments, _WALKS).to_batches()
