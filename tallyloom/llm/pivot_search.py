"""Exact top-k inner product search over integer vectors, using precomputed pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference of their
distances to any pivot (Micó, Oncina and Vidal, 1994). The largest such difference gives an upper
bound on their inner product, so candidates are scored in descending order of that bound until no
remaining bound reaches the k-th best score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyloom.operators.joins import cogroup
from tallyloom.operators.ordering import top_k
from tallyloom.runtime import IterationStateTable, materialize_table

# Bounds are relaxed by this fraction of the largest vector norm, well above any rounding error.
_DISTANCE_TOLERANCE = 1e-5
_INITIAL_BATCH_SIZE = 32
_ROUND_GROWTH_FACTOR = 8
_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of range."""
    return transform(
        vector,
        lambda x: when(F.abs(x) < 2.0**62 / scale, F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and a materialized ``table`` of ``vec_id``, ``vector`` and ``distances``."""

    pivots: np.ndarray
    table: DataFrame


def build_index(
    vectors_df: DataFrame, pivots: int = 48, sample_size: int = 2048
) -> PivotIndex:
    """Build a pivot index from rows of ``vec_id`` and integer ``vector``.

    Pivots are selected by farthest-first traversal of ``sample_size`` rows; they affect search
    speed but never the result. Rows with a null id, vector or component are dropped, as are vectors
    whose norm could overflow a 64-bit score. Vectors with fewer dimensions are zero-padded.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    pivot_vectors = _select_farthest_pivots(
        _to_padded_matrix(sample["vector"]).astype(float), pivots
    )

    @arrow_udf("array<float>")
    def distances_udf(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(_to_padded_matrix(vectors), pivot_vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(pivot_vectors), distances.ravel()
        )

    return PivotIndex(
        pivot_vectors,
        materialize_table(valid_df.withColumn("distances", distances_udf("vector"))),
    )


def search(
    index: PivotIndex,
    queries_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries_df`` has the same schema and validity rules as the indexed rows. Ties are broken by
    the smaller ``vec_id``, and duplicate ids keep the lexicographically greatest vector. Both sides
    are hash-partitioned into blocks of about ``block_rows`` rows, and a task searches one pair of
    blocks at a time.

    The index is searched in rounds of geometrically increasing size. A query's current k-th best
    score is its minimum score for the next round. Apart from ties, the number of hits to merge
    therefore grows logarithmically with the number of blocks.
    """
    queries_df, pivots = (
        materialize_table(_filter_valid_vectors(queries_df)),
        index.pivots,
    )
    num_query_blocks, num_index_blocks = (
        -(-df.count() // block_rows) or 1 for df in (queries_df, index.table)
    )

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        other_blocks: range,
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        other_block_id = explode(sequence(lit(other_blocks[0]), lit(other_blocks[-1])))
        return df.select(
            "*", block_id.alias(block_col), other_block_id.alias(other_col)
        )

    def search_block_pair(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not index_table.num_rows:
            return _HITS_SCHEMA.empty_table()
        block = PivotBlock(index_table)
        query_ids, vectors, row_indices = _deduplicate_by_id(query_table)
        min_scores = (
            query_table["floor"].fill_null(_NO_SCORE_THRESHOLD).to_numpy()[row_indices]
        )
        hits = []
        for query_id, min_score, *query_args in zip(
            query_ids, min_scores, vectors, _pivot_distances(vectors, pivots)
        ):
            ids, scores, _ = block.best(
                *query_args, k, query_id if exclude_self else None, min_score
            )
            hits.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)

    index_df = assign_block_pairs(
        index.table, "block", num_index_blocks, "query_block", range(num_query_blocks)
    )
    round_queries_df = queries_df.withColumn("floor", lit(None).cast("long"))
    top_k_df = None
    top_k_state = IterationStateTable()
    for round_blocks in _iter_search_rounds(num_index_blocks):
        block_pairs = cogroup(
            assign_block_pairs(
                round_queries_df, "query_block", num_query_blocks, "block", round_blocks
            ),
            index_df.filter(col("block").between(round_blocks[0], round_blocks[-1])),
            ["query_block", "block"],
        )
        hits_df = block_pairs.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score long"
        )
        hits_df = (
            hits_df if top_k_df is None else hits_df.unionByName(top_k_df.drop("rank"))
        )
        top_k_df = top_k_state.replace(
            top_k(hits_df, [desc("score"), "vec_id"], k, ["query_id"], "rank")
        )
        min_scores_df = top_k_df.filter(col("rank") == k).select("query_id", "score")
        round_queries_df = queries_df.join(
            min_scores_df.toDF("vec_id", "floor"), "vec_id", "left"
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class PivotBlock:
    """One block of the pivot index, searched in memory by a single task."""

    def __init__(self, index_table: pa.Table):
        self.ids, self.vectors, row_indices = _deduplicate_by_id(index_table)
        self.distances = np.ascontiguousarray(
            _to_padded_matrix(index_table["distances"])[row_indices].T
        )
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        self.scale = np.sqrt(self.squares.max()) + float(self.distances.max())

    def best(
        self,
        query: np.ndarray,
        query_distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        floor: int = _NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of rows scored.

        Rows that score below ``floor`` are excluded.
        """
        squared_norm = np.square(query, dtype=float).sum()
        tolerance = _DISTANCE_TOLERANCE * (self.scale + np.sqrt(squared_norm))
        diffs = self.distances - query_distances[:, None]
        min_distances = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0).astype(float) - tolerance, 0
        )
        upper_bounds = (
            squared_norm + self.squares - min_distances**2
        ) / 2 + tolerance**2
        candidates = np.flatnonzero((upper_bounds >= floor) & (self.ids != excluded_id))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        query = _pad_columns(
            query[None, : self.vectors.shape[1]], self.vectors.shape[1]
        )[0]
        ids = self.ids[:0]
        scores = self.ids[:0]
        num_scored = 0
        while len(candidates):
            batch, candidates = np.split(
                candidates, [max(num_scored, k, _INITIAL_BATCH_SIZE)]
            )
            num_scored += len(batch)
            batch_scores = np.einsum("ij,j->i", self.vectors.take(batch, axis=0), query)
            batch = batch[batch_scores >= floor]
            batch_scores = batch_scores[batch_scores >= floor]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                floor = scores[-1]
                candidates = candidates[upper_bounds[candidates] >= floor]
        return ids, scores, num_scored


def _iter_search_rounds(num_blocks: int) -> Iterator[range]:
    start, stop = 0, _ROUND_GROWTH_FACTOR
    while start < num_blocks:
        yield range(start, min(stop, num_blocks))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    padding = width - matrix.shape[1]
    return np.pad(matrix, ((0, 0), (0, padding))) if padding > 0 else matrix


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids, each id's lexicographically greatest vector, and its row index."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_padded_matrix(table["vector"])
    order = np.lexsort((*-vectors.T[::-1], ids))
    row_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[row_indices], vectors[row_indices], row_indices


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = _pad_columns(vectors.astype(float), pivots.shape[1])
    pivots = _pad_columns(pivots, vectors.shape[1])
    squared_distances = (
        (vectors**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0)).astype(np.float32)


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    min_distances = np.full(len(sample), np.inf)
    pivot_indices = []
    for _ in range(min(num_pivots, len(sample))):
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices]
