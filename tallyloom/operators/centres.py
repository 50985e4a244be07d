"""Lloyd's k-means algorithm on dense points, with multiple runs sharing each pass over the data.

MLlib needs a job and a shuffle for every iteration of every run. Here a single job updates the
centroids of all runs with the same update rule, and collects only a sum per task, run and centroid.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallyloom.functions.vectors import arrow_to_matrix
from tallyloom.operators.splits import MAX_TRAINING_ROWS_PER_TASK
from tallyloom.runtime import bounded_tasks, materialize


def fit_centroids(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[tuple[np.ndarray, float]]:
    """Return each run's final centroids and the cost of its last cluster assignment.

    ``points`` has an MLlib vector column ``features`` and a weight column ``copies``. ``starts``
    holds the initial centroids of each run. A run converges once no centroid moves by more than
    ``tolerance``. The centroid of an empty cluster is left unchanged.
    """
    blocks_df = _to_matrix_blocks(points)
    centroids = dict(enumerate(starts))
    assignment_centroids = dict(enumerate(starts))
    active_runs = dict(centroids)
    for _ in range(max_iterations):
        assignment_centroids |= active_runs
        for run_id, sums in _sum_over_blocks(
            blocks_df, active_runs, _compute_cluster_sums
        ).items():
            previous = active_runs.pop(run_id)
            totals, weights = np.split(sums.reshape(len(previous), -1), [-1], axis=1)
            centroids[run_id] = np.divide(
                totals, weights, out=previous.copy(), where=weights > 0
            )
            if (((centroids[run_id] - previous) ** 2).sum(axis=1) > tolerance**2).any():
                active_runs[run_id] = centroids[run_id]
        if not active_runs:
            break
    costs = _sum_over_blocks(blocks_df, assignment_centroids, _compute_costs)
    return [
        (final_centroids, costs[run_id].item())
        for run_id, final_centroids in centroids.items()
    ]


def _to_matrix_blocks(points: DataFrame) -> DataFrame:
    """Serialize each batch of points as a matrix with a row per feature and a last row of weights."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.vstack(
                [arrow_to_matrix(batch["at"]).T, batch["copies"].to_numpy()],
                dtype=float,
            )
            yield pa.record_batch({"size": [len(batch)], "block": [block.tobytes()]})

    num_tasks = bounded_tasks(
        points.sparkSession, points.count(), MAX_TRAINING_ROWS_PER_TASK
    )
    arrays_df = points.select(vector_to_array("features").alias("at"), "copies")
    blocks_df = arrays_df.mapInArrow(serialize_batches, "size long, block binary")
    return materialize(
        blocks_df.repartition(min(num_tasks, points.rdd.getNumPartitions()))
    )


def _sum_over_blocks(
    blocks_df: DataFrame, centroids: Mapping[int, np.ndarray], block_fn: Callable
) -> dict[int, np.ndarray]:
    """Apply ``block_fn`` to every block and sum the results for each run."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for size, block in zip(batch["size"].to_pylist(), batch["block"]):
                matrix = np.frombuffer(block.as_py()).reshape(-1, size)
                for run_id, block_sum in zip(
                    centroids, block_fn(matrix[:-1], matrix[-1], centroids)
                ):
                    sums[run_id] = sums.get(run_id, 0) + block_sum
        if sums:
            serialized = [run_sum.tobytes() for run_sum in sums.values()]
            yield pa.record_batch({"start": list(sums), "sums": serialized})

    totals = dict.fromkeys(centroids, 0)
    for run_id, sums in blocks_df.mapInArrow(
        sum_partition, "start long, sums binary"
    ).collect():
        totals[run_id] += np.frombuffer(sums)
    return totals


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (point_coords - centroid_coords[:, None]) ** 2
        for point_coords, centroid_coords in zip(points, centroids.T)
    )


def _compute_costs(
    points: np.ndarray, weights: np.ndarray, starts: Mapping[int, np.ndarray]
) -> Iterator[np.ndarray]:
    for centroids in starts.values():
        yield _squared_distances(points, centroids).min(axis=0) @ weights


def _compute_cluster_sums(
    points: np.ndarray, weights: np.ndarray, starts: Mapping[int, np.ndarray]
) -> Iterator[np.ndarray]:
    """For each run, yield every cluster's weighted sum of points followed by its total weight.

    The matrix product loses precision, so near-ties are recomputed with direct distances. Exact
    ties go to the first centroid.
    """
    augmented = np.vstack([points, np.ones_like(weights)])
    weighted = (augmented * weights).T
    error_bound = 1e-12 * (points**2).sum(axis=0)
    for centroids in starts.values():
        squared_norms = (centroids**2).sum(axis=1)
        distance_scores = np.column_stack([-2 * centroids, squared_norms]) @ augmented
        is_nearest = ~(
            distance_scores
            > distance_scores.min(axis=0) + error_bound + 1e-12 * squared_norms.max()
        )
        if np.count_nonzero(is_nearest) > len(weights):
            near_ties = np.flatnonzero(is_nearest.sum(axis=0) > 1)
            labels = _squared_distances(points[:, near_ties], centroids).argmin(axis=0)
            is_nearest[:, near_ties] = np.arange(len(centroids))[:, None] == labels
        yield is_nearest.astype(float) @ weighted
