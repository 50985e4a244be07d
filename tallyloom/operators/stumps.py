"""Gradient-boosted stumps on sparse features, training many configurations in shared passes.

MLlib stores a bin for every feature of every row, including zeros, and does so once per model. This
module stores only the non-zero values, once. In each round, tasks sum the residuals of their rows
per *cell* (one bin of one feature); a shuffle then merges these histograms per model and selects
the best split.

As in MLlib, the algorithm follows Friedman (2001): the first tree is fitted to the labels encoded
as -1 and 1, and each later tree to the negative gradient of the log loss, scaled by the learning
rate.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    collect_list,
    inline,
    lit,
    posexplode,
    rand,
    transform,
    unwrap_udt,
)

from tallyloom.functions.numeric import finite
from tallyloom.functions.vectors import matrix_to_arrow, arrow_to_matrix
from tallyloom.operators.binning import BINS, split_thresholds
from tallyloom.operators.classifiers import Boosting
from tallyloom.operators.ordering import top_k
from tallyloom.operators.splits import DEFAULT_SEED
from tallyloom.runtime import materialize

ROWS_PER_TASK = 50_000
# Residuals are rounded to multiples of this so that their sums do not depend on summation order.
_RESIDUAL_QUANTIZATION_STEP = 2.0**-20


class FeatureBins(NamedTuple):
    """Each feature's split thresholds, first cell index, and index of the cell containing zero.

    ``starts`` has one extra trailing entry, the total number of cells.
    """

    thresholds: list[np.ndarray]
    starts: np.ndarray
    zeros: np.ndarray


class Stump(NamedTuple):
    """A tree that predicts ``below`` if a row's cell for ``feature`` is <= ``cell``, else ``above``."""

    feature: int
    cell: int
    below: float
    above: float


def score_boosted_stumps(df: DataFrame, learners: Sequence[Boosting]) -> DataFrame:
    """Train each learner and return its predicted ``probability`` for every held-out row.

    ``df`` must have ``id``, a 0/1 ``label``, a ``trains`` flag and an MLlib vector ``features``. The
    learners must have depth 1 and use all rows. Output column ``place`` indexes ``learners``.
    """
    holdout_df = df.filter("not trains")
    thresholds = split_thresholds(df.withColumn("trial", lit(0))).get(0)
    if thresholds is None:
        default_scores = posexplode(lit([0.0] * len(learners))).alias(
            "place", "probability"
        )
        return holdout_df.select("id", "label", default_scores)
    for feature, values in _collect_low_cardinality_values(df.filter("trains")).items():
        thresholds[feature] = (values[:-1] + values[1:]) / 2
    starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
    cells = FeatureBins(
        thresholds,
        starts,
        starts[:-1] + [edges.searchsorted(0) for edges in thresholds],
    )
    models = _fit_stumps(df.filter("trains"), cells, learners)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = _compute_margins(
                cells, models, len(batch), *_index_rows_by_bin(cells, batch)
            )
            probabilities = matrix_to_arrow((1 + np.tanh(margins.T)) / 2)
            yield batch.select(["id", "label"]).append_column("chances", probabilities)

    template_df = holdout_df.select(
        "id", "label", lit(None).cast("array<double>").alias("chances")
    )
    scored_df = _entries(holdout_df).mapInArrow(score_batches, template_df.schema)
    return scored_df.select(
        "id", "label", posexplode("chances").alias("place", "probability")
    )


def _collect_low_cardinality_values(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Return the sorted distinct values, including zero, of features with at most ``BINS`` values."""
    entries_df = _entries(train_df).select(inline(arrays_zip("indices", "values")))
    distinct_df = (
        entries_df.toDF("feature", "value").filter(finite("value") != 0).distinct()
    )
    grouped = top_k(distinct_df, ["value"], BINS, ["feature"]).groupBy("feature")
    feature_values = grouped.agg(collect_list("value")).collect()
    return {
        feature: np.sort([0.0, *values])
        for feature, values in feature_values
        if len(values) < BINS
    }


def _fit_stumps(
    train_df: DataFrame, cells: FeatureBins, learners: Sequence[Boosting]
) -> list[list[Stump]]:
    entries_df = _entries(train_df).repartition(
        train_df.count() // ROWS_PER_TASK + 2, "id"
    )
    blocks_df = materialize(
        entries_df.mapInArrow(
            partial(_serialize_batches, cells),
            "labels binary, rows binary, offsets binary",
        )
    )
    models = [[] for _ in learners]
    max_rounds = max(learner.rounds for learner in learners)
    uniform_samples = _generate_uniform_samples(
        train_df.sparkSession, max_rounds, len(cells.thresholds)
    )

    def select_split(partial_histograms: pa.Table) -> pa.Table:
        model_idx = partial_histograms["place"][0].as_py()
        histogram = sum(
            np.frombuffer(part.as_py()) for part in partial_histograms["sums"]
        ).reshape(2, -1)
        learner = learners[model_idx]
        round_idx = len(models[model_idx])
        features = _reservoir_sample(
            uniform_samples[round_idx], learner.max_features or len(cells.thresholds)
        )
        stump = _find_best_stump(
            cells, features, histogram, learner.rate if round_idx else 1.0
        )
        return pa.Table.from_pylist([{"place": model_idx, **stump._asdict()}])

    for round_idx in range(max_rounds):
        histograms_df = blocks_df.mapInArrow(
            partial(_sum_residuals, cells, models), "place long, sums binary"
        )
        splits_df = histograms_df.groupBy("place").applyInArrow(
            select_split,
            "place long, feature long, cell long, below double, above double",
        )
        for model_idx, *stump in splits_df.collect():
            if round_idx < learners[model_idx].rounds:
                models[model_idx].append(Stump(*stump))
    return models


def _generate_uniform_samples(
    spark: SparkSession, num_rounds: int, features: int
) -> np.ndarray:
    """Generate one uniform sample per round and feature, seeded to match an MLlib fit."""
    seeds = [
        spark._jvm.java.util.Random(DEFAULT_SEED + round_idx).nextLong()
        for round_idx in range(num_rounds)
    ]
    samples_df = spark.range(0, features, numPartitions=1).select(
        F.array(*map(rand, seeds))
    )
    return arrow_to_matrix(samples_df.toArrow()[0]).T


def _reservoir_sample(uniform_samples: np.ndarray, size: int) -> np.ndarray:
    """Sample ``size`` feature indices, or return all of them if there are fewer."""
    reservoir = np.arange(min(size, len(uniform_samples)))
    for feature, sample in zip(range(size, len(uniform_samples)), uniform_samples):
        if (slot := int(sample * (feature + 1))) < size:
            reservoir[slot] = feature
    return reservoir


def _entries(df: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], transform(vector["values"], lambda _, i: i))
    return df.select(
        "id", "label", indices.alias("indices"), vector["values"].alias("values")
    )


def _index_rows_by_bin(
    cells: FeatureBins, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of every stored value, sorted by cell, and each cell's start offset."""
    features, values = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    row_indices = np.arange(len(batch)).repeat(
        batch["values"].value_lengths().to_numpy()
    )
    # Complex numbers sort by their real part first, so one search finds both the feature and its bin.
    edge_features = np.arange(len(cells.thresholds)).repeat(np.diff(cells.starts) - 1)
    edges = edge_features + 1j * np.concatenate(cells.thresholds)
    cell_indices = edges.searchsorted(features + 1j * np.nan_to_num(values)) + features
    order = cell_indices.argsort()
    return row_indices[order], cell_indices[order].searchsorted(
        np.arange(cells.starts[-1] + 1)
    )


def _serialize_batches(
    cells: FeatureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays = batch["label"].to_numpy(), *_index_rows_by_bin(cells, batch)
        serialized = [[array.astype(np.int32).tobytes()] for array in arrays]
        yield pa.record_batch(serialized, names=["labels", "rows", "offsets"])


def _compute_margins(
    cells: FeatureBins,
    models: list[list[Stump]],
    num_rows: int,
    row_indices: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute the margin (half the log odds) for each model and row.

    Every row gets the value of the leaf containing zero; only rows in the other leaf are corrected.
    """
    margins = np.zeros((len(models), num_rows))
    for margin, stumps in zip(margins, models):
        for feature, cell, below, above in stumps:
            if cells.zeros[feature] <= cell:
                default_leaf = below
                other_leaf = above
                start = cell + 1
                end = cells.starts[feature + 1]
            else:
                default_leaf = above
                other_leaf = below
                start = cells.starts[feature]
                end = cell + 1
            margin += default_leaf
            margin[row_indices[offsets[start] : offsets[end]]] += (
                other_leaf - default_leaf
            )
    return margins


def _sum_residuals(
    cells: FeatureBins, models: list[list[Stump]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the partition's row count and residual sum for each model and cell."""
    histograms = np.zeros((len(models) + 1, cells.starts[-1]))
    for block in (block for batch in batches for block in zip(*batch.columns)):
        labels, row_indices, offsets = (
            np.frombuffer(blob.as_buffer(), np.int32).astype(int) for blob in block
        )
        residuals = np.tile(2.0 * labels - 1, (len(models), 1))
        if any(models):
            residuals -= np.tanh(
                _compute_margins(cells, models, len(labels), row_indices, offsets)
            )
            residuals = (
                np.rint(2 * residuals / _RESIDUAL_QUANTIZATION_STEP)
                * _RESIDUAL_QUANTIZATION_STEP
            )
        nonempty_cells = np.flatnonzero(np.diff(offsets))
        for histogram, row_values in zip(
            histograms, [np.ones(len(labels)), *residuals]
        ):
            sums = np.zeros(len(histogram))
            sums[nonempty_cells] = np.add.reduceat(
                row_values.take(row_indices), offsets[nonempty_cells]
            )
            sums[cells.zeros] += row_values.sum() - np.add.reduceat(
                sums, cells.starts[:-1]
            )
            histogram += sums
    serialized = [
        histograms[[0, model_idx + 1]].tobytes() for model_idx in range(len(models))
    ]
    yield pa.record_batch({"place": np.arange(len(models)), "sums": serialized})


def _find_best_stump(
    cells: FeatureBins,
    features: np.ndarray,
    histogram: np.ndarray,
    learning_rate: float,
) -> Stump:
    """Find the split on ``features`` with the lowest squared error. Ties go to the first candidate."""
    left_stats = np.hstack(
        [bins.cumsum(axis=1) for bins in np.hsplit(histogram, cells.starts[1:-1])]
    )
    right_stats = left_stats[:, -1:] - left_stats
    sampled_cells = np.concatenate(
        [np.arange(*cells.starts[feature : feature + 2]) for feature in features]
    )
    candidates = sampled_cells[
        (left_stats[0, sampled_cells] > 0) & (right_stats[0, sampled_cells] > 0)
    ]
    if len(candidates):
        split_scores = sum(
            stats[1, candidates] ** 2 / stats[0, candidates]
            for stats in (left_stats, right_stats)
        )
        cell = candidates[split_scores.argmax()]
        leaf_stats = left_stats[:, cell], right_stats[:, cell]
    else:
        cell, leaf_stats = 0, [left_stats[:, -1]] * 2
    leaf_values = [
        learning_rate * residual_sum / count for count, residual_sum in leaf_stats
    ]
    return Stump(cells.starts.searchsorted(cell, "right") - 1, cell, *leaf_values)
