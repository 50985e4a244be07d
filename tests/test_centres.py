"""Test k-means restarts that share passes over the data, with MLlib as the reference."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tallyloom.operators.centres import fit_centroids


def _make_points_df(table, vectors, weights):
    df = table(zip(vectors, weights), "features array<double>, copies long")
    return df.withColumn("features", array_to_vector("features")).coalesce(2)


def test_ties_go_to_first_centroid_and_empty_cluster_keeps_its_centroid(table):
    points = _make_points_df(table, [[0.0], [1.0], [2.0]], [3, 1, 1])
    ((centroids, cost),) = fit_centroids(
        points, [np.array([[0.0], [2.0], [9.0]])], 1, 0.0
    )
    assert (centroids.ravel().tolist(), cost) == ([0.25, 2.0, 9.0], 1.0)
