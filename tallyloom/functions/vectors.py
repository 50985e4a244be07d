"""Expressions on vectors stored as numeric arrays."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exists,
    forall,
    from_json,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.columns import ColumnOrName, column
from tallyloom.functions.numeric import finite, ratio_or_zero

MIN_POOLED_TOKENS = 1e-9


def array_sum(values: Column) -> Column:
    """Return the sum of an array's elements, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors of equal length."""
    return array_sum(
        zip_with(column(left), column(right), lambda a, b: a.cast("double") * b)
    )


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Return true if the vector is non-empty and all its elements are finite."""
    values = column(vector)
    return (F.size(values) > 0) & forall(values, lambda x: finite(x).isNotNull())


def is_nonzero(vector: ColumnOrName) -> Column:
    """Return true if the vector has at least one non-zero element."""
    return exists(column(vector), lambda x: x != 0)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a vector to unit L2 norm. The zero vector is returned unchanged."""
    values = column(vector).cast("array<double>")
    return aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: transform(
            values, lambda x: ratio_or_zero(x, sqrt(sum_squares))
        ),
    )


def mean_pool(vectors: ColumnOrName, mask: ColumnOrName) -> Column:
    """Average an array of token vectors over the tokens whose mask is 1."""
    weights = column(mask).cast("array<double>")
    count = greatest(array_sum(weights), lit(MIN_POOLED_TOKENS))
    masked = zip_with(
        column(vectors), weights, lambda v, w: transform(v, lambda x: x * w)
    )
    return aggregate(
        masked,
        transform(get(masked, 0), lambda _: lit(0.0)),
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
        lambda total: zip_with(
            total, array_repeat(count, F.size(total)), lambda a, n: a / n
        ),
    )


def vector_to_json(vector: ColumnOrName) -> Column:
    """Serialize a vector to a JSON array string in single precision."""
    return to_json(column(vector).cast("array<float>"))


def vector_from_json(text: ColumnOrName) -> Column:
    """Parse a JSON array string into an array of doubles."""
    return from_json(column(text), "array<double>")


def sparse_vector(size: int, entries: Column) -> Column:
    """Build an MLlib sparse vector from ``(index, value)`` structs sorted by index.

    Spark SQL has no constructor for this type, but its JSON parser can populate the UDT's four
    fields, which keeps the conversion in the JVM.
    """
    fields = struct(
        lit(0).alias("type"),
        lit(max(size, 1)).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(fields.alias("vector"))), schema)["vector"]


def arrow_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to matrix rows. Runs on executors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of arrays. Runs on executors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
