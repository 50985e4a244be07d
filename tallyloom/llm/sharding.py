"""Shuffle rows into balanced shards using a keyed permutation of their row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary
Finite Domains", 2002). A row's shard and slot depend only on its row number, so no shard is ever
sorted or counted in a single task, and a rerun with the same seed gives the same order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyloom.functions.columns import column
from tallyloom.operators.ordering import row_index

FEISTEL_ROUNDS = 6


def permuted_position(position: Column, num_rows: int, seed: int = 0) -> Column:
    """Apply a seeded pseudorandom permutation of the integers from 0 to ``num_rows - 1``."""
    high_size = math.isqrt(max(num_rows, 1) - 1) + 1
    low_size = -(-max(num_rows, 1) // high_size)

    def encrypt(value: Column) -> Column:
        left = _integer_divide(value, low_size)
        right = value % low_size
        for round_index in range(FEISTEL_ROUNDS):
            modulus = (high_size, low_size)[round_index % 2]
            shift = pmod(xxhash64(lit(seed), lit(round_index), right), lit(modulus))
            left, right = right, (left + shift) % modulus
        return left * low_size + right

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < num_rows, value).otherwise(encrypt(value))

    # The Feistel domain has fewer than sqrt(num_rows) out-of-range values. Cycle walking visits
    # each at most once, so that many steps always produce an in-range value.
    walk_steps = array_repeat(lit(0), high_size * low_size - num_rows)
    encrypted = encrypt(position.cast("long"))
    return when(encrypted < num_rows, encrypted).otherwise(
        aggregate(walk_steps, encrypted, cycle_walk)
    )


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a 0-based ``shard`` and a contiguous ``slot`` within it.

    Shard sizes differ by at most one row. Rows are numbered by ``order_by``, with nulls first and
    ties broken by a row hash, so the result does not depend on the input partitioning. Duplicate
    rows each get their own slot, and identical texts are distributed like any others. Existing
    ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There has to be at least one shard")
    df = df.drop("shard", "slot")
    tie_breaker = xxhash64(
        *(column(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )
    numbered_df = row_index(df, [*map(column, order_by), tie_breaker], name="slot")
    permuted_df = numbered_df.withColumn(
        "slot", permuted_position(col("slot") - 1, numbered_df.count(), seed)
    )
    return permuted_df.select(
        *map(column, df.columns),
        (col("slot") % num_shards).cast("int").alias("shard"),
        _integer_divide(col("slot"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
