"""Upsample and downsample whole documents so that each source gets its target share of the words.

Every document of a source has the same expected number of copies. The fractional part is rounded
by the pivotal method (Deville and Tillé, "Unequal Probability Sampling Without Replacement Through
a Splitting Method", 1998): each step moves expected words between two documents until one is fully
included or excluded. This preserves the source's total, so it is within half a document of target.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.llm.id_bitmaps import attach_values_by_id, doc_id_as_long
from tallyloom.llm.texts import word_count
from tallyloom.operators.joins import lookup_join, null_safe_join
from tallyloom.operators.ordering import row_index, add_running_totals
from tallyloom.runtime import materialize_table

_ROW_KEY_COLUMNS = ("doc_id", "source", "text_hash")


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern``, in code point order, nulls last."""
    sources = row_index(docs.select("source").distinct(), [asc_nulls_last("source")])
    pattern_index = ((col("row_index") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", get(lit([*map(float, pattern)]), pattern_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``budget_share`` of the corpus's words is allocated to sources by their ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed. Null is treated as a regular source; one without a positive weight gets nothing.

    The result has ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``,
    ``target`` and ``copies``. Rows with the same id, source and text are sampled as one unit and
    counted in ``rows``. A document with no words gets the floor of its source's sampling rate.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        word_count("text").alias("size"),
    )
    units = materialize_table(
        doc_sizes.groupBy(*_ROW_KEY_COLUMNS, "size").agg(count("*").alias("rows"))
    )
    unit_words = col("size") * col("rows")
    sources = units.groupBy("source").agg(
        F.sum(unit_words).alias("source_size"),
        ceil(count("*") / fan_in).alias("leaves"),
    )
    sources = materialize_table(
        _compute_source_targets(sources, weights, budget_share, max_repeats)
    )
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_repeats))
    expected_copies = lookup_join(units, sources, ["source"]).withColumns(
        {
            "copies": floor(rate),
            "stake": (rate - floor(rate)) * unit_words,
            "node": pmod(xxhash64(lit(seed), *_ROW_KEY_COLUMNS), col("leaves")),
        }
    )
    max_leaves = sources.select(F.max("leaves")).first()[0] or 1
    plan = _tree_reduce_residuals(expected_copies, max_leaves, fan_in, seed)
    return plan.select(
        *_ROW_KEY_COLUMNS, "rows", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by ``plan``.

    The minimum copy count for an id is looked up by id alone. Only rows with a null id, or with
    more copies than another row with the same id, also need a join on source and text hash.
    """
    hash_col, copies_col, extra_col = unique_column_names(
        ["text_hash", "copies", "extra"], docs.columns
    )
    base_copies = plan.groupBy(doc_id_as_long().alias("doc_id")).agg(
        F.min("copies").alias("common")
    )
    base_copies = materialize_table(base_copies)
    max_base_copies = base_copies.select(F.max("common")).first()[0] or 0
    with_copies = attach_values_by_id(
        docs, base_copies.toDF("doc_id", copies_col), copies_col, max_base_copies
    )
    extra_copies = attach_values_by_id(
        plan, base_copies, "common", max_base_copies
    ).filter("copies > common")
    extra_copies = materialize_table(
        extra_copies.select(*_ROW_KEY_COLUMNS, expr("copies - common").alias("extra"))
    )
    if not extra_copies.isEmpty():
        join_keys = ["doc_id", "source", hash_col]
        hashed = with_copies.withColumn(hash_col, xxhash64("text"))
        joined = lookup_join(
            hashed, extra_copies.toDF(*join_keys, extra_col), join_keys, "left"
        )
        with_copies = joined.withColumn(
            copies_col, column(copies_col) + zeroifnull(column(extra_col))
        )
    repeats = explode(array_repeat(lit(0), column(copies_col).cast("int")))
    return with_copies.withColumn(copies_col, repeats).drop(
        hash_col, copies_col, extra_col
    )


def pivotal_sample(
    sizes: Sequence[int], residuals: Sequence[float], random_draws: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Round all residuals but one to zero or their full size, preserving the sum and expectations.

    ``random_draws`` are uniform numbers from 0 to 1. Returns a mask of the selected items and the
    residuals that remain unresolved.
    """
    selected = np.zeros(len(sizes), bool)
    remaining = np.zeros(len(sizes))
    pivot, pivot_residual = 0, residuals[0]
    for i in range(1, len(sizes)):
        gain = min(sizes[pivot] - pivot_residual, residuals[i])
        loss = min(pivot_residual, sizes[i] - residuals[i])
        pivot_receives = random_draws[i] * (gain + loss) < loss
        receiver, donor = (pivot, i) if pivot_receives else (i, pivot)
        pivot_residual += residuals[i]
        if pivot_residual >= sizes[receiver]:
            selected[receiver] = sizes[receiver] > 0
            pivot = donor
            pivot_residual = pivot_residual - sizes[receiver]
        else:
            pivot = receiver
    remaining[pivot] = pivot_residual
    return selected, remaining


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: ``min(cap, weight * scale)``, with one scale for all sources."""
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weighted = null_safe_join(sources, weights, ["source"], "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * max_repeats,
        }
    )
    weighted = weighted.withColumn(
        "cap", when(col("weight") > 0, col("cap")).otherwise(0)
    )
    saturation_order = [try_divide("cap", "weight"), "source"]
    totals = add_running_totals(
        weighted, saturation_order, ["cap", "weight", "source_size"]
    )
    # For each row, assume the preceding sources are at their caps and the rest split the remaining
    # budget. Every incorrect cutoff underestimates the scale, so take the maximum.
    remaining_budget = (
        budget_share * col("total_source_size") - col("cum_cap") + col("cap")
    )
    remaining_weight = col("total_weight") - col("cum_weight") + col("weight")
    scale = (
        totals.select(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * scale)
    return totals.select(*sources.columns, target.alias("target"))


def _tree_reduce_residuals(
    expected_copies: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Tree-reduce residuals (``stake``) per source; each node passes up one unresolved document."""

    def sample_node(table: pa.Table) -> pa.Table:
        # Process long documents first, so that the unresolved residual tends to be a short one's.
        table = table.sort_by(
            [(key, "descending") for key in ("size", "turn", "doc_id", "text_hash")]
        )
        sizes = table["size"].to_numpy() * table["rows"].to_numpy()
        residuals, random_draws = (
            table[name].to_numpy().tolist() for name in ("stake", "chance")
        )
        selected, remaining = pivotal_sample(sizes.tolist(), residuals, random_draws)
        updates = {"copies": table["copies"].to_numpy() + selected, "stake": remaining}
        return pa.table({name: updates.get(name, table[name]) for name in columns})

    columns = expected_copies.columns
    resolved_dfs = []
    pending_df = expected_copies
    while num_nodes:
        row_hash = xxhash64(lit(seed), lit(len(resolved_dfs)), *_ROW_KEY_COLUMNS)
        random_draw = shiftrightunsigned(xxhash64(row_hash), 11) / 2.0**53
        by_node = pending_df.withColumns(
            {"turn": row_hash, "chance": random_draw}
        ).groupBy("source", "node")
        sampled = materialize_table(
            by_node.applyInArrow(sample_node, expected_copies.schema)
        )
        resolved_dfs.append(sampled.filter("stake = 0"))
        pending_df = sampled.filter("stake > 0").withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = 0 if num_nodes == 1 else -(-num_nodes // fan_in)
    rounds_up = 2 * col("stake") >= col("size") * col("rows")
    rounded_df = pending_df.withColumn("copies", col("copies") + rounds_up.cast("long"))
    return reduce(DataFrame.union, resolved_dfs, rounded_df)
