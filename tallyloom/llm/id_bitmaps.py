"""Join per-document values back to the corpus using bitmaps over blocks of 64 ids.

A plain id list quickly exceeds the broadcast limit, and joining it then shuffles every text. With
bitmaps, a corpus with mostly consecutive ids needs one row per 64 documents. The bitmap table is
size-checked like any other lookup table: if it is still too large to broadcast, a shuffle join is
used, with skewed blocks split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    zeroifnull,
)

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime import materialize_table

_BLOCK_BITS = 6


def doc_id_as_long() -> Column:
    """Cast ``doc_id`` to a long, returning null if the cast fails."""
    return col("doc_id").try_cast("long")


def attach_values_by_id(
    docs: DataFrame, values_df: DataFrame, value_col: str, largest: int
) -> DataFrame:
    """Add ``value_col`` from ``values_df``, which maps each id to one value from 0 to ``largest``.

    Rows with a null or unmatched ``doc_id`` get 0. Either side may contain duplicate ids.
    """
    plane_names = (f"_plane_{bit}" for bit in range(max(largest, 1).bit_length()))
    block_col, *plane_cols = unique_column_names(
        ["_block", *plane_names], [*docs.columns, value_col]
    )
    block_id = shiftright(doc_id_as_long(), _BLOCK_BITS)
    bit_offset = doc_id_as_long().bitwiseAND(2**_BLOCK_BITS - 1).cast("int")

    def pack_bit_plane(bit: int) -> Column:
        bit_value = getbit(column(value_col).cast("long"), lit(bit)).cast("long")
        return bit_or(call_function("shiftleft", bit_value, bit_offset)).alias(
            plane_cols[bit]
        )

    bitmaps = values_df.groupBy(block_id.alias(block_col)).agg(
        *map(pack_bit_plane, range(len(plane_cols)))
    )
    joined = lookup_join(
        docs.withColumn(block_col, block_id),
        materialize_table(bitmaps),
        [block_col],
        "left",
    )
    bit_terms = (
        getbit(plane, bit_offset).cast("long") * 2**bit
        for bit, plane in enumerate(plane_cols)
    )
    return joined.withColumn(value_col, zeroifnull(sum(bit_terms))).drop(
        block_col, *plane_cols
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids`` (semi join). Null ids never match."""
    return _filter_by_membership(docs, ids, True)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_by_ids` would drop (anti join)."""
    return _filter_by_membership(docs, ids, False)


def _filter_by_membership(
    docs: DataFrame, ids: DataFrame, keep_matches: bool
) -> DataFrame:
    (flag_col,) = unique_column_names(["_listed"], docs.columns)
    flagged = attach_values_by_id(
        docs, ids.select("doc_id", lit(1).alias(flag_col)), flag_col, largest=1
    )
    return flagged.filter(column(flag_col) == int(keep_matches)).drop(flag_col)
