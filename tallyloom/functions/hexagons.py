"""Geometry of odd-q hexagonal grids, where odd columns are offset half a row toward higher rows.

A cell is identified by a *node id*: its row and column packed into one bigint that sorts by row,
then column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    pmod,
    shiftleft,
    shiftright,
    sqrt,
    struct,
)

from tallyloom.functions.columns import ColumnOrName, column

_COLUMN_BITS = 32
_COLUMN_OFFSET = 2**31


def encode_node_id(row: ColumnOrName, col: ColumnOrName) -> Column:
    """Pack a cell's row and column into a node id."""
    return shiftleft(column(row).cast("long"), _COLUMN_BITS) + (
        column(col) + _COLUMN_OFFSET
    )


def row_of(node: ColumnOrName) -> Column:
    """Extract the grid row from a node id."""
    return shiftright(column(node), _COLUMN_BITS).cast("int")


def col_of(node: ColumnOrName) -> Column:
    """Extract the grid column from a node id."""
    return (column(node).bitwiseAND(2**_COLUMN_BITS - 1) - _COLUMN_OFFSET).cast("int")


def tile_origin(node: ColumnOrName, side_bits: int) -> Column:
    """Return the first node id of the enclosing square tile, ``2 ** side_bits`` cells wide."""
    offset_mask = 2**side_bits - 1
    return column(node).bitwiseAND(~(offset_mask << _COLUMN_BITS | offset_mask))


def neighbours(row: ColumnOrName, col: ColumnOrName) -> Column:
    """Return the six adjacent cells as an array of ``(row, col)`` structs."""
    r = column(row).cast("long")
    c = column(col).cast("long")
    diag_row = r + 2 * pmod(c, 2) - 1
    cells = [
        (r - 1, c),
        (r + 1, c),
        (r, c - 1),
        (r, c + 1),
        (diag_row, c - 1),
        (diag_row, c + 1),
    ]
    return array(*(struct(a.alias("row"), b.alias("col")) for a, b in cells))


def _node_offsets(a: ColumnOrName, b: ColumnOrName) -> tuple[Column, Column]:
    """Return the absolute offsets between two nodes, in columns and in half rows."""

    def to_half_rows(node: ColumnOrName) -> Column:
        return 2.0 * row_of(node) + pmod(col_of(node), 2)

    return F.abs(col_of(a).cast("double") - col_of(b)), F.abs(
        to_half_rows(a) - to_half_rows(b)
    )


def euclidean(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between cell centres.

    The square root is taken of an integer, so equal distances compare exactly equal.
    """
    col_offset, half_row_offset = _node_offsets(a, b)
    return sqrt(3 * col_offset * col_offset + half_row_offset * half_row_offset) / 2


def hex_steps(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the number of steps between two cells on a grid without obstacles."""
    col_offset, half_row_offset = _node_offsets(a, b)
    return greatest(col_offset, (col_offset + half_row_offset) / 2)


DISTANCE_METRICS = {"euclidean": euclidean, "hex_steps": hex_steps}
