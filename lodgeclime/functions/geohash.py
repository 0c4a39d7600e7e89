"""Geohash functions built from arithmetic expressions so that they run in Spark's generated code.

A geohash of a given length identifies one cell of a regular grid. Expensive aggregations and joins
use the *cell id* (grid column and row packed into a bigint) and encode the string only for output.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    concat,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    split,
    when,
)

from lodgeclime.functions.columns import ColumnOrName, as_column

# The standard geohash base32 alphabet, ordered by value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
DEFAULT_LENGTH = 4
MAX_LENGTH = 12

_MAX_AXIS_BITS = MAX_LENGTH * 5 // 2
_EDGE_OFFSETS = [(-1, 0), (1, 0), (0, -1), (0, 1)]
_CORNER_OFFSETS = [(-1, -1), (-1, 1), (1, -1), (1, 1)]


class Bounds(NamedTuple):
    south: Column
    north: Column
    west: Column
    east: Column


@dataclass(frozen=True)
class GeohashGrid:
    """The cell grid for a given geohash length. Columns increase eastward and rows northward."""

    length: int = DEFAULT_LENGTH

    def __post_init__(self) -> None:
        if not 1 <= self.length <= MAX_LENGTH:
            raise ValueError(
                f"geohash length must be from 1 to {MAX_LENGTH}, not {self.length}"
            )

    @property
    def column_bits(self) -> int:
        return (5 * self.length + 1) // 2

    @property
    def row_bits(self) -> int:
        return 5 * self.length // 2

    @property
    def columns(self) -> int:
        return 1 << self.column_bits

    @property
    def rows(self) -> int:
        return 1 << self.row_bits

    def cell(self, lat: ColumnOrName, lng: ColumnOrName) -> Column:
        """Return the id of the cell containing the given coordinates.

        A point on a boundary belongs to the cell south or west of it. Out-of-range values are
        clamped to the outermost cell, and a null or NaN coordinate returns null.
        """
        column = _axis_index(lng, 360, self.column_bits)
        return self.at(column, _axis_index(lat, 180, self.row_bits))

    def at(self, column: Column, row: Column) -> Column:
        return shiftleft(column, self.row_bits).bitwiseOR(row)

    def column(self, cell: ColumnOrName) -> Column:
        return shiftright(cell, self.row_bits)

    def row(self, cell: ColumnOrName) -> Column:
        return as_column(cell).bitwiseAND(self.rows - 1)

    def name(self, cell: ColumnOrName) -> Column:
        """Encode a cell id as a geohash string."""
        column_shift = self.column_bits + self.row_bits
        row_shift = self.row_bits
        digits = []
        for position in range(self.length):
            lng_bits, lat_bits = (3, 2) if position % 2 == 0 else (2, 3)
            column_shift -= lng_bits
            row_shift -= lat_bits
            column = shiftright(cell, column_shift).bitwiseAND((1 << lng_bits) - 1)
            row = shiftright(cell, row_shift).bitwiseAND((1 << lat_bits) - 1)
            digit_lookup = split(lit(_digit_layout(lng_bits, lat_bits)), "")
            digits.append(
                get(
                    digit_lookup, shiftleft(column, lat_bits).bitwiseOR(row).cast("int")
                )
            )
        return concat(*digits)

    def parent(self, cell: ColumnOrName, parent_grid: GeohashGrid) -> Column:
        """Return the id of the cell that contains `cell` in the coarser `parent_grid`."""
        return parent_grid.at(
            shiftright(self.column(cell), self.column_bits - parent_grid.column_bits),
            shiftright(self.row(cell), self.row_bits - parent_grid.row_bits),
        )

    def bounds(self, cell: ColumnOrName) -> Bounds:
        height = 180 / self.rows
        width = 360 / self.columns
        south = self.row(cell) * height - 90
        west = self.column(cell) * width - 180
        return Bounds(south, south + height, west, west + width)

    def centre(self, cell: ColumnOrName) -> tuple[Column, Column]:
        """Return the latitude and longitude of the cell's centre."""
        bounds = self.bounds(cell)
        return (bounds.south + bounds.north) / 2, (bounds.west + bounds.east) / 2

    def step(
        self, cell: ColumnOrName, column_offset: Column | int, row_offset: Column | int
    ) -> Column:
        """Return the cell at an offset, wrapping at the antimeridian, or null beyond a pole."""
        column = (self.column(cell) + column_offset).bitwiseAND(self.columns - 1)
        row = self.row(cell) + row_offset
        return when(row.between(0, self.rows - 1), self.at(column, row))

    def neighbours(self, cell: ColumnOrName) -> Column:
        """Return the cells that share an edge or corner: eight, or five next to a pole."""
        offsets = _EDGE_OFFSETS + _CORNER_OFFSETS
        return array_compact(array(*[self.step(cell, *offset) for offset in offsets]))


DEFAULT_GRID = GeohashGrid()


def geohash(
    lat: ColumnOrName, lng: ColumnOrName, length: int = DEFAULT_LENGTH
) -> Column:
    """Encode coordinates as a geohash string. See `GeohashGrid.cell` for edge cases."""
    grid = GeohashGrid(length)
    return grid.name(grid.cell(lat, lng))


def _axis_index(degrees: ColumnOrName, span: int, bits: int) -> Column:
    """Return a coordinate's index on an axis divided into 2**bits equal intervals.

    Dividing before adding the offset makes this equivalent to repeated bisection: every boundary is
    an exact multiple of the step, and no other double gives an integer quotient.
    """
    degrees = as_column(degrees)
    midpoint = 1 << (_MAX_AXIS_BITS - 1)
    steps = ceil(degrees / (span / (2 * midpoint)))
    max_precision_index = least(greatest(steps, lit(1 - midpoint)), lit(midpoint)) + (
        midpoint - 1
    )
    # NaN sorts above infinity, so this one comparison rejects both null and NaN.
    return when(
        degrees <= float("inf"), shiftright(max_precision_index, _MAX_AXIS_BITS - bits)
    )


def _digit_layout(lng_bits: int, lat_bits: int) -> str:
    """Return the base32 digits sorted by column, then row. The 3-bit axis is interleaved first."""

    def deinterleave(digit: str) -> tuple[str, str]:
        bits = format(ALPHABET.index(digit), "05b")
        return (
            (bits[0::2], bits[1::2])
            if lng_bits > lat_bits
            else (bits[1::2], bits[0::2])
        )

    return "".join(sorted(ALPHABET, key=deinterleave))
