"""Column expressions for the geohash grid.

Bisecting the globe ``bits`` times, alternating longitude and latitude, produces a grid of cells.
A geohash of ``precision`` characters identifies a cell at a resolution of ``5 * precision`` bits.

Jobs use the numeric ``cell_id`` as the grouping and join key, and encode the geohash string
(``cell``) only for output rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    conv,
    floor,
    get,
    inline,
    least,
    left,
    lit,
    rpad,
    shiftright,
    split,
    struct,
    translate,
)

from hailgrid.functions import morton
from hailgrid.functions.morton import AXIS_BITS, KEY_BITS

# The geohash base-32 alphabet, ordered by value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
BITS_PER_CHAR = 5
MAX_PRECISION = 12

DISTRICT_PRECISION = 5
DEMAND_PRECISION = 6
STREET_PRECISION = 7

# (east, north) offsets of adjacent cells, in the order neighbors are listed.
DIRECTIONS = {
    "W": (-1, 0),
    "E": (1, 0),
    "NW": (-1, 1),
    "N": (0, 1),
    "NE": (1, 1),
    "SW": (-1, -1),
    "S": (0, -1),
    "SE": (1, -1),
}
NEIGHBORHOOD_OFFSETS = {**DIRECTIONS, "HERE": (0, 0)}

# The base-32 alphabet used by Spark's ``conv``.
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"

# A character interleaves three bits of one axis (a) with two of the other (b). Index by 4 * a + b.
_CHAR_BY_AXES = "".join(
    ALPHABET[int(f"{a:b}", 4) + 2 * int(f"{b:b}", 4)]
    for a in range(8)
    for b in range(4)
)


def _shift_left(value: Column | int, num_bits: Column | int) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), lit(num_bits))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value, num_bits)


def _axis_bits(bits: Column | int) -> tuple[Column, Column]:
    """Split ``bits`` into longitude and latitude bit counts."""
    y_bits = shiftright(lit(bits), 1)
    return bits - y_bits, y_bits


def _leading_bits(index: Column, start: int, count: int) -> Column:
    """Extract ``count`` bits from a 32-bit index, skipping the ``start`` most significant bits."""
    return shiftright(index, AXIS_BITS - start - count).bitwiseAND((1 << count) - 1)


@dataclass(frozen=True, eq=False)
class GridCell:
    """The grid cell at column ``x`` and row ``y``, at a resolution of ``bits`` bits.

    Columns are numbered eastward from the antimeridian and rows northward from the south pole.
    ``bits`` is a constant, or a Column if the resolution varies per row.
    """

    x: Column
    y: Column
    bits: Column | int

    @classmethod
    def at(cls, lat: Column, lon: Column, bits: Column | int) -> GridCell:
        """Return the cell containing a position in [-90, 90) x [-180, 180).

        South and west boundaries are inclusive. Flooring before shifting the origin keeps this
        exact: adding 90 first would round a value just below a boundary up to it.
        """
        cells_per_axis = 1 << AXIS_BITS
        x = floor(lon / (360 / cells_per_axis)) + cells_per_axis // 2
        y = floor(lat / (180 / cells_per_axis)) + cells_per_axis // 2
        return cls(x, y, KEY_BITS).ancestor(bits)

    @classmethod
    def keyed_at(
        cls, lat: Column, lon: Column, bits: Column | int = KEY_BITS
    ) -> GridCell:
        """Return the cell used to index a position in a Z-ordered table.

        Stored keys shift the origin before flooring. This differs from :meth:`at` for positions
        within floating-point error of a boundary, so lookups in the table must use this method.
        """
        cells_per_axis = 1 << AXIS_BITS
        x = least(
            floor((lon + 180.0) / 360.0 * cells_per_axis), lit(cells_per_axis - 1)
        )
        y = least(floor((lat + 90.0) / 180.0 * cells_per_axis), lit(cells_per_axis - 1))
        return cls(x, y, KEY_BITS).ancestor(bits)

    @classmethod
    def from_key(cls, zkey: Column, bits: Column | int = KEY_BITS) -> GridCell:
        """Decode a cell from the first ``bits`` bits of a zkey."""
        return cls(*morton.decode_key(zkey), KEY_BITS).ancestor(bits)

    @classmethod
    def from_id(cls, cell_id: Column, bits: Column | int) -> GridCell:
        """Decode a cell from its numeric :attr:`id`."""
        x_bits, y_bits = _axis_bits(bits)
        x = _shift_right(cell_id, y_bits).bitwiseAND(_shift_left(1, x_bits) - 1)
        return cls(x, cell_id.bitwiseAND(_shift_left(1, y_bits) - 1), bits)

    @cached_property
    def _axes(self) -> tuple[Column, Column]:
        return _axis_bits(self.bits)

    @property
    def n_columns(self) -> Column:
        return _shift_left(1, self._axes[0])

    @property
    def n_rows(self) -> Column:
        return _shift_left(1, self._axes[1])

    @property
    def id(self) -> Column:
        """A bigint cell ID that is unique across all resolutions up to 62 bits."""
        return _shift_left(self.x.bitwiseOR(self.n_columns), self._axes[1]).bitwiseOR(
            self.y
        )

    @property
    def width(self) -> Column:
        return 360.0 / self.n_columns

    @property
    def height(self) -> Column:
        return 180.0 / self.n_rows

    @property
    def west(self) -> Column:
        return self.x * self.width - 180.0

    @property
    def south(self) -> Column:
        return self.y * self.height - 90.0

    @property
    def east(self) -> Column:
        return self.west + self.width

    @property
    def north(self) -> Column:
        return self.south + self.height

    @property
    def center_lon(self) -> Column:
        return self.west + self.width / 2

    @property
    def center_lat(self) -> Column:
        return self.south + self.height / 2

    @property
    def is_on_globe(self) -> Column:
        """Whether the row index is in bounds. False after a :meth:`step` beyond a pole."""
        return _shift_right(self.y, self._axes[1]) == 0

    @property
    def corner(self) -> GridCell:
        """The full-resolution (64-bit) cell at this cell's southwest corner."""
        x_bits, y_bits = self._axes
        x = _shift_left(self.x, AXIS_BITS - x_bits)
        return GridCell(x, _shift_left(self.y, AXIS_BITS - y_bits), KEY_BITS)

    @property
    def first_key(self) -> Column:
        """The minimum zkey in this cell."""
        corner = self.corner
        return morton.encode_x(corner.x).bitwiseOR(morton.encode_y(corner.y))

    @property
    def geohash(self) -> Column:
        """The cell's geohash string; ``bits`` must be a multiple of five."""
        is_fixed_precision = isinstance(self.bits, int)
        corner = self.corner
        char_lookup = split(lit(_CHAR_BY_AXES), "")
        chars = []
        for char_pos in range(
            self.bits // BITS_PER_CHAR if is_fixed_precision else MAX_PRECISION
        ):
            first, second = (
                (corner.y, corner.x) if char_pos % 2 else (corner.x, corner.y)
            )
            offset = char_pos * BITS_PER_CHAR
            index = _leading_bits(first, offset // 2, 3) * 4 + _leading_bits(
                second, -(-offset // 2), 2
            )
            chars.append(get(char_lookup, index.cast("int")))
        encoded = concat(*chars)
        return (
            encoded
            if is_fixed_precision
            else left(encoded, (self.bits / BITS_PER_CHAR).cast("int"))
        )

    def ancestor(self, bits: Column | int) -> GridCell:
        """Return the cell that contains this one at a coarser resolution."""
        x_bits, y_bits = _axis_bits(bits)
        x = _shift_right(self.x, self._axes[0] - x_bits)
        return GridCell(x, _shift_right(self.y, self._axes[1] - y_bits), bits)

    def step(self, east: Column | int, north: Column | int) -> GridCell:
        """Return the cell at an offset. Longitude wraps; check :attr:`is_on_globe` near poles."""
        return GridCell(
            (self.x + east).bitwiseAND(self.n_columns - 1), self.y + north, self.bits
        )


def precision_bits(precision: int) -> int:
    """Return the number of bits in a geohash of ``precision`` characters."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(
            f"precision must be 1 to {MAX_PRECISION} characters, not {precision}"
        )
    return precision * BITS_PER_CHAR


def cell_id_at(lat_col: str, lon_col: str, precision: int) -> Column:
    """Compute the numeric cell ID from latitude and longitude columns."""
    return GridCell.at(col(lat_col), col(lon_col), precision_bits(precision)).id


def cell_from_id(precision: int, id_col: str = "cell_id") -> GridCell:
    """Decode a column of numeric cell IDs into a :class:`GridCell`."""
    return GridCell.from_id(col(id_col), precision_bits(precision))


def is_geohash(text: Column) -> Column:
    """Check for 1 to 12 geohash characters, without trimming or lowercasing. False for null."""
    return text.isNotNull() & text.rlike(rf"\A[{ALPHABET}]{{1,{MAX_PRECISION}}}\z")


def geohash_key(geohash: Column) -> Column:
    """Return the minimum zkey covered by a valid or empty geohash."""
    digits = translate(rpad(geohash, MAX_PRECISION, "0"), ALPHABET, _CONV_DIGITS)
    padding_bits = KEY_BITS - precision_bits(MAX_PRECISION)
    return _shift_left(conv(digits, 32, 10), padding_bits).bitwiseXOR(morton.MIN_KEY)


def explode_offsets(offsets: dict[str, tuple[int, int]]) -> Column:
    """Return a generator column that emits one ``(direction, east, north)`` row per offset."""
    structs = [
        struct(
            lit(name).alias("direction"), lit(x).alias("east"), lit(y).alias("north")
        )
        for name, (x, y) in offsets.items()
    ]
    return inline(array(*structs))
