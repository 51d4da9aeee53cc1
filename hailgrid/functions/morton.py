"""64-bit Z-order (Morton) keys.

A key interleaves the bits of a 32-bit column index ``x`` and a 32-bit row index ``y``, starting
with the most significant bit of ``x``. Spark has no unsigned integers, so a ``zkey`` is that key
minus 2^63: flipping the sign bit preserves the sort order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright

AXIS_BITS = 32
KEY_BITS = 2 * AXIS_BITS
MIN_KEY = -(1 << 63)
MAX_KEY = (1 << 63) - 1


def _alternating_mask(width: int) -> int:
    """Build a 64-bit mask alternating ``width`` ones and ``width`` zeros from the lowest bit."""
    return sum(1 << bit for bit in range(KEY_BITS) if bit // width % 2 == 0)


Y_MASK = _alternating_mask(1)
X_MASK = ~Y_MASK


def _spread_bits(index: Column) -> Column:
    """Move bit ``i`` of a 32-bit number to bit ``2 * i``."""
    for width in (16, 8, 4, 2, 1):
        index = index.bitwiseOR(shiftleft(index, width)).bitwiseAND(
            _alternating_mask(width)
        )
    return index


def _compact_bits_32(value: Column) -> Column:
    """Move bit ``2 * i`` of the low 32 bits to bit ``i`` and drop all other bits."""
    low_mask, shift = (1 << AXIS_BITS) - 1, 0
    index = value.bitwiseAND(Y_MASK & low_mask)
    for width in (1, 2, 4, 8):
        # Multiplying adds a shifted copy in the zeroed bits. Unlike shift-and-OR, it references
        # the input only once, so the expression tree does not double on each iteration.
        shift += width
        index = (index * (1 + (1 << width))).bitwiseAND(
            (_alternating_mask(2 * width) & low_mask) << shift
        )
    return shiftright(index, shift)


def _compact_bits(key: Column) -> Column:
    """Move bit ``2 * i`` to bit ``i`` and drop odd bits, using 32-bit halves to avoid overflow."""
    high = _compact_bits_32(shiftright(key, AXIS_BITS))
    return shiftleft(high, AXIS_BITS // 2).bitwiseOR(_compact_bits_32(key))


def encode_x(x: Column) -> Column:
    """Encode column index ``x`` as zkey bits. OR with :func:`encode_y` to get the full key."""
    return shiftleft(_spread_bits(x), 1).bitwiseXOR(MIN_KEY)


def encode_y(y: Column) -> Column:
    """Encode row index ``y`` as zkey bits."""
    return _spread_bits(y)


def decode_key(zkey: Column) -> tuple[Column, Column]:
    """Decode a zkey into its ``(x, y)`` indexes."""
    return _compact_bits(shiftright(zkey.bitwiseXOR(MIN_KEY), 1)), _compact_bits(zkey)


def literal_key(x: int, y: int) -> int:
    """Compute the zkey of a constant ``(x, y)``, for use as a bound in predicate pushdown."""
    # Parsing binary digits as base 4 moves bit i to bit 2 * i.
    return 2 * int(f"{x:b}", 4) + int(f"{y:b}", 4) + MIN_KEY
