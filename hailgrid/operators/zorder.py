"""Storing and searching points by Z-order key.

The first ``bits`` bits of a key identify a grid cell. A probe's *block* is its cell plus the eight
neighboring cells, wrapping in longitude but not across a pole.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    when,
)

from hailgrid.functions import morton, sphere
from hailgrid.functions.grid import NEIGHBORHOOD_OFFSETS, GridCell
from hailgrid.functions.morton import AXIS_BITS, KEY_BITS, MAX_KEY, MIN_KEY
from hailgrid.operators.cells import step_around, with_square
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.skew import (
    join_lookup,
    get_shuffle_partitions,
    with_running_totals,
)
from hailgrid.runtime.snapshots import create_snapshot

DEFAULT_BITS = 50

# Maximum number of grid cells per side used to cover a rectangle.
_COVER_SQUARES = 4

# A search covers its probes with the finest grid, in steps of _COVER_STEP_BITS, on which they
# occupy at most roughly _MAX_PROBE_SQUARES cells. The keys of those cells are pushed down to the
# scan as at most _MAX_PUSHED_RANGES ranges.
_COVER_STEP_BITS = 4
_MAX_PROBE_SQUARES = 256
_MAX_PUSHED_RANGES = 32


def valid_points(points: DataFrame) -> DataFrame:
    """Return rows whose ``lat, lon`` can be encoded as a Z-order key."""
    return points.where(sphere.is_valid_position(col("lat"), col("lon")))


def invalid_points(points: DataFrame) -> DataFrame:
    """Return rows with an invalid position, with the rejection reason in ``status``."""
    status = sphere.position_status(col("lat"), col("lon"))
    return points.withColumn("status", status).where(col("status") != "ok")


def _quantize_points(
    points: DataFrame, bits: Column | int
) -> tuple[DataFrame, GridCell]:
    cell = GridCell.keyed_at(col("lat"), sphere.wrap_longitude(col("lon")), bits)
    return with_square(valid_points(points), cell)


def with_keys(points: DataFrame) -> DataFrame:
    """Filter to valid points and add their ``zkey``."""
    quantized, cell = _quantize_points(points, KEY_BITS)
    return quantized.select(*points.columns, cell.first_key.alias("zkey"))


def with_positions(records: DataFrame) -> DataFrame:
    """Add ``lat, lon``: the south-west corner, not the centre, of each ``zkey``'s cell."""
    cell = GridCell.from_key(col("zkey"))
    return records.withColumns({"lat": cell.south, "lon": cell.west})


def cluster_by_key(
    records: DataFrame,
    id_col: str,
    n_files: int | None = None,
    split_keys: Sequence[int] = (),
) -> DataFrame:
    """Range-partition rows by key and sort within each partition.

    Rows with the same key share a partition, except for ``split_keys``, which may span several.
    """
    zkey = col("zkey")
    partition_cols = (
        [zkey, when(zkey.isin(*split_keys), col(id_col))] if split_keys else [zkey]
    )
    partitioned = records.repartitionByRange(
        *([n_files] if n_files else []), *partition_cols
    )
    return partitioned.sortWithinPartitions("zkey", id_col)


def _probe_squares(probes: DataFrame) -> tuple[DataFrame, GridCell]:
    """Return ``probe_id, bits, x, y`` for probes with a valid position and precision."""
    with_bits = probes.withColumn("bits", coalesce("key_bits", lit(DEFAULT_BITS)))
    quantized, cell = _quantize_points(
        with_bits.where(col("bits").between(0, KEY_BITS)), col("bits")
    )
    return quantized.select("probe_id", "bits", "x", "y"), cell


def _next_square_key(first_key: Column, bits: Column) -> Column:
    """Return the exclusive end key of the cell starting at ``first_key``; null for the last cell."""
    last_key = first_key.bitwiseOR(call_function("shiftright", lit(MAX_KEY), bits - 1))
    return when((bits > 0) & (last_key < MAX_KEY), last_key + 1)


def _with_block_keys(cells: DataFrame, cell: GridCell) -> DataFrame:
    """Add arrays ``firsts`` and ``afters``: the half-open key range of each cell in the block.

    The nine keys are built by combining just three encoded x values and three encoded y values.
    """
    xs, ys = {}, {}
    for i, offset in enumerate((-1, 0, 1)):
        neighbor = cell.step(offset, offset)
        # At a pole, the missing row falls back to the cell's own row, which then appears twice.
        clamped_y = when(neighbor.is_on_globe, neighbor.y).otherwise(cell.y)
        corner = GridCell(neighbor.x, clamped_y, cell.bits).corner
        xs[f"x{i}"], ys[f"y{i}"] = corner.x, corner.y
    encoded_axes = {x: morton.encode_x(col(x)) for x in xs} | {
        y: morton.encode_y(col(y)) for y in ys
    }
    start_keys = [col(x).bitwiseOR(col(y)) for x, y in product(xs, ys)]
    end_keys = [_next_square_key(start_key, cell.bits) for start_key in start_keys]
    encoded = cells.withColumns(xs | ys).withColumns(encoded_axes)
    return encoded.withColumns(
        {"firsts": array(*start_keys), "afters": array(*end_keys)}
    )


def _with_block_runs(cells: DataFrame, cell: GridCell) -> DataFrame:
    """Merge each block's contiguous key ranges into sorted ``starts`` and ``stops`` arrays.

    A merged range starts at a cell with no predecessor in the block and stops after a cell with no
    successor. A range that includes the maximum key has no stop.
    """
    block_keys = _with_block_keys(cells, cell)
    bounds = {
        "starts": sort_array(array_except("firsts", "afters")),
        "stops": sort_array(array_except("afters", concat("firsts", lit([None])))),
    }
    return with_columns_no_pushdown(block_keys, bounds).select(*cells.columns, *bounds)


def block_ranges(probes: DataFrame) -> DataFrame:
    """Return each probe's block as merged half-open key ranges ``range_no, lo, hi``.

    Requires no shuffle. Null means unbounded, so a block covering the whole globe has one range
    with two null bounds.
    """
    merged_ranges = _with_block_runs(*_probe_squares(probes))
    return merged_ranges.select(
        "probe_id", "stops", posexplode("starts").alias("range_no", "lo")
    ).select(
        "probe_id",
        "range_no",
        nullif(col("lo"), lit(MIN_KEY)).alias("lo"),
        get("stops", col("range_no")).alias("hi"),
    )


def _prefix_sum_lookups(cells: DataFrame, cell: GridCell) -> DataFrame:
    """Build the prefix sum lookups needed to count the records in each cell and its block.

    Each key range emits its last key with ``sign`` +1 and the key before its first with -1.
    ``is_own`` distinguishes the cell's own range from those of its block.
    """
    lo = col("lo")
    range_no = col("range_no")
    sign = col("sign")
    merged_ranges = _with_block_runs(cells, cell).withColumn("own", cell.first_key)
    ranges = merged_ranges.select(
        *cells.columns,
        "stops",
        posexplode(concat(array("own"), "starts")).alias("range_no", "lo"),
    )
    is_own_cell = range_no == 0
    hi = when(is_own_cell, _next_square_key(lo, cell.bits)).otherwise(
        get("stops", range_no - 1)
    )
    signs = when(lo > MIN_KEY, lit([1, -1])).otherwise(lit([1]))
    zkey = when(sign > 0, coalesce(hi - 1, lit(MAX_KEY))).otherwise(lo - 1)
    return ranges.withColumn("sign", explode(signs)).select(
        struct(*cells.columns, is_own_cell.alias("is_own"), sign).alias("reading"),
        zkey.alias("zkey"),
    )


def block_counts(probes: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records in each probe's cell and block, at that probe's ``key_bits`` precision.

    A range count is the difference of two prefix sums, so one running total over the keys serves
    all probes. Probes are never joined to individual records, regardless of block size.
    """
    probe_cells, cell = _probe_squares(probes)
    cell_keys = ["bits", "x", "y"]
    # Each cell explodes to about ten lookups. Spark sizes tasks by input and would use too few.
    n_partitions = get_shuffle_partitions(probes.sparkSession)
    cells = (
        probe_cells.select(*cell_keys).distinct().repartition(n_partitions, "x", "y")
    )
    lookups = _prefix_sum_lookups(cells, cell).withColumn("n", lit(0))
    key_counts = (
        records.where(col("zkey").isNotNull())
        .groupBy("zkey")
        .agg(count("*").alias("n"))
    )
    combined = lookups.unionByName(key_counts, allowMissingColumns=True)

    signed_total = col("sign") * col("n_up_to")
    counts = (
        with_running_totals(combined, "zkey", ["n"])
        .where(col("reading").isNotNull())
        .select("reading.*", "n_up_to")
        .groupBy(*cell_keys)
        .agg(
            F.sum(when(col("is_own"), signed_total)).alias("square_points"),
            F.sum(when(~col("is_own"), signed_total)).alias("block_points"),
        )
    )
    probe_counts = join_lookup(probe_cells, create_snapshot(counts), cell_keys)
    return probe_counts.select("probe_id", "bits", "square_points", "block_points")


def _key_range_predicate(
    zkey: Column, corners: Iterable[tuple[int, int]], bits: int
) -> Column:
    """Build a pushdown predicate that matches all keys in the cells with the given corners.

    Ranges are merged across all but the widest gaps, so false positives are possible.
    """
    keys_per_cell = 1 << KEY_BITS - bits
    start_keys = sorted({morton.literal_key(x, y) for x, y in corners})
    gaps = [
        (prev_key, next_key)
        for prev_key, next_key in pairwise(start_keys)
        if next_key - prev_key > keys_per_cell
    ]
    gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PUSHED_RANGES - 1]
    )
    first_cell_keys = start_keys[:1] + [next_key for _, next_key in gaps]
    last_cell_keys = [prev_key for prev_key, _ in gaps] + start_keys[-1:]
    predicates = (
        zkey.between(lo, hi + keys_per_cell - 1)
        for lo, hi in zip(first_cell_keys, last_cell_keys, strict=True)
    )
    return reduce(or_, predicates, lit(False))


def _join_key(cell: GridCell) -> Column:
    return shiftleft(cell.x, AXIS_BITS).bitwiseOR(cell.y).alias("square")


def block_search(
    probes: DataFrame, records: DataFrame, bits: int = DEFAULT_BITS
) -> DataFrame:
    """Return ``probe_id, record_id, same_square`` for every record in a probe's block.

    All probes share one precision, so this is an equi-join on the cell. A table sorted by key is
    scanned only near the probes, regardless of how many there are.
    """
    if not 0 <= bits <= KEY_BITS:
        raise ValueError(f"bits must be 0 to {KEY_BITS}, not {bits}")
    # Deduplicate offsets that wrap to the same cell on a grid with only one or two columns.
    n_columns = 1 << (bits + 1) // 2
    unique_offsets = {
        (east % n_columns, north): name
        for name, (east, north) in NEIGHBORHOOD_OFFSETS.items()
    }
    quantized, probe_cell = _quantize_points(probes, bits)
    cell_count_aggs = {
        str(level): approx_count_distinct(_join_key(probe_cell.ancestor(level)), 0.2)
        for level in range(bits, 0, -_COVER_STEP_BITS)
    }
    probe_cells = create_snapshot(
        quantized.select("probe_id", "x", "y"), **cell_count_aggs
    )
    neighbors, neighbor_cell = step_around(
        probe_cells.rows,
        probe_cell,
        {name: offset for offset, name in unique_offsets.items()},
    )
    is_same_cell = (col("east") == 0) & (col("north") == 0)
    probe_lookup = probe_cells.fanned_out(
        neighbors.select(
            "probe_id", _join_key(neighbor_cell), is_same_cell.alias("same_square")
        ),
        len(NEIGHBORHOOD_OFFSETS),
    )

    eligible_levels = (
        int(level)
        for level, n_cells in probe_cells.totals.items()
        if n_cells <= _MAX_PROBE_SQUARES
    )
    zkey = col("zkey")
    covering_cell = neighbor_cell.ancestor(max(eligible_levels, default=0))
    corners = (
        neighbors.select(covering_cell.corner.x, covering_cell.corner.y)
        .distinct()
        .collect()
    )
    pruned = records.where(_key_range_predicate(zkey, corners, covering_cell.bits))
    candidates, record_cell = with_square(pruned, GridCell.from_key(zkey, bits))
    matches = join_lookup(
        candidates.select("record_id", _join_key(record_cell)), probe_lookup, ["square"]
    )
    return matches.select("probe_id", "record_id", "same_square")


@dataclass(frozen=True)
class Rectangle:
    """Half-open bounding box: ``south <= lat < north`` and ``west <= lon < east``.

    It crosses the antimeridian if ``west`` is greater than ``east``.
    """

    south: float
    north: float
    west: float
    east: float


def _index_span(low: float, high: float, extent: int) -> range:
    """Return grid indices whose corner lies in [low, high), on an axis of ``extent`` degrees."""
    size = 1 << AXIS_BITS
    start, stop = (
        math.ceil(Fraction(bound) * size / extent) + size // 2 for bound in (low, high)
    )
    return range(max(start, 0), min(stop, size))


def _in_index_box(zkey: Column, xs: range, ys: range) -> Column:
    """Check that a key lies in ``xs`` and ``ys``, using coarse key ranges, then an exact filter."""
    shift = (max(len(xs), len(ys)) // (_COVER_SQUARES - 1)).bit_length()
    covering_cells = product(
        *(range(span[0] >> shift, (span[-1] >> shift) + 1) for span in (xs, ys))
    )
    predicate = _key_range_predicate(
        zkey,
        ((x << shift, y << shift) for x, y in covering_cells),
        KEY_BITS - 2 * shift,
    )
    lower_key = morton.literal_key(xs[0], ys[0])
    upper_key = morton.literal_key(xs[-1], ys[-1])
    for mask in (morton.X_MASK, morton.Y_MASK):
        predicate &= zkey.bitwiseAND(mask).between(lower_key & mask, upper_key & mask)
    return predicate


def rectangle_search(records: DataFrame, bbox: Rectangle) -> DataFrame:
    """Return the records inside a bounding box, with their positions.

    The key ranges of a few covering cells are pushed down, so a table sorted by key is scanned
    only near the box, even when the box crosses a coarse grid boundary.
    """
    lon_ranges = (
        [(bbox.west, bbox.east)]
        if bbox.west <= bbox.east
        else [(bbox.west, 180), (-180, bbox.east)]
    )
    ys = _index_span(bbox.south, bbox.north, 180)
    x_spans = [_index_span(west, east, 360) for west, east in lon_ranges]
    predicates = (_in_index_box(col("zkey"), xs, ys) for xs in x_spans if xs and ys)
    return with_positions(records.where(reduce(or_, predicates, lit(False))))
