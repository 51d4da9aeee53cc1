"""DuckDB statements of the results of :mod:`hailgrid.queries.search`."""

from hailgrid.queries import shared_sql as sql

_SIGN_OFFSET = "9223372036854775808::HUGEINT"


def _valid_points_sql(table: str) -> str:
    return f"""MATERIALIZED (
        SELECT * REPLACE ({sql.wrap_longitude("lon")} AS lon) FROM {table} WHERE {sql.IS_VALID_POSITION})"""


def _with_grid_indices(table: str) -> str:
    return f"""(
        SELECT *, least(floor((lon + 180) / 360 * 4294967296), 4294967295)::HUGEINT AS x,
                  least(floor((lat + 90) / 180 * 4294967296), 4294967295)::HUGEINT AS y
        FROM {table})"""


def _unsigned_key(x: str, y: str) -> str:
    bit_pair = f"(2 * ((({x}) >> i) & 1) + ((({y}) >> i) & 1))"
    return f"list_sum(list_transform(range(32), lambda i: {bit_pair} << (2 * i)))"


def _key_axis(bit_offset: int) -> str:
    bit = f"(((zkey + {_SIGN_OFFSET}) >> (2 * i + {bit_offset})) & 1)"
    return f"list_sum(list_transform(range(32), lambda i: {bit} << i))"


_RECORDS_CTE = f"""records AS (
    SELECT record_id, {_key_axis(1)} AS x, {_key_axis(0)} AS y FROM zkey_points)"""


def _with_blocks(bits: str) -> str:
    """Build the ``squares`` CTE: the key range ``[lo, hi)`` of each square in a probe's neighborhood."""
    return f"""
    WITH usable AS {_valid_points_sql("search_probes")},
    probes AS MATERIALIZED (
        SELECT probe_id, x, y, {bits} AS bits FROM {_with_grid_indices("usable")}
        WHERE {bits} BETWEEN 0 AND 64),
    sized AS (
        SELECT *, 1::HUGEINT << (32 - (bits + 1) // 2) AS width,
                  1::HUGEINT << (32 - bits // 2) AS height
        FROM probes),
    corners AS MATERIALIZED (
        SELECT probe_id, bits, width * height AS n_keys,
               ((x // width + dx) * width + 4294967296) % 4294967296 AS corner_x,
               (y // height + dy) * height AS corner_y, bool_or(dx = 0 AND dy = 0) AS is_own
        FROM sized, {sql.NEIGHBOR_OFFSETS} WHERE corner_y BETWEEN 0 AND 4294967295 GROUP BY ALL),
    squares AS MATERIALIZED (
        SELECT *, lo + n_keys AS hi
        FROM (SELECT *, {_unsigned_key("corner_x", "corner_y")} - {_SIGN_OFFSET} AS lo FROM corners))"""


ZORDER_CLUSTER = f"""
    WITH usable AS {_valid_points_sql("gps_points")}
    SELECT point_id, ({_unsigned_key("x", "y")} - {_SIGN_OFFSET})::BIGINT AS zkey, g.lat, g.lon, g.remark
    FROM {_with_grid_indices("usable")} JOIN gps_points g USING (point_id)"""

ZORDER_POINTS = f"""
    WITH {_RECORDS_CTE}
    SELECT record_id, 180 * y::DOUBLE / 4294967296 - 90 AS lat,
           360 * x::DOUBLE / 4294967296 - 180 AS lon
    FROM records"""

ZORDER_BOX_SEARCH = f"""
    SELECT * FROM ({ZORDER_POINTS})
    WHERE lat >= 42.17e0 AND lat < 42.20e0 AND lon >= -73.15e0 AND lon < -73.10e0"""

ZORDER_RANGES = f"""{_with_blocks("coalesce(key_bits, 50)")},
    marked AS (
        SELECT *, lag(hi) OVER (PARTITION BY probe_id ORDER BY lo) <> lo AS after_gap FROM squares),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY probe_id ORDER BY lo) AS run
        FROM marked)
    SELECT probe_id, run::INT AS range_no,
           nullif(min(lo), -({_SIGN_OFFSET}))::BIGINT AS lo, nullif(max(hi), {_SIGN_OFFSET})::BIGINT AS hi
    FROM numbered GROUP BY probe_id, run"""

ZORDER_SEARCH = f"""{_with_blocks("50")}
    SELECT probe_id, record_id, is_own AS same_square
    FROM squares JOIN zkey_points ON zkey >= lo AND zkey < hi"""

ZORDER_BLOCK_COUNTS = f"""{_with_blocks("coalesce(key_bits, 50)")}
    SELECT probe_id, bits, count(zkey) FILTER (is_own) AS square_points, count(zkey) AS block_points
    FROM squares LEFT JOIN zkey_points ON zkey >= lo AND zkey < hi GROUP BY probe_id, bits"""

NEAREST_POINTS = f"""
    WITH probes AS {_valid_points_sql("search_probes")}, points AS {_valid_points_sql("gps_points")},
    pairs AS (
        SELECT probe_id, point_id, round(100 * {sql.haversine_metres("a", "b")}) AS cm
        FROM probes a JOIN points b ON b.lat > a.lat - 0.001 AND b.lat < a.lat + 0.001)
    SELECT probe_id,
           row_number() OVER (PARTITION BY probe_id ORDER BY cm, point_id)::INT AS match_no,
           point_id, cm::INT AS distance_cm
    FROM pairs WHERE cm <= 1000 QUALIFY match_no <= 3"""

STAND_RADIUS_DEMAND = f"""{sql.with_trips()}, stands AS {_valid_points_sql("taxi_stands")}
    SELECT stand_id, {sql.ENDPOINT_COUNTS}
    FROM stands s LEFT JOIN good_ends e ON {sql.haversine_metres("s", "e")} <= radius_m GROUP BY stand_id"""

NEAREST_STAND_DEMAND = f"""{sql.with_trips()}, stands AS {_valid_points_sql("taxi_stands")},
    spots AS (SELECT pickup_lat AS lat, pickup_lon AS lon, count(*) AS n FROM valid GROUP BY ALL),
    nearest AS (
        SELECT stand_id, n, {sql.haversine_metres("p", "s")} AS distance FROM spots p, stands s
        WHERE distance <= 1000
        QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY distance, stand_id) = 1)
    SELECT stand_id, sum(n)::BIGINT AS pickups, sum(n * distance) / sum(n) AS mean_distance_m,
           sum(n) / (SELECT count(*) FROM valid) AS pickup_share
    FROM nearest GROUP BY stand_id"""
