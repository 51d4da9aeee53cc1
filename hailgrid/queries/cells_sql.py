"""DuckDB statements of the results of :mod:`hailgrid.queries.cells`."""

from hailgrid.queries import shared_sql as sql

_LISTED_CTE = (
    f"listed AS MATERIALIZED (SELECT DISTINCT * FROM area_cells WHERE {sql.IS_GEOHASH})"
)
_DECODABLE_CTE = f"""
    WITH decodable AS MATERIALIZED (
        SELECT cell, count(DISTINCT area_id) AS n_areas
        FROM area_cells WHERE {sql.IS_GEOHASH} OR cell = '' GROUP BY cell)"""
_MARGIN_COLUMNS = "cell, center_lat AS lat, center_lon AS lon, height / 2 AS lat_err, width / 2 AS lon_err"

ASSIGN_CELLS = f"""
    WITH usable AS MATERIALIZED (
        SELECT point_id, lat, {sql.wrap_longitude("lon")} AS lon FROM gps_points WHERE {sql.IS_VALID_POSITION}),
    hashed AS (
        SELECT point_id, {sql.geohash("lat", "lon", 12)} AS cell_12,
               {sql.geohash("lat", "lon", 6)} AS cell_6
        FROM usable)
    SELECT point_id, cell_12, cell_6,
           CASE WHEN cell_12 IS NOT NULL THEN 'ok'
                WHEN lat IS NULL OR lon IS NULL THEN 'missing' ELSE 'invalid' END AS status
    FROM gps_points LEFT JOIN hashed USING (point_id)"""

NONEMPTY_CELL = "SELECT * FROM area_cells WHERE length(cell) > 0"

CELL_ERROR_MARGINS = f"""
    WITH occupied AS (SELECT DISTINCT cell_6 AS cell FROM ({ASSIGN_CELLS}) WHERE status = 'ok')
    SELECT {_MARGIN_COLUMNS} FROM ({sql.decode_cells("occupied")})"""

CELL_CENTERS = f"{_DECODABLE_CTE} SELECT {_MARGIN_COLUMNS}, n_areas FROM ({sql.decode_cells('decodable')})"

CELL_BOUNDS = f"""{_DECODABLE_CTE}
    SELECT area_id, cell, south IS NOT NULL AS is_valid,
           south, west, south + height AS north, west + width AS east
    FROM area_cells LEFT JOIN ({sql.decode_cells("decodable")}) USING (cell)"""

CELL_ADJACENCY = f"""
    WITH {_LISTED_CTE},
    directions(place, direction, dx, dy) AS (
        VALUES (0, 'W', -1, 0), (1, 'E', 1, 0), (2, 'NW', -1, 1), (3, 'N', 0, 1), (4, 'NE', 1, 1),
               (5, 'SW', -1, -1), (6, 'S', 0, -1), (7, 'SE', 1, -1))
    SELECT cell, (row_number() OVER (PARTITION BY cell ORDER BY place) - 1)::INT AS pos,
           direction, neighbor
    FROM ({sql.blocks("listed")}) JOIN directions USING (dx, dy)"""

# Roll up from the finest precision: a parent is fully covered when all 32 of its children are.
_FULL_CELL_CTES = ", ".join(
    f"""full_{length} AS (
        SELECT * FROM full_{length + 1}
        UNION SELECT area_id, left(cell, {length}) FROM full_{length + 1}
              WHERE length(cell) = {length + 1} GROUP BY ALL HAVING count(*) = 32)"""
    for length in range(11, 0, -1)
)

AREA_COMPACTION = f"""
    WITH {_LISTED_CTE}, full_12 AS (SELECT * FROM listed), {_FULL_CELL_CTES}
    SELECT a.* FROM full_1 a
    ANTI JOIN full_1 b
      ON a.area_id = b.area_id AND a.cell <> b.cell AND starts_with(a.cell, b.cell)"""

AREA_BUFFER = f"""
    WITH {_LISTED_CTE},
    widened AS (
        SELECT DISTINCT area_id, neighbor FROM listed JOIN ({sql.blocks("listed")}) USING (cell))
    SELECT area_id, neighbor AS cell, NOT bool_or(starts_with(neighbor, listed.cell)) AS is_new
    FROM widened JOIN listed USING (area_id) GROUP BY area_id, neighbor"""

AREA_PICKUPS = f"""{sql.with_trips(12)}, {_LISTED_CTE},
    spots AS (SELECT cell AS spot, {sql.ENDPOINT_COUNTS} FROM ends GROUP BY cell),
    inside AS (
        SELECT DISTINCT area_id, spot, pickups, dropoffs
        FROM (SELECT *, left(spot, unnest(range(1, 13))) AS cell FROM spots)
        JOIN listed USING (cell)),
    areas AS (
        SELECT area_id, count(*) FILTER (NOT {sql.IS_GEOHASH}) AS n_bad_cells
        FROM area_cells GROUP BY area_id)
    SELECT area_id, coalesce(sum(pickups), 0)::BIGINT AS pickups,
           coalesce(sum(dropoffs), 0)::BIGINT AS dropoffs, n_bad_cells
    FROM areas LEFT JOIN inside USING (area_id) GROUP BY area_id, n_bad_cells"""
