"""DuckDB statements of the results of :mod:`hailgrid.queries.maps`."""

from hailgrid.queries import shared_sql as sql

_HOURLY_CTES = f"""{sql.with_trips()},
    hours AS (SELECT hour_start, cell, {sql.ENDPOINT_COUNTS} FROM ends GROUP BY ALL),
    around AS (
        SELECT h.hour_start, h.cell, h.pickups, neighbor, n.pickups AS p, n.dropoffs AS d
        FROM hours h JOIN ({sql.blocks("hours")}) b ON b.cell = h.cell
        JOIN hours n ON n.cell = neighbor AND n.hour_start = h.hour_start
        WHERE h.pickups > 0)"""

_STREET_CELL_CTES = f"""{sql.with_trips(7)},
    streets AS (SELECT cell, count(*) AS n FROM pickups GROUP BY cell)"""

NEIGHBORHOOD_JOIN = f"""{_HOURLY_CTES}
    SELECT hour_start, cell, pickups, d AS dropoffs, neighbor FROM around WHERE d > 0"""

NEIGHBORHOOD_PICKUPS = f"""{_HOURLY_CTES}
    SELECT hour_start, cell, pickups, sum(p)::BIGINT AS block_pickups, count(*)::INT AS active_cells
    FROM around WHERE p > 0 GROUP BY ALL"""

HOTSPOT_SCORES = f"""{_STREET_CELL_CTES},
    overall AS (SELECT count(*) AS cells, avg(n) AS m, stddev_pop(n) AS s FROM streets),
    around AS (
        SELECT c.cell, c.n, sum(o.n)::BIGINT AS block_pickups, count(*) AS k,
               bool_and(o.cell = c.cell OR o.n < c.n) AS is_peak
        FROM streets c JOIN ({sql.blocks("streets")}) b ON b.cell = c.cell
        JOIN streets o ON o.cell = neighbor GROUP BY c.cell, c.n)
    SELECT cell, n AS pickups, block_pickups,
           (block_pickups - m * k) / nullif(s * sqrt((cells * k - k * k) / nullif(cells - 1, 0)), 0)
               AS score,
           is_peak
    FROM around, overall"""

DEMAND_PYRAMID = f"""{sql.with_trips(8)},
    levels AS (
        SELECT prefix, {sql.ENDPOINT_COUNTS}
        FROM (SELECT kind, left(cell, unnest(range(2, 9))) AS prefix FROM ends) GROUP BY prefix)
    SELECT length(c.prefix)::INT AS cell_length, c.prefix AS cell, c.pickups, c.dropoffs,
           c.pickups / nullif(p.pickups, 0) AS parent_share
    FROM levels c JOIN levels p ON p.prefix = left(c.prefix, length(c.prefix) - 1)"""

BUSY_REGIONS = f"""{_STREET_CELL_CTES},
    busy AS MATERIALIZED (SELECT * FROM streets WHERE n >= (SELECT avg(n) FROM streets)),
    touching AS MATERIALIZED (
        SELECT cell, neighbor FROM ({sql.blocks("busy")})
        WHERE neighbor IN (SELECT cell FROM busy)),
    reach(cell, start) AS (
        SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(neighbor)
        UNION SELECT neighbor, start FROM reach JOIN touching USING (cell)),
    members AS (SELECT cell, n, min(start) AS region FROM busy JOIN reach USING (cell) GROUP BY ALL)
    SELECT cell, n AS pickups, region, count(*) OVER whole AS region_cells,
           (sum(n) OVER whole)::BIGINT AS region_pickups
    FROM members WINDOW whole AS (PARTITION BY region)"""
