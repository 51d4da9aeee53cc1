"""DuckDB statements of the final results of :mod:`hailgrid.queries.streams`."""

from hailgrid.queries import demand_sql, trips_sql
from hailgrid.queries import shared_sql as sql

STREAM_TRIP_INGEST = f"""
    SELECT fleet, file_month, {sql.TRIP_STATUS} AS status, count(*) AS n_rows,
           min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
    FROM ({sql.ALL_LAYOUTS}) GROUP BY ALL"""

STREAM_UNIQUE_TRIPS = (
    f"SELECT DISTINCT fleet, {sql.TRIP_COLUMNS} FROM ({trips_sql.UNION_FLEETS})"
)

STREAM_CELL_HOUR_COUNTS = f"""{sql.with_trips()}
    SELECT hour_start, cell, {sql.ENDPOINT_COUNTS} FROM ends GROUP BY ALL"""

STREAM_DEMAND_TABLE = demand_sql.DEMAND_PROJECTION

STREAM_SURGE_ALERTS = f"""{sql.with_trips()},
    windows AS (
        SELECT hour_start - to_hours(back) AS window_start, cell, count(*) AS n
        FROM pickups, (VALUES (0), (1), (2)) AS offsets(back) GROUP BY ALL)
    SELECT w.window_start, w.cell, w.n AS pickups, coalesce(p.n, 0) AS previous_pickups
    FROM windows w LEFT JOIN windows p
      ON p.cell = w.cell AND p.window_start = w.window_start - to_hours(3)
    WHERE w.n >= 4 AND w.n >= 3 * coalesce(p.n, 0)"""

STREAM_BUSY_SPELLS = f"""{sql.with_trips()},
    marked AS (
        SELECT cell, ts,
               ts > lag(ts) OVER (PARTITION BY cell ORDER BY ts) + to_seconds(1800) AS after_gap
        FROM pickups),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cell ORDER BY ts) AS spell
        FROM marked)
    SELECT cell, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS pickups
    FROM numbered GROUP BY cell, spell HAVING count(*) >= 3"""

STREAM_SUPPLIED_PICKUPS = f"""{sql.with_trips()}
    SELECT p.ts::DATE AS pickup_date, p.cell, count(*) AS pickups,
           count(*) FILTER (p.ts <= d.ts + to_seconds(900)) AS supplied
    FROM pickups p ASOF LEFT JOIN dropoffs d ON p.cell = d.cell AND p.ts > d.ts GROUP BY ALL"""
