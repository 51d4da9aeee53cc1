"""DuckDB statements of the results of :mod:`hailgrid.queries.flows`."""

from hailgrid.queries import shared_sql as sql

_ROUTE_CTES = f"""{sql.with_trips()},
    routes AS MATERIALIZED (
        SELECT origin, destination, count(*) AS n,
               count(*) FILTER (seconds BETWEEN 1 AND 10800) AS n_timed,
               (list(seconds ORDER BY seconds)
                FILTER (seconds BETWEEN 1 AND 10800))[(n_timed + 1) // 2]
                   AS median_seconds
        FROM rides GROUP BY origin, destination)"""

CELL_FLOWS = f"""{_ROUTE_CTES}
    SELECT origin, destination, n AS trips, n / sum(n) OVER (PARTITION BY origin) AS origin_share,
           n_timed AS timed_trips, median_seconds
    FROM routes"""

APPROX_HEAVY_ROUTES = f"""{_ROUTE_CTES}
    SELECT origin, destination, n AS est_trips, (sum(n) OVER ())::BIGINT AS total_trips
    FROM routes QUALIFY n * 1000 >= total_trips"""

_RANK_ITERATION_CTES = ", ".join(
    f"""rank_{iteration + 1} AS MATERIALIZED (
        SELECT cell, trips_out, trips_in, n_cells,
               0.15 / n_cells + 0.85 * (coalesce(inflow, 0) + stuck / n_cells) AS score
        FROM nodes
        LEFT JOIN (SELECT destination AS cell, sum(score / trips_out) AS inflow
                   FROM links JOIN rank_{iteration} ON origin = cell GROUP BY destination) USING (cell),
        (SELECT coalesce(sum(score), 0) AS stuck FROM rank_{iteration} WHERE trips_out = 0))"""
    for iteration in range(10)
)

FLOW_RANK = f"""{sql.with_trips(7)},
    links AS MATERIALIZED (SELECT origin, destination FROM rides),
    nodes(cell, trips_out, trips_in, n_cells) AS MATERIALIZED (
        SELECT cell, {sql.ENDPOINT_COUNTS}, (count(*) OVER ())::DOUBLE FROM ends GROUP BY cell),
    rank_0 AS (SELECT *, 1 / n_cells AS score FROM nodes), {_RANK_ITERATION_CTES}
    SELECT cell, trips_out, trips_in, score FROM rank_10"""

TRAVEL_TIME_REACH = f"""{_ROUTE_CTES},
    best(cell, path) USING KEY (cell) AS (
        (SELECT origin, [0::BIGINT, 0] FROM routes WHERE n_timed > 0
         GROUP BY origin ORDER BY sum(n_timed) DESC, origin LIMIT 1)
        UNION ALL
        SELECT destination, min(offer)
        FROM (SELECT destination, [path[1] + median_seconds, path[2] + 1] AS offer
              FROM best JOIN routes ON origin = cell WHERE n_timed > 0)
        LEFT JOIN recurring.best AS known ON known.cell = destination
        WHERE known.cell IS NULL OR offer < known.path GROUP BY destination)
    SELECT cell, path[1] AS travel_seconds, path[2]::INT AS legs FROM best"""
