"""DuckDB statements of the results of :mod:`hailgrid.queries.series`."""

from hailgrid.queries import shared_sql as sql

_HOURLY_CTES = f"""{sql.with_trips()},
    hours AS (SELECT hour_start, cell, {sql.ENDPOINT_COUNTS} FROM ends GROUP BY ALL)"""
_STUDY_YEAR_PICKUPS = "pickups WHERE year(ts) IN (2014, 2015)"

DEMAND_PAST_ONLY = f"""{_HOURLY_CTES}
    SELECT p.hour_start, p.cell, p.pickups AS p_cnt,
           coalesce(sum(d.dropoffs), 0)::BIGINT AS past_dropoffs,
           count(d.cell) AS past_dropoff_hours
    FROM hours p LEFT JOIN (SELECT * FROM hours WHERE dropoffs > 0) d
      ON d.cell = p.cell AND d.hour_start < p.hour_start
    WHERE p.pickups > 0 GROUP BY ALL"""

DEMAND_LAG_FEATURES = f"""{_HOURLY_CTES},
    wanted AS (
        SELECT h.*, neighbor, back, hour_start - to_hours(back) AS earlier
        FROM hours h JOIN ({sql.blocks("hours")}) USING (cell),
             (VALUES (1), (2), (3), (24), (168)) AS lags(back)
        WHERE pickups > 0),
    found AS (
        SELECT w.hour_start, w.cell, w.pickups, back, w.cell = neighbor AS is_own,
               coalesce(e.pickups, 0) AS p, coalesce(e.dropoffs, 0) AS d
        FROM wanted w LEFT JOIN hours e ON e.cell = neighbor AND e.hour_start = earlier)
    SELECT hour_start, cell, pickups,
           max(p) FILTER (is_own AND back = 1) AS pickups_1h,
           max(p) FILTER (is_own AND back = 24) AS pickups_24h,
           max(p) FILTER (is_own AND back = 168) AS pickups_168h,
           (sum(d) FILTER (is_own AND back <= 3))::BIGINT AS dropoffs_3h,
           (sum(d) FILTER (back <= 3))::BIGINT AS block_dropoffs_3h
    FROM found GROUP BY hour_start, cell, pickups"""

DENSE_DAILY_DEMAND = f"""{sql.with_trips(5)},
    days AS (
        SELECT cell AS district, ts::DATE AS pickup_date, count(*) AS n
        FROM {_STUDY_YEAR_PICKUPS} GROUP BY ALL),
    calendar AS (
        SELECT district,
               unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
                   AS pickup_date
        FROM days GROUP BY district)
    SELECT district, pickup_date, coalesce(n, 0) AS pickups,
           avg(coalesce(n, 0)) OVER (PARTITION BY district ORDER BY pickup_date ROWS 6 PRECEDING)
               AS mean_7d
    FROM calendar LEFT JOIN days USING (district, pickup_date)"""

WEEKLY_PROFILE = f"""{sql.with_trips()}
    SELECT *, pickups / nullif(sum(pickups) OVER (PARTITION BY cell), 0) AS pickup_share
    FROM (SELECT *, dropoffs - pickups AS net_arrivals
          FROM (SELECT cell, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, {sql.ENDPOINT_COUNTS}
                FROM ends GROUP BY ALL))"""

TOP_CELLS_BY_HOUR = f"""{sql.with_trips()},
    counts AS (
        SELECT fleet, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, cell, count(*) AS n
        FROM pickups GROUP BY ALL)
    SELECT fleet, weekday, hour,
           row_number() OVER (PARTITION BY fleet, weekday, hour ORDER BY n DESC, cell)::INT
               AS rank_no,
           cell, center_lat AS lat, center_lon AS lon, n AS pickups
    FROM ({sql.decode_cells("counts")}) QUALIFY rank_no <= 10"""

YEAR_OVER_YEAR_DEMAND = f"""{sql.with_trips()}
    SELECT *, (pickups_2015 - pickups_2014) / nullif(pickups_2014, 0) AS growth
    FROM (SELECT cell, month(ts)::INT AS month_no,
                 count(*) FILTER (year(ts) = 2014) AS pickups_2014,
                 count(*) FILTER (year(ts) = 2015) AS pickups_2015
          FROM {_STUDY_YEAR_PICKUPS} GROUP BY ALL)"""

HOLIDAY_EFFECT = f"""{sql.with_trips(5)},
    dated AS (
        SELECT year(ts)::INT AS pickup_year, cell AS district, len(days) AS n_holidays,
               list_contains(days, dayofyear(ts)) AS on_holiday
        FROM pickups JOIN {sql.HOLIDAYS} ON holiday_year = year(ts))
    SELECT pickup_year, district,
           count(*) FILTER (on_holiday) / n_holidays AS holiday_mean,
           count(*) FILTER (NOT on_holiday) / (365 - n_holidays) AS ordinary_mean,
           holiday_mean / nullif(ordinary_mean, 0) AS ratio
    FROM dated GROUP BY pickup_year, district, n_holidays"""

DEMAND_SURGES = f"""{sql.with_trips()},
    counts AS (
        SELECT hour_start, cell, hour(ts) AS hour, count(*) AS n FROM {_STUDY_YEAR_PICKUPS} GROUP BY ALL),
    every_day AS (
        SELECT cell, hour,
               TIMESTAMP '2014-01-01' + to_hours(24 * unnest(range(730)) + hour) AS hour_start
        FROM (SELECT DISTINCT cell, hour FROM counts WHERE n >= 3)),
    usual AS (
        SELECT cell, hour, avg(coalesce(n, 0)) AS usual, stddev_pop(coalesce(n, 0)) AS s
        FROM every_day LEFT JOIN counts USING (cell, hour, hour_start) GROUP BY ALL)
    SELECT hour_start, cell, n AS pickups, u.usual, (n - u.usual) / s AS z
    FROM counts JOIN usual u USING (cell, hour) WHERE n >= 3 AND s > 0 AND z > 4"""

NEXT_PICKUP_WAIT = f"""{sql.with_trips()},
    timed AS (SELECT kind, cell, date_trunc('second', ts) AS ts FROM ends),
    waits AS (
        SELECT d.cell, hour(d.ts)::INT AS hour, date_diff('second', d.ts, p.ts) AS wait
        FROM (SELECT * FROM timed WHERE kind = 'dropoff') d
        ASOF LEFT JOIN (SELECT * FROM timed WHERE kind = 'pickup') p
          ON d.cell = p.cell AND d.ts < p.ts)
    SELECT cell, hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS matched,
           avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds
    FROM waits GROUP BY ALL"""
