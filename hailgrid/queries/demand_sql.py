"""DuckDB statements of the results of :mod:`hailgrid.queries.demand`."""

from hailgrid.queries import shared_sql as sql

_STEPS = sql.with_trips() + sql.DEMAND_CTES


def _demand_query(trips: str, ends_of: str = "valid") -> str:
    return f"{sql.with_trips(trips=trips, ends_of=ends_of)}{sql.DEMAND_CTES} SELECT * FROM demand"


def _union_with_green(yellow_sql: str) -> str:
    return f"{yellow_sql} UNION ALL {sql.GREEN} WHERE file_month IN (SELECT file_month FROM ({yellow_sql}))"


CELL_HOUR_COUNTS = f"{_STEPS} SELECT file_month, tf, cell, {sql.ENDPOINT_COUNTS} FROM ends GROUP BY ALL"
PICKUP_COUNTS = f"{_STEPS} SELECT * FROM pickup_groups"
DROPOFF_COUNTS = f"{_STEPS} SELECT * FROM dropoff_groups"

CELL_TIME_JOIN = f"""{_STEPS}
    SELECT file_month, tf, cell, pickups,
           min(dropoff_tf) AS first_dropoff_tf, max(dropoff_tf) AS last_dropoff_tf,
           count(*) AS dropoff_hours, sum(dropoffs)::BIGINT AS dropoffs
    FROM pairs GROUP BY ALL"""

DEMAND_ROLLUP = f"{_STEPS} SELECT * FROM rolled"
DEMAND_PROJECTION = _demand_query(sql.ALL_LAYOUTS)
SORT_BY_HOUR = f"{DEMAND_PROJECTION} ORDER BY file_month, tf DESC, lat, lon"
PREVIEW = f"{DEMAND_PROJECTION} ORDER BY tf DESC, lat, lon, file_month LIMIT 30"

LATEST_DEMAND_PREVIEW = f"""{_STEPS}
    SELECT file_month,
           row_number() OVER (PARTITION BY file_month ORDER BY tf DESC, lat, lon)::INT AS row_no,
           tf, lat, lon, d_cnt, p_cnt
    FROM demand QUALIFY row_no <= 30"""

STAGE_COUNTS = f"""{_STEPS}
    SELECT run AS file_month,
           (SELECT count(*) FROM valid WHERE file_month = run AND fleet = 'yellow') AS clean_yellow,
           (SELECT count(*) FROM valid WHERE file_month = run AND fleet = 'green') AS clean_green,
           (SELECT count(*) FROM valid WHERE file_month = run) AS pooled,
           (SELECT count(*) FROM pickup_groups WHERE file_month = run) AS pickup_groups,
           (SELECT count(*) FROM dropoff_groups WHERE file_month = run) AS dropoff_groups,
           (SELECT count(*) FROM pairs WHERE file_month = run) AS joined_pairs,
           (SELECT count(*) FROM rolled WHERE file_month = run) AS demand_rows
    FROM (SELECT DISTINCT file_month AS run FROM trips)"""

UNMATCHED_PICKUP_HOURS = f"""{_STEPS}
    SELECT file_month, tf, cell, pickups AS p_cnt,
           (SELECT min(d.tf) FROM dropoff_groups d
            WHERE d.file_month = p.file_month AND d.cell = p.cell) AS first_dropoff_tf
    FROM pickup_groups p ANTI JOIN rolled USING (file_month, tf, cell)"""

CSV_SINK = DEMAND_PROJECTION
DEMAND_BACKFILL_RESUME = DEMAND_PROJECTION
DEMAND_SINGLE_FLEET = _demand_query(sql.GREEN, ends_of="trips")
DEMAND_FLEETS_2014 = _demand_query(_union_with_green(sql.YELLOW_2014))
DEMAND_FLEETS_2015 = _demand_query(_union_with_green(sql.YELLOW_2015))
DEMAND_FROM_CSV_FILES = _demand_query(
    f"SELECT * FROM ({sql.CSV_TRIPS}) WHERE file_month IS NOT NULL"
)

CELL_COUNTS_UPSERT = f"""{sql.with_trips()}
    SELECT hour_start, cell, {sql.ENDPOINT_COUNTS},
           min(file_month) AS first_file_month, max(file_month) AS last_file_month
    FROM ends GROUP BY ALL"""

DEMAND_YEAR_FILES = f"""
    SELECT file_year, count(*) FILTER (NOT ok) AS n_rejected, count(*) FILTER (ok) AS n_rows,
           count(DISTINCT (lat, lon)) FILTER (ok) AS n_cells,
           count(DISTINCT (tf, lat, lon)) FILTER (ok) AS n_keys,
           coalesce(sum(d_cnt) FILTER (ok), 0)::BIGINT AS sum_d_cnt,
           coalesce(sum(p_cnt) FILTER (ok), 0)::BIGINT AS sum_p_cnt,
           min(tf) FILTER (ok) AS min_tf, max(tf) FILTER (ok) AS max_tf
    FROM (SELECT *, {sql.IS_COMPLETE} AS ok FROM demand_archive) GROUP BY file_year"""

_TRIPS_BY_FILE = f"SELECT * REPLACE (file_path AS file_month) FROM ({sql.CSV_TRIPS})"
DEMAND_NAMED_FILES = f"""
    SELECT file_month AS file_path, * EXCLUDE (file_month)
    FROM ({_demand_query(_TRIPS_BY_FILE, ends_of="trips")})"""

DEMAND_RUNS_MERGE = f"""
    SELECT file_year, tf, lat, lon, max(d_cnt) AS d_cnt, sum(p_cnt)::BIGINT AS p_cnt,
           count(DISTINCT run_month) AS n_runs
    FROM (SELECT DISTINCT * FROM demand_archive WHERE {sql.IS_COMPLETE}) GROUP BY ALL"""
