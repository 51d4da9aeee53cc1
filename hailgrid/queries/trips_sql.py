"""DuckDB statements of the results of :mod:`hailgrid.queries.trips`."""

from hailgrid.queries import shared_sql as sql

_TRIPS = f"({sql.ALL_LAYOUTS})"
_ENDPOINTS = f"({sql.unpivot_endpoints(_TRIPS)})"

NORMALIZE_YELLOW_2014 = sql.YELLOW_2014
NORMALIZE_YELLOW_2015 = sql.YELLOW_2015
NORMALIZE_GREEN = sql.GREEN

TRIP_NOT_NULL = f"SELECT * FROM {_TRIPS} WHERE {sql.TRIP_FIELDS_PRESENT}"
TRIP_IN_BOX = f"SELECT * FROM {_TRIPS} WHERE {sql.TRIP_IN_SERVICE_AREA}"
UNION_FLEETS = f"{TRIP_NOT_NULL} AND {sql.TRIP_IN_SERVICE_AREA}"
CLEAN_TRIPS = UNION_FLEETS

SPLIT_ENDPOINTS = f"SELECT * FROM {_ENDPOINTS}"
ENDPOINT_NOT_NULL = f"{SPLIT_ENDPOINTS} WHERE {sql.present()}"
ENDPOINT_IN_BOX = f"{SPLIT_ENDPOINTS} WHERE {sql.in_service_area()}"

VALID_ENDPOINTS = f"""{sql.with_trips(ends_of="trips")}
    SELECT fleet, file_month, kind, ts, lat, lon, tf, cell FROM ends"""

HOUR_BUCKET = f"""
    SELECT fleet, pickup_ts, dropoff_ts,
           {sql.hour_bucket("pickup_ts")} AS pickup_tf,
           {sql.hour_bucket("dropoff_ts")} AS dropoff_tf
    FROM {_TRIPS}"""

TRIP_QUALITY_REPORT = f"""
    SELECT fleet, file_month, count(*) AS n_rows,
           count(*) FILTER (status = 'missing_field') AS n_missing,
           count(*) FILTER (status = 'out_of_box') AS n_out_of_box,
           count(*) FILTER (status = 'ok') AS n_valid,
           count(*) FILTER (good_pickup <> good_dropoff) AS n_one_good_end,
           count(*) FILTER (status = 'ok' AND dropoff_ts < pickup_ts) AS n_reversed,
           count(*) FILTER (status = 'ok' AND strftime(pickup_ts, '%Y-%m') <> file_month)
               AS n_other_month
    FROM (SELECT *, {sql.TRIP_STATUS} AS status,
                 {sql.present("pickup_")} AND {sql.in_service_area("pickup_")} AS good_pickup,
                 {sql.present("dropoff_")} AND {sql.in_service_area("dropoff_")} AS good_dropoff
          FROM {_TRIPS})
    GROUP BY ALL"""

REPEATED_TRIPS = f"""
    SELECT {sql.TRIP_COLUMNS}, count(*) AS copies,
           min(file_month) AS first_file_month, max(file_month) AS last_file_month
    FROM ({UNION_FLEETS}) GROUP BY ALL HAVING count(*) > 1"""

TRIP_CSV_INGEST = f"""
    SELECT file_path, line_no, {sql.TRIP_COLUMNS},
           CASE WHEN is_known THEN {sql.TRIP_STATUS} ELSE 'unknown_layout' END AS status
    FROM ({sql.CSV_TRIPS})"""

CSV_SCHEMA_REPORT = f"""
    WITH {sql.CSV_LINES_CTE},
    header_fields AS (
        SELECT file_path, unnest(range(1, len(names) + 1))::INT AS column_no,
               unnest(names) AS column_name
        FROM csv_headers WHERE header <> ''),
    field_values AS (
        SELECT h.*, line_no, nullif(trim(fields[column_no], ' '), '') AS value
        FROM header_fields h LEFT JOIN csv_data USING (file_path))
    SELECT file_path, column_no, column_name,
           count(value) AS n_values, count(line_no) - count(value) AS n_missing,
           CASE count(value)
               WHEN 0 THEN 'empty'
               WHEN count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
               WHEN count(*) FILTER ({sql.IS_DECIMAL}) THEN 'double'
               WHEN count({sql.PARSE_TIMESTAMP}) THEN 'timestamp'
               ELSE 'string' END AS inferred_type
    FROM field_values GROUP BY file_path, column_no, column_name"""
