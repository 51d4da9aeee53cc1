"""Building blocks of the DuckDB statements that the tests compare the queries with.

The SQL is deliberately naive: it works bit by bit and pair by pair where the jobs take shortcuts.
"""

GEOHASH_ALPHABET = "'0123456789bcdefghjkmnpqrstuvwxyz'"
IS_GEOHASH = "coalesce(regexp_full_match(cell, '[0-9b-hjkmnp-z]{1,12}'), false)"
IS_VALID_POSITION = "coalesce(lat >= -90 AND lat < 90 AND isfinite(lon), false)"
TRIP_COLUMNS = "pickup_ts, dropoff_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon"
DURATION = "date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts))"
NEIGHBOR_OFFSETS = (
    "(VALUES (-1), (0), (1)) AS east(dx), (VALUES (-1), (0), (1)) AS north(dy)"
)


def wrap_longitude(lon: str) -> str:
    """A longitude in [-180, 180)."""
    turn = f"(({lon}) % 360)"
    return f"""CASE WHEN {turn} >= 180 THEN {turn} - 360
                    WHEN {turn} < -180 THEN {turn} + 360 ELSE {turn} END"""


def geohash(lat: str, lon: str, length: str | int) -> str:
    """The geohash of a position that is in range."""
    x = f"(floor(({lon}) * 536870912 / 180)::BIGINT + 536870912)"
    y = f"(floor(({lat}) * 536870912 / 90)::BIGINT + 536870912)"
    bit = f"((CASE WHEN (5 * c + b) % 2 = 0 THEN {x} ELSE {y} END >> (29 - (5 * c + b) // 2)) & 1)"
    digit = f"list_sum(list_transform(range(5), lambda b: {bit} << (4 - b)))::INT"
    chars = f"list_transform(range({length}), lambda c: substr({GEOHASH_ALPHABET}, {digit} + 1, 1))"
    return f"array_to_string({chars}, '')"


def _axis_fraction(cell: str, first_bit: int) -> str:
    bit = f"(((instr({GEOHASH_ALPHABET}, substr({cell}, i // 5 + 1, 1)) - 1) >> (4 - i % 5)) & 1)"
    bits = f"range({first_bit}, 5 * length({cell}), 2)"
    return f"coalesce(list_sum(list_transform({bits}, lambda i: {bit} / pow(2, i // 2 + 1))), 0)"


def decode_cells(cells: str) -> str:
    """The rows of a relation with a valid ``cell``, plus its corner, size and centre."""
    return f"""
        SELECT *, south + height / 2 AS center_lat, west + width / 2 AS center_lon
        FROM (SELECT *,
                     {_axis_fraction("cell", 1)} * 180 - 90 AS south,
                     {_axis_fraction("cell", 0)} * 360 - 180 AS west,
                     180 / pow(2, 5 * length(cell) // 2) AS height,
                     360 / pow(2, (5 * length(cell) + 1) // 2) AS width
              FROM {cells})"""


def blocks(cells: str) -> str:
    """``cell, dx, dy, neighbor`` for the 3x3 block of each distinct cell of a relation."""
    lat = "center_lat + dy * height"
    lon = wrap_longitude("center_lon + dx * width")
    return f"""
        SELECT cell, dx, dy, {geohash("lat", "lon", "length(cell)")} AS neighbor
        FROM (SELECT cell, dx, dy, {lat} AS lat, {lon} AS lon
              FROM ({decode_cells(f"(SELECT DISTINCT cell FROM {cells})")}), {NEIGHBOR_OFFSETS})
        WHERE abs(lat) < 90"""


def haversine_metres(a: str, b: str) -> str:
    """The haversine distance between the ``lat, lon`` of two relations."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({a}.lat - {b}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({a}.lon - {b}.lon) / 2), 2))))"""


def hour_bucket(ts: str) -> str:
    """The cyclic hour bucket of a time."""
    return f"floor((epoch(date_trunc('second', {ts})) / 3600) % 8760)::BIGINT"


def in_service_area(prefix: str = "") -> str:
    """Whether a position is strictly inside the service area."""
    return f"{prefix}lat > 35 AND {prefix}lat < 50 AND {prefix}lon > -80 AND {prefix}lon < -50"


def present(prefix: str = "") -> str:
    """Whether an end has all three values."""
    return f"{prefix}ts IS NOT NULL AND {prefix}lat IS NOT NULL AND {prefix}lon IS NOT NULL"


TRIP_FIELDS_PRESENT = f"{present('pickup_')} AND {present('dropoff_')}"
TRIP_IN_SERVICE_AREA = f"{in_service_area('pickup_')} AND {in_service_area('dropoff_')}"
TRIP_STATUS = f"""CASE WHEN NOT ({TRIP_FIELDS_PRESENT}) THEN 'missing_field'
                       WHEN NOT ({TRIP_IN_SERVICE_AREA}) THEN 'out_of_box' ELSE 'ok' END"""


def normalize_layout(table: str, fleet: str, prefix: str) -> str:
    """One trip table with canonical names."""
    return f"""
        SELECT '{fleet}' AS fleet, file_month,
               {prefix}pickup_datetime AS pickup_ts, {prefix}dropoff_datetime AS dropoff_ts,
               pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lon,
               dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lon
        FROM {table}"""


YELLOW_2014 = normalize_layout("yellow_trips_2014", "yellow", "")
YELLOW_2015 = normalize_layout("yellow_trips_2015", "yellow", "tpep_")
GREEN = normalize_layout("green_trips", "green", "lpep_")
ALL_LAYOUTS = f"{YELLOW_2014} UNION ALL {YELLOW_2015} UNION ALL {GREEN}"


def unpivot_endpoints(trips: str) -> str:
    """Two rows for each trip of a relation."""
    return " UNION ALL ".join(f"""SELECT fleet, file_month, '{end}' AS kind,
                   {end}_ts AS ts, {end}_lat AS lat, {end}_lon AS lon
            FROM {trips}""" for end in ("pickup", "dropoff"))


def with_trips(
    precision: int = 6, trips: str = ALL_LAYOUTS, ends_of: str = "valid"
) -> str:
    """A ``WITH`` clause for ``trips``, the ``valid`` ones, their ``rides`` and their ``ends``.

    ``pickups`` and ``dropoffs`` are the two kinds of ends. With ``ends_of="trips"``, each end is
    judged alone.
    """
    return f"""
    WITH RECURSIVE trips AS ({trips}),
    valid AS (SELECT * FROM trips WHERE {TRIP_FIELDS_PRESENT} AND {TRIP_IN_SERVICE_AREA}),
    rides AS (
        SELECT *, {DURATION} AS seconds,
               {geohash("pickup_lat", "pickup_lon", precision)} AS origin,
               {geohash("dropoff_lat", "dropoff_lon", precision)} AS destination
        FROM valid),
    good_ends AS MATERIALIZED (
        SELECT * FROM ({unpivot_endpoints(ends_of)}) WHERE {present()} AND {in_service_area()}),
    ends AS MATERIALIZED (
        SELECT *, {hour_bucket("ts")} AS tf, date_trunc('hour', ts) AS hour_start,
               {geohash("lat", "lon", precision)} AS cell
        FROM good_ends),
    pickups AS (SELECT * FROM ends WHERE kind = 'pickup'),
    dropoffs AS (SELECT * FROM ends WHERE kind = 'dropoff')"""


ENDPOINT_COUNTS = """count(*) FILTER (kind = 'pickup') AS pickups,
                count(*) FILTER (kind = 'dropoff') AS dropoffs"""

# Continues ``with_trips``: every pickup hour is paired with each dropoff hour that counts for it.
DEMAND_CTES = f""",
    pickup_groups AS (SELECT file_month, tf, cell, count(*) AS pickups FROM pickups GROUP BY ALL),
    dropoff_groups AS (
        SELECT file_month, tf, cell, count(*) AS dropoffs FROM dropoffs GROUP BY ALL),
    pairs AS (
        SELECT p.*, d.tf AS dropoff_tf, d.dropoffs
        FROM pickup_groups p JOIN dropoff_groups d
          ON p.file_month = d.file_month AND p.cell = d.cell AND d.tf < p.tf + 3),
    rolled AS (
        SELECT file_month, tf, cell, count(*) AS d_cnt, avg(pickups)::BIGINT AS p_cnt
        FROM pairs GROUP BY ALL),
    demand AS (
        SELECT file_month, tf, center_lat::FLOAT AS lat, center_lon::FLOAT AS lon,
               d_cnt, p_cnt::INT AS p_cnt
        FROM ({decode_cells("rolled")}))"""

_CSV_FIELD = """',( *"(?:[^"]|"")*"?[^,]*|[^,]*)'"""
IS_DECIMAL = r"regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
PARSE_TIMESTAMP = """CASE WHEN strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = value
                   AND value >= '0001' THEN try_cast(value AS TIMESTAMP) END"""

# Common table expressions for each file's ``csv_headers`` and its ``csv_data`` lines.
CSV_LINES_CTE = f"""
    csv_lines AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, {_CSV_FIELD}, 1),
            lambda f: CASE WHEN trim(f, ' ') LIKE '"%'
                           THEN replace(regexp_replace(trim(f, ' '), '^"|"$', '', 'g'), '""', '"')
                           ELSE f END) AS fields
        FROM trip_csv_lines),
    csv_headers AS (
        SELECT file_path, line_text AS header, fields AS names FROM csv_lines WHERE line_no = 1),
    csv_data AS (
        SELECT * FROM csv_lines LEFT JOIN csv_headers USING (file_path)
        WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND line_text IS DISTINCT FROM header)"""

CSV_TRIPS = f"""
    WITH {CSV_LINES_CTE},
    placed AS (
        SELECT *, list_transform(
            ['pickup_datetime', 'dropoff_datetime', 'pickup_latitude', 'pickup_longitude',
             'dropoff_latitude', 'dropoff_longitude'],
            lambda wanted: list_position(
                list_transform(
                    names, lambda n: regexp_replace(lower(trim(n, ' ')), '^[tl]pep_', '')),
                wanted)) AS places
        FROM csv_data),
    texts AS (
        SELECT file_path, line_no, list_count(places) = 6 AS is_known,
               CASE WHEN is_known THEN list_transform(places, lambda i: trim(fields[i], ' ')) END
                   AS texts
        FROM placed),
    typed AS (
        SELECT *, list_transform(texts, lambda value: {PARSE_TIMESTAMP}) AS times,
               list_transform(
                   texts, lambda value: CASE WHEN {IS_DECIMAL} THEN try_cast(value AS DOUBLE) END
               ) AS numbers
        FROM texts)
    SELECT file_path, line_no, is_known,
           nullif(regexp_extract(file_path, '([^/]*)_tripdata[^/]*$', 1), '') AS fleet,
           nullif(regexp_extract(file_path, '([0-9]{{4}}-(0[1-9]|1[0-2]))[.]csv([.]gz)?$', 1), '')
               AS file_month,
           times[1] AS pickup_ts, times[2] AS dropoff_ts,
           numbers[3] AS pickup_lat, numbers[4] AS pickup_lon,
           numbers[5] AS dropoff_lat, numbers[6] AS dropoff_lon
    FROM typed"""

IS_COMPLETE = """coalesce(tf IS NOT NULL AND d_cnt IS NOT NULL AND p_cnt IS NOT NULL
                          AND isfinite(lat) AND isfinite(lon), false)"""

# Each year's holidays as days of the year.
HOLIDAYS = """(VALUES
    (2014, [1, 20, 48, 106, 131, 146, 167, 185, 244, 286, 315, 331, 332, 359, 360]),
    (2015, [1, 19, 47, 106, 130, 145, 172, 184, 250, 285, 315, 330, 331, 359])
) AS holidays(holiday_year, days)"""
