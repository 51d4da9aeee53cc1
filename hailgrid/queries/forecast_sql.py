"""DuckDB statements of the results of :mod:`hailgrid.queries.forecast` that need no forest."""

from hailgrid.queries import shared_sql as sql

_FEATURES = ("day", "hour", "is_holiday", "lat", "lon", "d_cnt")

_BASE_CTES = f"""
    WITH dated AS (
        SELECT a.*, (floor(tf / 24)::BIGINT % 7)::INT AS day, (tf % 24)::INT AS hour,
               coalesce(list_contains(days, tf % 365), false)::INT AS is_holiday
        FROM demand_archive a LEFT JOIN {sql.HOLIDAYS} ON holiday_year = file_year),
    complete AS (
        SELECT *, [{", ".join(f"{name}::DOUBLE" for name in _FEATURES)}] AS features
        FROM dated WHERE {sql.IS_COMPLETE}),
    ranks AS (
        SELECT file_year, p_cnt, count(*) AS n_rows,
               (row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, p_cnt::VARCHAR)
                - 1)::DOUBLE AS label
        FROM complete GROUP BY file_year, p_cnt),
    labelled AS (
        SELECT * FROM complete JOIN ranks USING (file_year, p_cnt)
        WHERE file_year IN (2014, 2015))"""


def _value_counts(columns: tuple[str, ...]) -> str:
    """Build the ``counts`` CTE: yearly value counts per column, or one null row if it has no values."""
    name_rows_sql = ", ".join(f"('{name}')" for name in columns)
    unpivot_sql = " UNION ALL ".join(
        f"SELECT file_year, '{name}' AS feature, {name}::DOUBLE AS value FROM labelled"
        for name in columns
    )
    return f"""{_BASE_CTES},
    counts AS (
        SELECT feature, value,
               count(*) FILTER (file_year = 2014) AS a, count(*) FILTER (file_year = 2015) AS b
        FROM (VALUES {name_rows_sql}) AS names(feature) LEFT JOIN ({unpivot_sql}) USING (feature)
        GROUP BY ALL)"""


DAY_FEATURE = f"{_BASE_CTES} SELECT file_year, tf, day FROM dated"
HOUR_FEATURE = f"{_BASE_CTES} SELECT file_year, tf, hour FROM dated"
HOLIDAY_FLAG = f"{_BASE_CTES} SELECT file_year, tf, is_holiday FROM dated"
ASSEMBLE_FEATURES = f"{_BASE_CTES} SELECT file_year, features, p_cnt FROM complete"
INDEX_LABEL = f"{_BASE_CTES} SELECT * FROM ranks"

FORECAST_FEATURES = f"""{_BASE_CTES}
    SELECT file_year, tf, lat, lon, d_cnt, p_cnt, day, hour, is_holiday, features, label
    FROM labelled"""

PREPARE_HOLDOUT = f"""{_BASE_CTES}
    SELECT CASE file_year WHEN 2014 THEN 'train' ELSE 'test' END AS split, features, label
    FROM labelled"""

LABEL_RANKS = f"""{_BASE_CTES}
    SELECT p_cnt, coalesce(a.n_rows, 0) AS rows_2014, coalesce(b.n_rows, 0) AS rows_2015,
           a.label AS label_2014, b.label AS label_2015,
           coalesce(a.label = b.label, false) AS same_label
    FROM (SELECT * FROM ranks WHERE file_year = 2014) a
    FULL JOIN (SELECT * FROM ranks WHERE file_year = 2015) b USING (p_cnt)"""

CATEGORICAL_FEATURES = f"""{_value_counts(_FEATURES)}
    SELECT feature, count(*) FILTER (a > 0) AS n_values, n_values <= 4 AS is_categorical,
           coalesce(CASE WHEN n_values <= 4
                         THEN list(value ORDER BY value <> 0, value) FILTER (a > 0) END, [])
               AS categories,
           coalesce(CASE WHEN n_values <= 4 THEN sum(b) FILTER (a = 0) END, 0)::BIGINT AS n_unseen
    FROM counts GROUP BY feature"""

FEATURE_DRIFT = f"""{_value_counts((*_FEATURES, "p_cnt"))},
    gaps AS (
        SELECT *, sum(a) OVER up_to / nullif(sum(a) OVER whole, 0)
                  - sum(b) OVER up_to / nullif(sum(b) OVER whole, 0) AS gap
        FROM counts
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
    SELECT feature, sum(value * a) / nullif(sum(a), 0) AS mean_2014,
           sum(value * b) / nullif(sum(b), 0) AS mean_2015, max(abs(gap)) AS ks
    FROM gaps GROUP BY feature"""

_BASELINE_PREDICTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS baseline, file_year, p_cnt,
               avg(p_cnt) FILTER (file_year = 2014) OVER (PARTITION BY {partition_key}) AS own,
               avg(p_cnt) FILTER (file_year = 2014) OVER () AS overall
        FROM labelled"""
    for name, partition_key in (
        ("hour", "hour"),
        ("cell", "lat, lon"),
        ("cell_hour", "lat, lon, hour"),
    )
)

BASELINE_FORECAST_METRICS = f"""{_BASE_CTES}
    SELECT baseline, count(*) AS n_test, count(*) - count(own) AS n_fallback,
           sqrt(avg(pow(coalesce(own, overall) - p_cnt, 2))) AS rmse,
           avg(abs(coalesce(own, overall) - p_cnt)) AS mae,
           1 - rmse * rmse / nullif(var_pop(p_cnt), 0) AS r2
    FROM ({_BASELINE_PREDICTIONS}) WHERE file_year = 2015 AND overall IS NOT NULL
    GROUP BY baseline"""
