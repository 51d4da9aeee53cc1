"""Demand time series: hourly and daily counts, profiles, comparisons and wait times.

All functions expect valid trips. Each aggregates by time unit before applying a window function,
so a window partition has at most one row per time unit, regardless of skew across cells.
"""

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    lead,
    lit,
    month,
    nanvl,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.clock import HOLIDAYS, HOURS_PER_DAY, SECONDS_PER_HOUR, Holidays
from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    DISTRICT_PRECISION,
    cell_id_at,
    cell_from_id,
)
from hailgrid.operators.cells import cell_ids_to_geohashes, explode_to_block
from hailgrid.operators.trips import (
    count_endpoints,
    endpoint_cell_id,
    explode_endpoints,
)

STUDY_YEARS = (2014, 2015)

# Time bucket size as a multiple of the maximum wait. Only about one in this many pickups is
# replicated to a second bucket.
_WAITS_PER_TIME_BUCKET = 24


def endpoints_with_cell_id(
    trips: DataFrame, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Explode trips into endpoints and add each endpoint's ``cell_id``."""
    return explode_endpoints(trips).withColumn(
        "cell_id", cell_id_at("lat", "lon", precision)
    )


def pickups_with_cell_id(
    trips: DataFrame, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Add the pickup's ``ts`` and ``cell_id`` to each trip."""
    cell_id = endpoint_cell_id("pickup", precision)
    return trips.withColumns({"ts": col("pickup_ts"), "cell_id": cell_id})


def filter_by_pickup_year(trips: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return trips with a pickup in one of the given years."""
    return trips.where(F.year("pickup_ts").isin(*years))


def hourly_counts(
    trips: DataFrame, precision: int = DEMAND_PRECISION, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per ``epoch_hour``, ``cell_id`` and the ``by`` columns."""
    hour = clock.epoch_hour(col("ts")).alias("epoch_hour")
    return (
        endpoints_with_cell_id(trips, precision)
        .groupBy(hour, "cell_id", *by)
        .agg(*count_endpoints())
    )


def hourly_pickups(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Count ``pickups`` per ``epoch_hour`` and ``cell_id``."""
    hour = clock.epoch_hour(col("ts")).alias("epoch_hour")
    pickups = pickups_with_cell_id(trips, precision)
    return pickups.groupBy(hour, "cell_id").agg(count("*").alias("pickups"))


def format_cell_hours(df: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Replace ``epoch_hour, cell_id`` with readable ``hour_start, cell``, keeping column order."""
    with_timestamp = df.withColumn(
        "epoch_hour", clock.timestamp_from_epoch_hour(col("epoch_hour"))
    )
    return cell_ids_to_geohashes(
        with_timestamp.withColumnRenamed("epoch_hour", "hour_start"), precision
    )


def _aggregate_over_hours(
    agg_expr: Column, start_offset: int, end_offset: int
) -> Column:
    """Aggregate per cell over a range of hours relative to the current row, defaulting to 0."""
    window = (
        Window.partitionBy("cell_id")
        .orderBy("epoch_hour")
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(agg_expr.over(window), lit(0))


def _days_in_year(year: int) -> int:
    return 365 + calendar.isleap(year)


def past_only_demand(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Compute demand without leaking future data.

    Uses actual clock hours and one continuous history per cell, summing only earlier dropoffs.
    """
    unbounded = Window.unboundedPreceding
    history = hourly_counts(trips, precision).select(
        "epoch_hour",
        "cell_id",
        col("pickups").alias("p_cnt"),
        _aggregate_over_hours(F.sum("dropoffs"), unbounded, -1).alias("past_dropoffs"),
        _aggregate_over_hours(count_if(col("dropoffs") > 0), unbounded, -1).alias(
            "past_dropoff_hours"
        ),
    )
    return format_cell_hours(history.where(col("p_cnt") > 0), precision)


def lag_features(
    trips: DataFrame,
    lags: Sequence[int] = (1, 24, 168),
    recent_hours: int = 3,
    precision: int = DEMAND_PRECISION,
) -> DataFrame:
    """Compute lagged pickups and recent dropoffs for each cell-hour with pickups.

    ``lags`` are in hours. Dropoffs are summed for both the cell and its 3x3 block. Hours with no
    activity count as 0.
    """
    is_own_cell = col("is_own")
    blocks = (
        explode_to_block(hourly_counts(trips, precision), precision)
        .where(is_own_cell | (col("dropoffs") > 0))
        # Repartition by cell so the aggregation and the windows share one shuffle.
        .repartition("cell_id")
        .groupBy("epoch_hour", "cell_id")
        .agg(
            F.sum(when(is_own_cell, col("pickups"))).alias("pickups"),
            F.sum(when(is_own_cell, col("dropoffs"))).alias("dropoffs"),
            F.sum("dropoffs").alias("block_dropoffs"),
        )
    )
    recent_dropoffs = {
        f"{name}_{recent_hours}h": _aggregate_over_hours(F.sum(name), -recent_hours, -1)
        for name in ("dropoffs", "block_dropoffs")
    }
    lagged_pickups = (
        _aggregate_over_hours(F.sum("pickups"), -lag, -lag).alias(f"pickups_{lag}h")
        for lag in lags
    )
    active_hours = blocks.withColumns(recent_dropoffs).where(col("pickups") > 0)
    features = active_hours.select(
        "epoch_hour", "cell_id", "pickups", *lagged_pickups, *recent_dropoffs
    )
    return format_cell_hours(features, precision)


def daily_pickups(
    trips: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    precision: int = DISTRICT_PRECISION,
) -> DataFrame:
    """Count ``pickups`` per ``district`` and ``pickup_date`` in ``years``, omitting empty days."""
    daily_counts = (
        pickups_with_cell_id(filter_by_pickup_year(trips, years), precision)
        .groupBy("cell_id", col("ts").cast("date").alias("pickup_date"))
        .agg(count("*").alias("pickups"))
    )
    return cell_ids_to_geohashes(daily_counts, precision, cell_id="district")


def fill_missing_days(
    daily_counts: DataFrame, date_range: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Fill missing dates in the output of :func:`daily_pickups` with zero counts.

    Each district's series runs from its first to its last date, or over ``date_range`` if given.
    The range must contain all existing dates.
    """
    date = col("pickup_date")
    window = Window.partitionBy("district").orderBy("pickup_date")
    start_date, end_date = (
        (lit(day) for day in date_range) if date_range else (date, date)
    )
    intervals = daily_counts.withColumns(
        {
            "since": when(F.lag(date).over(window).isNull(), start_date).otherwise(
                date
            ),
            "until": coalesce(date_sub(lead(date).over(window), 1), end_date),
        }
    )
    return intervals.withColumn("day", explode(sequence("since", "until"))).select(
        "district",
        col("day").alias("pickup_date"),
        when(col("day") == date, col("pickups")).otherwise(0).alias("pickups"),
    )


def with_moving_mean(
    dense_series: DataFrame, days: int = clock.DAYS_PER_WEEK
) -> DataFrame:
    """Add ``mean_<days>d``, a trailing average including the current day, to a gap-free series."""
    window = (
        Window.partitionBy("district").orderBy("pickup_date").rowsBetween(1 - days, 0)
    )
    return dense_series.withColumn(f"mean_{days}d", avg("pickups").over(window))


def weekly_profile(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Compute pickups, dropoffs and net arrivals per cell, calendar weekday and hour."""
    weekday = clock.iso_weekday(col("ts")).alias("weekday")
    hour = F.hour("ts").alias("hour")
    counts = (
        endpoints_with_cell_id(trips, precision)
        .groupBy("cell_id", weekday, hour)
        .agg(*count_endpoints())
    )
    cell_pickups = F.sum("pickups").over(Window.partitionBy("cell_id"))
    profile = counts.withColumns(
        {
            "net_arrivals": col("dropoffs") - col("pickups"),
            "pickup_share": try_divide("pickups", cell_pickups),
        }
    )
    return cell_ids_to_geohashes(profile, precision)


def top_cells_by_hour(
    trips: DataFrame, n_cells: int = 10, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Return the top cells by pickups per fleet and hour of the week, breaking ties by geohash."""
    weekday = clock.iso_weekday(col("ts")).alias("weekday")
    hour = F.hour("ts").alias("hour")
    cell = cell_from_id(precision)
    partition_cols = ["fleet", "weekday", "hour"]
    counts = (
        pickups_with_cell_id(trips, precision)
        .groupBy("fleet", weekday, hour, "cell_id")
        .agg(count("*").alias("pickups"))
        .withColumn("cell", cell.geohash)
    )
    rank_no = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("pickups"), "cell")
    )
    top_cells = counts.withColumn("rank_no", rank_no).where(col("rank_no") <= n_cells)
    center = cell.center_lat.alias("lat"), cell.center_lon.alias("lon")
    return top_cells.select(*partition_cols, "rank_no", "cell", *center, "pickups")


def year_over_year(
    trips: DataFrame,
    years: tuple[int, int] = STUDY_YEARS,
    precision: int = DEMAND_PRECISION,
) -> DataFrame:
    """Count pickups per cell and calendar month in two years, with year-over-year growth."""
    counts = (
        pickups_with_cell_id(filter_by_pickup_year(trips, years), precision)
        .groupBy("cell_id", month("ts").alias("month_no"))
        .agg(
            *(count_if(F.year("ts") == year).alias(f"pickups_{year}") for year in years)
        )
    )
    baseline, current = (col(f"pickups_{year}") for year in years)
    return cell_ids_to_geohashes(
        counts.withColumn("growth", try_divide(current - baseline, baseline)), precision
    )


def holiday_effect(
    trips: DataFrame, holidays: Holidays = HOLIDAYS, precision: int = DISTRICT_PRECISION
) -> DataFrame:
    """Compute holiday and non-holiday mean daily pickups and their ratio, per year and district."""
    year = col("pickup_year")
    date = col("pickup_date")
    daily_counts = daily_pickups(trips, list(holidays), precision).withColumn(
        "pickup_year", F.year(date)
    )
    is_holiday = clock.falls_on_holiday(date, holidays)
    n_holidays = coalesce(
        *(when(year == y, len(set(days))) for y, days in holidays.items())
    )
    n_days = coalesce(*(when(year == y, _days_in_year(y)) for y in holidays))

    def daily_mean(condition: Column, day_count: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("pickups")).otherwise(0)), day_count
        )

    means = daily_counts.groupBy(year, "district").agg(
        daily_mean(is_holiday, n_holidays).alias("holiday_mean"),
        daily_mean(~is_holiday, n_days - n_holidays).alias("ordinary_mean"),
    )
    return means.withColumn("ratio", try_divide("holiday_mean", "ordinary_mean"))


def detect_surges(
    trips: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    min_pickups: int = 3,
    min_z: float = 4.0,
    precision: int = DEMAND_PRECISION,
) -> DataFrame:
    """Return cell-hours whose pickup count has a high z-score for that cell and hour of day.

    The mean (``usual``) and standard deviation cover every day in ``years``. Days with no pickups
    count as 0 through the total day count, so their rows need not be materialized.
    """
    n_days = sum(_days_in_year(year) for year in years)
    pickups = col("pickups").cast("double")
    window = Window.partitionBy("cell_id", pmod("epoch_hour", lit(HOURS_PER_DAY)))
    total = F.sum(pickups).over(window)
    sum_squares = F.sum(pickups * pickups).over(window)
    z_score = try_divide(
        pickups * n_days - total, sqrt(sum_squares * n_days - total * total)
    )
    scored = hourly_pickups(filter_by_pickup_year(trips, years), precision).withColumns(
        {"usual": total / n_days, "z": nanvl(z_score, lit(None))}
    )
    return format_cell_hours(
        scored.where((pickups >= min_pickups) & (col("z") > min_z)), precision
    )


def _dropoffs_with_wait(trips: DataFrame, max_wait: int, precision: int) -> DataFrame:
    """Count ``dropoffs`` per cell and ``second``, with the ``wait`` to the next pickup, if found.

    The window is partitioned by time bucket. Each bucket also includes pickups from the following
    ``max_wait`` seconds, so no match is lost at a bucket boundary.
    """
    bucket_seconds = max(max_wait, 1) * _WAITS_PER_TIME_BUCKET
    second = col("second")
    overlap = col("is_pickup").cast("int") * max_wait
    first_bucket = floor((second - overlap) / bucket_seconds)
    last_bucket = floor(second / bucket_seconds)
    desc_window = Window.partitionBy("cell_id", "stretch").orderBy(second.desc())
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        endpoints_with_cell_id(trips, precision)
        .withColumn("second", clock.epoch_second(col("ts")))
        .withColumn("stretch", explode(sequence(first_bucket, last_bucket)))
        .groupBy("cell_id", "stretch", second)
        .agg(*count_endpoints())
        .withColumn(
            "wait",
            F.min(when(col("pickups") > 0, second)).over(lookahead_window) - second,
        )
        .where(col("dropoffs") > 0)
    )


def next_pickup_waits(
    trips: DataFrame,
    max_wait: int = SECONDS_PER_HOUR,
    precision: int = DEMAND_PRECISION,
) -> DataFrame:
    """Compute the mean wait from dropoff to next pickup, per cell and hour of day.

    The pickup must be in the same cell, strictly later and within ``max_wait`` seconds.
    """
    wait, dropoffs = col("wait"), col("dropoffs")
    matched = when(wait <= max_wait, dropoffs).otherwise(0)
    hour = pmod(floor(col("second") / SECONDS_PER_HOUR), lit(HOURS_PER_DAY)).cast("int")
    waits = (
        _dropoffs_with_wait(trips, max_wait, precision)
        .groupBy("cell_id", hour.alias("hour"))
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            F.sum(matched).alias("matched"),
            try_divide(F.sum(matched * wait), F.sum(matched)).alias(
                "mean_wait_seconds"
            ),
        )
    )
    return cell_ids_to_geohashes(waits, precision)
