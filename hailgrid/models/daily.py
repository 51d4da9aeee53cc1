"""Day-ahead forecast of pickups per district.

A single linear model is shared by all districts. Each feature is either derived from lagged counts
or is the district's recent level multiplied by a calendar flag. The model therefore generalizes
across district sizes, and future pickups cannot leak into a forecast.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofyear,
    greatest,
    lag,
    lit,
    percentile,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.clock import DAYS_PER_WEEK
from hailgrid.models.features import YEARS
from hailgrid.operators.series import daily_pickups, fill_missing_days

_WEEKS_OF_HISTORY = 4
_DAYS_OF_HISTORY = _WEEKS_OF_HISTORY * DAYS_PER_WEEK

# A small ridge penalty keeps the fit stable when features are collinear.
_RIDGE_PENALTY = 1e-3

# A day above this multiple of a busy day's pickups is an outlier, e.g. from a stuck meter.
BURST_FACTOR = 2.0

# A busy day is the maximum across districts of this quantile of daily training pickups.
_BUSY_QUANTILE = 0.9


def _district_window() -> WindowSpec:
    return Window.partitionBy("district").orderBy("pickup_date")


def _lag_features() -> dict[str, Column]:
    """Build lags and rolling means from prior days only. Days before the series count as 0."""
    window = _district_window()

    def rolling_mean(n_days: int) -> Column:
        return (
            coalesce(F.sum("pickups").over(window.rowsBetween(-n_days, -1)), lit(0))
            / n_days
        )

    weekly_lags = [
        lag("pickups", weeks * DAYS_PER_WEEK, 0).over(window)
        for weeks in range(1, _WEEKS_OF_HISTORY + 1)
    ]
    return {
        "day_before": lag("pickups", 1, 0).over(window),
        "week_before": weekly_lags[0],
        "same_weekday_mean": sum(weekly_lags) / _WEEKS_OF_HISTORY,
        "week_mean": rolling_mean(DAYS_PER_WEEK),
        "level": rolling_mean(_DAYS_OF_HISTORY),
    }


def _calendar_features() -> dict[str, Column]:
    """Build interactions of ``level`` with the holiday flag and each weekday flag except Monday."""
    date = col("pickup_date")
    weekday = clock.iso_weekday(date)
    flags = {f"weekday_{day}": weekday == day for day in range(2, DAYS_PER_WEEK + 1)}
    flags["holiday"] = clock.falls_on_holiday(date)
    return {
        f"level_on_{name}": col("level") * flag.cast("int")
        for name, flag in flags.items()
    }


def build_daily_features(
    trips_df: DataFrame, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Build daily ``pickups`` and features over both years for each training-year district."""
    train_year, test_year = years
    daily_df = daily_pickups(trips_df, range(train_year, test_year + 1))
    first_year = F.min(F.year("pickup_date")).over(Window.partitionBy("district"))
    known_districts_df = daily_df.withColumn("first_year", first_year).where(
        col("first_year") == train_year
    )
    date_range = dt.date(train_year, 1, 1), dt.date(test_year, 12, 31)
    return (
        fill_missing_days(known_districts_df, date_range)
        .withColumns(_lag_features())
        .withColumns(_calendar_features())
    )


def build_weighted_training_set(
    daily_df: DataFrame, year: int, burst_factor: float = BURST_FACTOR
) -> DataFrame:
    """Return the :func:`build_daily_features` rows with full history in ``year``, plus ``weight``.

    A single outlier would dominate a least-squares fit. A day that is an outlier, or has one in its
    lookback window, is therefore downweighted as if the outlier were capped at ``burst_factor``
    times a busy day's pickups. All other days have weight 1. Weights are scale-invariant.
    """
    date = col("pickup_date")
    pickups = col("pickups")
    year_df = daily_df.where(F.year(date) == year)
    busy_pickups = percentile(pickups, _BUSY_QUANTILE)
    max_busy_pickups, min_nonzero_pickups = (
        year_df.groupBy("district")
        .agg(
            busy_pickups.alias("busy"), F.min(when(pickups > 0, pickups)).alias("least")
        )
        .agg(F.max("busy"), F.min("least"))
        .first()
    )
    if min_nonzero_pickups is None:
        raise ValueError(f"there are no pickups in {year} to train on")
    threshold = lit(burst_factor * max(max_busy_pickups, min_nonzero_pickups))
    rolling_max = F.max(pickups).over(
        _district_window().rowsBetween(-_DAYS_OF_HISTORY, 0)
    )
    weighted_df = year_df.withColumn(
        "weight", F.pow(threshold / greatest(rolling_max, threshold), 2)
    )
    return weighted_df.where(dayofyear(date) > _DAYS_OF_HISTORY)


def fit(
    daily_df: DataFrame, train_year: int, burst_factor: float = BURST_FACTOR
) -> PipelineModel:
    """Fit the model on the output of :func:`build_weighted_training_set` for ``train_year``."""
    stages = [
        VectorAssembler(
            inputCols=[*_lag_features(), *_calendar_features()], outputCol="features"
        ),
        LinearRegression(
            labelCol="pickups",
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
            solver="normal",
        ),
    ]
    return Pipeline(stages=stages).fit(
        build_weighted_training_set(daily_df, train_year, burst_factor)
    )


def forecast(model: PipelineModel, daily_df: DataFrame, year: int) -> DataFrame:
    """Return each day's ``prediction``, ``actual`` count and ``naive`` baseline (one-week lag)."""
    return model.transform(daily_df.where(F.year("pickup_date") == year)).select(
        "district",
        "pickup_date",
        col("pickups").alias("actual"),
        col("week_before").alias("naive"),
        greatest("prediction", lit(0.0)).alias("prediction"),
    )
