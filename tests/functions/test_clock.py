"""Tests for hour buckets and calendar features."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit

from hailgrid.functions import clock
from hailgrid.runtime.session import create_small_df
from tests.builders import at, session_settings

EPOCH = dt.datetime(1970, 1, 1)


def make_timestamps_df(spark, *timestamps):
    return create_small_df(spark, [(at(ts),) for ts in timestamps], "ts timestamp_ntz")


@pytest.mark.parametrize(
    ("time", "expected"),
    [
        ("2014-01-01 00:00:00", (264, 4, 0, 0)),
        ("2014-07-04 12:00:00", (4692, 6, 12, 0)),
        ("2014-12-20 23:59:59", (8759, 0, 23, 0)),
        ("2014-12-21 00:00:00", (0, 0, 0, 0)),
        ("2014-12-21 01:00:00", (1, 0, 1, 1)),
        ("2015-01-01 00:00:00", (264, 4, 0, 0)),
        ("1969-12-31 22:30:00", (-2, -1, -2, 0)),
        (None, (None, None, None, 0)),
    ],
)
def test_hour_bucket_and_derived_features(spark, time, expected):
    tf = clock.hour_bucket(col("ts"))
    holiday = clock.bucket_holiday_flag(lit(2014), tf)
    features = make_timestamps_df(spark, time).select(
        tf, clock.bucket_day(tf), clock.bucket_hour(tf), holiday
    )
    assert features.first() == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_are_floored_in_any_session_time_zone(spark, zone):
    timestamps = "1969-12-31 23:59:59.5", "2014-03-09 02:30:00.9", "1500-06-01 10:59:59"
    ts = col("ts")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        floored_cols = clock.epoch_second(ts), clock.timestamp_from_epoch_hour(
            clock.hour_bucket(ts, cycle=None)
        )
        actual = make_timestamps_df(spark, *timestamps).select(*floored_cols).collect()
    assert actual == [
        (
            math.floor((t - EPOCH).total_seconds()),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in map(at, timestamps)
    ]


def test_holiday_lookup_uses_timestamp_year(spark):
    days = make_timestamps_df(
        spark, "2014-01-20 23:00", "2015-01-20 00:00", "2016-01-01 00:00", None
    )
    flags = days.select(clock.falls_on_holiday(col("ts"))).collect()
    assert [row[0] for row in flags] == [True, False, False, False]
