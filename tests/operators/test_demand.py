"""Test the demand table and its settings against hand-computed results."""

import pytest

from hailgrid.operators import demand
from hailgrid.operators.demand import DemandSettings
from hailgrid.operators.trips import ServiceArea
from tests.builders import LAGUARDIA, JFK, TIMES_SQUARE, trip, make_trips_df
from tests.compare import collect_sorted

# On 1 January 2014 the hour bucket is 264 plus the hour.
ONE_DAY_TRIPS = [
    trip("00:10", TIMES_SQUARE, "00:40", TIMES_SQUARE),
    trip("00:10", TIMES_SQUARE, "00:40", TIMES_SQUARE, "green"),
    trip("01:30", JFK, "02:05", TIMES_SQUARE),
    trip("02:50", LAGUARDIA, "03:00", TIMES_SQUARE),
    trip("10:00", TIMES_SQUARE, "10:45", JFK, "green"),
    trip("08:15", JFK, "09:00", (0.0, 0.0), "green"),
    trip("04:00", (50.0, -73.9855), "04:20", TIMES_SQUARE),
    trip("10:30", TIMES_SQUARE, None, JFK),
]


def counts(spark, trips, **settings):
    demand_df = demand.demand_table(
        make_trips_df(spark, trips), DemandSettings(**settings)
    )
    return collect_sorted(demand_df, "tf", "d_cnt", "p_cnt")


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [(264, 2, 2), (274, 3, 1)]),
        ({"validate": "endpoint"}, [(264, 2, 2), (272, 1, 1), (274, 4, 2)]),
        ({"dropoffs": "sum"}, [(264, 3, 2), (274, 4, 1)]),
        ({"horizon": 0}, [(274, 3, 1)]),
        ({"horizon": 1}, [(264, 1, 2), (274, 3, 1)]),
        ({"cycle": None}, [(385_704, 2, 2), (385_714, 3, 1)]),
        ({"precision": 3}, [(264, 2, 2), (265, 3, 1), (266, 3, 1), (274, 4, 1)]),
        ({"area": ServiceArea(40.7, 41, -74, -73.9)}, [(264, 1, 2)]),
    ],
    ids=str,
)
def test_single_day_matches_expected_counts(spark, settings, expected):
    assert counts(spark, ONE_DAY_TRIPS, **settings) == expected


def test_coordinates_are_cell_centers(spark):
    (row,) = demand.demand_table(make_trips_df(spark, [trip()])).collect()
    assert (row.lat, row.lon) == (40.75653076171875, -73.9874267578125)


def test_dropoff_history_resets_per_run_unless_ungrouped(spark):
    trips = make_trips_df(
        spark, [trip(), trip("20:00", TIMES_SQUARE, "20:10", month="2014-02")]
    )
    assert collect_sorted(demand.demand_table(trips), "d_cnt") == [(1,), (1,)]
    assert collect_sorted(demand.demand_table(trips, by=()), "d_cnt") == [(1,), (2,)]


def test_hour_bucket_wraparound_orders_late_december_first(spark):
    trips = [
        trip(f"2014-12-{day} 10:00", TIMES_SQUARE, f"2014-12-{day} 10:30")
        for day in (20, 21)
    ]
    assert counts(spark, trips) == [(10, 1, 1), (8746, 2, 1)]


@pytest.mark.parametrize(
    "settings",
    [{"validate": "none"}, {"dropoffs": "mean"}, {"cycle": 0}, {"precision": 13}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        DemandSettings(**settings)
