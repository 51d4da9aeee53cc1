"""Tests that approximate aggregations stay within their error bounds."""

import math

import pytest

from hailgrid.operators import sketches
from hailgrid.plans import exports
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.flows import approx_active_routes, approx_duration_quantiles
from tests.builders import JFK, trip, make_trips_df
from tests.compare import collect_sorted, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(
        data_dir,
        f"""{sql.with_trips(7)}
        SELECT coalesce(file_month, 'all') AS period, count(*) AS trips,
               count(DISTINCT (origin, destination)) AS routes,
               count(DISTINCT (left(origin, 6), date_trunc('hour', pickup_ts))) AS cell_hours
        FROM rides GROUP BY ROLLUP (file_month) ORDER BY period""",
    )
    assert collect_sorted(approx_active_routes(spark, data_dir)) == [
        (
            period,
            n_trips,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, n_trips, *distinct_counts in (
            row.values() for row in exact.to_pylist()
        )
    ]


def test_stored_sketches_estimate_any_subset_of_months(spark, tmp_path):
    loads = [trip(month="2014-01"), trip(month="2014-02")], [
        trip(pickup=JFK, month="2014-03")
    ]
    for load_no, load in enumerate(loads):
        sketches_df = exports.store_monthly_activity(
            make_trips_df(spark, load), str(tmp_path), load_no
        )
    assert sketches.estimate_activity(sketches_df).first() == (3, 2, 2)
    assert sketches.estimate_activity(
        sketches_df.where("file_month < '2014-03'")
    ).first() == (2, 1, 1)


@parametrize_datasets
def test_approx_quantiles_are_observed_durations_within_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql(
        data_dir,
        f"""{sql.with_trips(5)}
        SELECT origin, hour(pickup_ts) AS hour, list(seconds ORDER BY seconds) AS durations
        FROM rides WHERE seconds > 0 GROUP BY ALL ORDER BY origin, hour""",
    )
    actual = collect_sorted(approx_duration_quantiles(spark, data_dir))
    for (district, hour, n, *estimates), group in zip(
        actual, groups.to_pylist(), strict=True
    ):
        assert (district, hour, n) == (
            group["origin"],
            group["hour"],
            len(group["durations"]),
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in group["durations"][min_rank - 1 : max_rank]
