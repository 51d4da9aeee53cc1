"""Tests for demand jobs that read tables or CSV files and write monthly partitions."""

import re

import pytest

from hailgrid.plans.monthly_demand import (
    ALL_TRIPS,
    FLEETS_2014,
    GREEN_ONLY,
    JOBS,
    run_demand,
)
from hailgrid.queries import demand_sql
from tests import odd_tables
from tests.builders import (
    session_settings,
    trip,
    make_trip_tables,
    write_file,
    write_tables,
)
from tests.compare import assert_same_table, get_file_mtimes, run_sql

HEADER = "tf,lat,lon,d_cnt,p_cnt"
MANY_SMALL_FILES = {"spark.sql.adaptive.coalescePartitions.enabled": False}

# Maps canonical column names to CSV header names for each layout.
CSV_LAYOUTS = {
    "yellow 2014": {
        "fleet": "vendor_id",
        "pickup_ts": " pickup_datetime",
        "dropoff_ts": " dropoff_datetime",
        "pickup_lon": " pickup_longitude",
        "pickup_lat": " pickup_latitude",
        "dropoff_lon": " dropoff_longitude",
        "dropoff_lat": " dropoff_latitude",
    },
    "yellow 2015": {
        "pickup_lat": "pickup_latitude",
        "pickup_lon": "pickup_longitude",
        "dropoff_lat": "dropoff_latitude",
        "dropoff_lon": "dropoff_longitude",
        "pickup_ts": "tpep_pickup_datetime",
        "dropoff_ts": "tpep_dropoff_datetime",
    },
    "green": {
        "pickup_ts": "lpep_pickup_datetime",
        "dropoff_ts": "Lpep_dropoff_datetime",
        "pickup_lon": "Pickup_longitude",
        "pickup_lat": "Pickup_latitude",
        "dropoff_lon": "Dropoff_longitude",
        "dropoff_lat": "Dropoff_latitude",
    },
}


def fits_a_delivery(row):
    """Check that a trip has the whole-second timestamps and yyyy-MM month that CSV files need."""
    has_microseconds = any(
        ts and ts.microsecond for ts in (row.pickup_ts, row.dropoff_ts)
    )
    return not has_microseconds and re.fullmatch(r"\d{4}-\d\d", row.file_month)


@pytest.fixture(scope="module")
def same_trips(tmp_path_factory):
    """Write the same edge-case trips as tables and as CSV files, and return both directories."""
    trips = list(filter(fits_a_delivery, odd_tables.trips()))
    csv_dir = tmp_path_factory.mktemp("deliveries")
    lines_by_path = {}
    for row in trips:
        layout = CSV_LAYOUTS[
            "green" if row.fleet == "green" else f"yellow {row.file_month[:4]}"
        ]
        path = csv_dir / row.fleet / f"{row.fleet}_tripdata_{row.file_month}.csv"
        lines = lines_by_path.setdefault(path, [",".join(layout.values()), ""])
        lines.append(",".join(str(getattr(row, field)) for field in layout))
    for path, lines in lines_by_path.items():
        write_file(path, lines)
    write_file(
        csv_dir / "zones/green_tripdata_2014-01.csv",
        ["lpep_pickup_datetime,zone", "x,1"],
    )
    for name in ("yellow_tripdata_latest.csv", "blue_tripdata_2014-01.csv"):
        write_file(csv_dir / name, [",".join(CSV_LAYOUTS["green"].values())])
    return write_tables(
        tmp_path_factory.mktemp("tables"), make_trip_tables(trips)
    ), str(csv_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(GREEN_ONLY, demand_sql.DEMAND_SINGLE_FLEET, id="green"),
        pytest.param(ALL_TRIPS, demand_sql.DEMAND_PROJECTION, id="all"),
    ],
)
def test_csv_and_table_inputs_produce_same_demand(
    spark, same_trips, tmp_path, job, statement
):
    data_dir, csv_dir = same_trips
    output = run_demand(spark, job, csv_dir, str(tmp_path), input_format="csv")
    assert_same_table(output.rows, run_sql(data_dir, statement))
    (unreadable_file,) = output.reports["unreadable_files"].collect()
    assert "zones" in unreadable_file.file_path
    assert len(unreadable_file.missing_columns) == 5


@pytest.mark.parametrize(("year", "other_year"), [(2014, 2015), (2015, 2014)])
def test_job_reads_only_its_layout_and_reports_skipped_files(
    spark, same_trips, tmp_path, year, other_year
):
    data_dir, csv_dir = same_trips
    output = run_demand(
        spark, JOBS[f"fleets-{year}"], csv_dir, str(tmp_path), input_format="csv"
    )
    assert_same_table(
        output.rows, run_sql(data_dir, getattr(demand_sql, f"DEMAND_FLEETS_{year}"))
    )
    assert {path.name[-7:-3] for path in tmp_path.glob("file_month=*")} == {str(year)}
    skipped_files = output.reports["skipped_files"].collect()
    assert {
        (re.sub(r".*/|-\d\d", "", path), reason) for path, reason in skipped_files
    } == {
        (f"yellow_tripdata_{other_year}.csv", "other_layout"),
        ("yellow_tripdata_latest.csv", "no_month_in_name"),
        ("blue_tripdata_2014.csv", "no_fleet_in_name"),
    }


@pytest.mark.parametrize("input_format", ["tables", "csv"])
def test_run_writes_and_reports_only_requested_months(
    spark, same_trips, tmp_path, input_format
):
    data_dir, csv_dir = same_trips
    source = csv_dir if input_format == "csv" else data_dir
    months = ["2014-01", "2014-05"]
    output = run_demand(spark, FLEETS_2014, source, str(tmp_path), months, input_format)
    expected_sql = (
        f"SELECT * FROM ({demand_sql.STAGE_COUNTS}) WHERE file_month IN {months}"
    )
    assert_same_table(output.reports["stage_counts"], run_sql(data_dir, expected_sql))
    assert sorted(path.name[-7:] for path in tmp_path.glob("file_month=*")) == months

    (empty_month_file,) = tmp_path.glob("file_month=2014-05/*.csv")
    assert empty_month_file.read_text() == f"{HEADER}\n"


def test_part_files_have_headers_and_are_sorted_by_hour_descending(
    spark, sample_dir, tmp_path
):
    with session_settings(spark, MANY_SMALL_FILES):
        run_demand(spark, FLEETS_2014, sample_dir, str(tmp_path), ["2014-12"])
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("file_month=*/*.csv"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {HEADER}
    hours = [int(line.partition(",")[0]) for part in parts for line in part[1:]]
    assert hours == sorted(hours, reverse=True)


def test_existing_partition_or_missing_input_month_fails_before_writing(
    spark, tmp_path
):
    trips = [trip(month="2014-01"), trip(month="2014-02")]
    data_dir = write_tables(tmp_path / "in", make_trip_tables(trips))
    output_dir = tmp_path / "out"
    run_demand(spark, FLEETS_2014, data_dir, str(output_dir), ["2014-01"])
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(FileExistsError, match="2014-01"):
        run_demand(spark, FLEETS_2014, data_dir, str(output_dir))
    with pytest.raises(FileNotFoundError, match="2014-03"):
        run_demand(
            spark, FLEETS_2014, data_dir, str(output_dir), ["2014-02", "2014-03"]
        )
    assert get_file_mtimes(output_dir) == mtimes_before
