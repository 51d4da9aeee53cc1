"""Tests for the files written by the ingest and export jobs."""

import json
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from hailgrid.operators.cells import with_bounds
from hailgrid.operators.sketches import estimate_activity
from hailgrid.plans import exports, forecasting, ingest
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.inputs import read_deliveries, read_valid_trips
from hailgrid.queries.maps import demand_map_export
from hailgrid.sources.tables import read_table, read_trips
from tests.compare import assert_same_table, get_plan, run_sql


def test_rejected_trips_are_quarantined_and_reads_prune_partitions(
    spark, odd_dir, tmp_path
):
    table = ingest.store_clean_trips(read_trips(spark, odd_dir), f"{tmp_path}/trips")
    rejected_sql = f"""SELECT *, {sql.TRIP_STATUS} AS status
                   FROM ({sql.ALL_LAYOUTS}) WHERE status <> 'ok'"""
    assert_same_table(table.quarantined(), run_sql(odd_dir, rejected_sql))

    plan = get_plan(
        table.accepted().where("fleet = 'green' AND file_month = '2014-01'")
    )
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "= green" in partition_filters and "= 2014-01" in partition_filters


def test_quarantined_lines_preserve_source_location_and_text(spark, odd_dir, tmp_path):
    table = ingest.store_csv_trips(read_deliveries(spark, odd_dir), f"{tmp_path}/trips")
    lines_df = read_table(spark, odd_dir, "trip_csv_lines")
    quarantined_df = table.quarantined()
    assert quarantined_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()
    reasons = {row.status for row in quarantined_df.collect()}
    assert reasons == {"unknown_layout", "missing_field", "out_of_box"}


def get_stored_keys(spark, data_dir, output_dir, **kwargs):
    points_df = read_table(spark, data_dir, "gps_points")
    stored_df = ingest.store_by_zorder(points_df, str(output_dir), n_files=8, **kwargs)
    assert (
        stored_df.count() + spark.read.parquet(f"{output_dir}/unusable").count()
        == points_df.count()
    )
    paths = output_dir.glob("points/**/*.parquet")
    keys_per_file = sorted(pq.read_table(path)["zkey"].to_pylist() for path in paths)
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))
    return keys_per_file


@pytest.mark.usefixtures("as_if_huge")
def test_file_key_ranges_are_disjoint_despite_hot_key(spark, odd_dir, tmp_path):
    keys_per_file = get_stored_keys(spark, odd_dir, tmp_path)
    assert len(keys_per_file) > 1
    assert all(prev[-1] < curr[0] for prev, curr in pairwise(keys_per_file))


@pytest.mark.usefixtures("as_if_huge")
def test_split_hot_keys_writes_hot_key_to_dedicated_files(spark, odd_dir, tmp_path):
    keys_per_file = get_stored_keys(spark, odd_dir, tmp_path, split_hot_keys=True)
    assert max(map(len, keys_per_file)) < sum(map(len, keys_per_file)) / 6
    assert all(
        prev[-1] < curr[0] or len({*prev, *curr}) == 1
        for prev, curr in pairwise(keys_per_file)
    )


def test_replayed_sketch_load_is_ignored_and_new_load_is_added(
    spark, odd_dir, tmp_path
):
    trips_df = read_valid_trips(spark, odd_dir)
    totals = []
    for load_no in (0, 0, 1):
        sketches_df = exports.store_monthly_activity(trips_df, str(tmp_path), load_no)
        totals.append(estimate_activity(sketches_df).first())
    assert [total.trips / trips_df.count() for total in totals] == [1, 1, 2]


def test_map_layer_has_geojson_feature_with_pickup_counts_per_cell(
    spark, odd_dir, tmp_path
):
    layer_df = exports.write_map_layer(
        read_valid_trips(spark, odd_dir), f"{tmp_path}/map"
    )
    counts_sql = f"""{sql.with_trips()}
        SELECT cell, count(*) FILTER (fleet = 'yellow') AS yellow_pickups,
               count(*) - yellow_pickups AS green_pickups, green_pickups / count(*) AS green_share
        FROM pickups GROUP BY cell"""
    assert_same_table(layer_df.drop("feature"), run_sql(odd_dir, counts_sql))
    assert_same_table(demand_map_export(spark, odd_dir), layer_df)

    rows = with_bounds(layer_df).collect()
    output_lines = "".join(
        path.read_text() for path in tmp_path.glob("map/*.txt")
    ).splitlines()
    assert sorted(output_lines) == sorted(row.feature for row in rows)
    for cell, yellow, green, _, feature, _, south, west, north, east in rows:
        ring = [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]
        assert json.loads(feature) == {
            "type": "Feature",
            "properties": {
                "cell": cell,
                "yellow_pickups": yellow,
                "green_pickups": green,
            },
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }


def test_yearly_export_round_trips_complete_rows(spark, odd_dir, tmp_path):
    exports.write_year_files(
        read_table(spark, odd_dir, "demand_archive"), str(tmp_path)
    )
    year_df = forecasting.read_demand_year(
        spark, f"{tmp_path}/file_year=2014", 2014, "csv"
    )
    complete_sql = f"""SELECT * EXCLUDE (run_month) FROM demand_archive
                   WHERE file_year = 2014 AND {sql.IS_COMPLETE}"""
    assert_same_table(year_df, run_sql(odd_dir, complete_sql))
    rejected_sql = f"SELECT * FROM demand_archive WHERE NOT {sql.IS_COMPLETE}"
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/_rejected/rows"), run_sql(odd_dir, rejected_sql)
    )
