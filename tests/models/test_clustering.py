"""Test clustering results by recomputing them from the input rows with NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import udf

from hailgrid.models import clustering, kmeans
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.maps import cell_profile_clusters, pickup_clusters
from hailgrid.runtime.session import create_small_df
from tests.builders import JFK, TIMES_SQUARE, trip, make_trips_df
from tests.compare import collect_sorted, run_sql

KM_PER_DEGREE = np.array([111, 82])


def squared_distances(points, centers):
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2)


def group_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def query_points_km(data_dir, statement):
    degrees = run_sql(data_dir, f"{sql.with_trips(5)} {statement}")
    return degrees.to_pandas().to_numpy() * KM_PER_DEGREE


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_pickup_clusters_converge_and_beat_busiest_cells_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = pickup_clusters(spark, data_dir).orderBy("cluster_no").toPandas()
    points = query_points_km(data_dir, "SELECT lat, lon FROM pickups")
    costs = squared_distances(points, actual[["lat", "lon"]].to_numpy() * KM_PER_DEGREE)
    labels = costs.argmin(axis=1)
    assert list(actual.cluster_no) == list(range(20))
    assert list(actual.pickups) == list(np.bincount(labels))
    assert list(actual.cost_km2) == pytest.approx(
        np.bincount(labels, costs.min(axis=1))
    )

    total_cost = actual.cost_km2.sum()
    assert (
        (points - group_means(points, labels)[labels]) ** 2
    ).sum() >= 0.98 * total_cost
    busiest = (
        "(SELECT cell FROM pickups GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 20)"
    )
    centers = query_points_km(
        data_dir, f"SELECT center_lat, center_lon FROM ({sql.decode_cells(busiest)})"
    )
    assert total_cost <= squared_distances(points, centers).min(axis=1).sum()


def test_fewer_distinct_pickups_than_k_yields_one_cluster_each(spark):
    trips = make_trips_df(
        spark, [trip(pickup=point) for point in (TIMES_SQUARE, TIMES_SQUARE, JFK)]
    )
    assert collect_sorted(
        clustering.cluster_pickup_locations(trips), "pickups", "cost_km2"
    ) == [(1, 0), (2, 0)]


def test_trips_are_scanned_once_across_iterations(spark):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    trips = make_trips_df(
        spark, [trip(pickup=(40 + n / 99, -73 - n % 7 / 9)) for n in range(50)]
    )
    assert (
        clustering.cluster_pickup_locations(trips.where(counting_udf()), k=3).count()
        == 3
    )
    assert rows_read.value == 50


def test_profile_clusters_converge_and_report_distance_to_centroid(spark, sample_dir):
    hours = run_sql(
        sample_dir, f"{sql.with_trips()} SELECT cell, hour(ts) AS hour FROM pickups"
    )
    counts = hours.to_pandas().value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 24]
    actual = cell_profile_clusters(spark, sample_dir).orderBy("cell").toPandas()
    assert list(actual.cell) == list(counts.index)
    assert list(actual.pickups) == list(counts.sum(axis=1))
    assert list(actual.peak_hour) == list(counts.idxmax(axis=1))
    assert set(actual.cluster_no) == {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = actual.cluster_no.to_numpy()
    costs = squared_distances(profiles, group_means(profiles, labels))
    assert list(actual.distance**2) == pytest.approx(
        costs[np.arange(len(labels)), labels]
    )
    assert costs.min(axis=1).sum() >= 0.98 * (actual.distance**2).sum()


def test_cells_with_identical_hourly_profiles_form_one_cluster(spark):
    trips = make_trips_df(
        spark, [trip(pickup=point) for point in (TIMES_SQUARE, JFK) * 24]
    )
    actual = clustering.cluster_hourly_profiles(trips)
    assert (
        collect_sorted(actual, "peak_hour", "cluster_no", "distance") == [(8, 0, 0)] * 2
    )


@pytest.mark.parametrize("query", [pickup_clusters, cell_profile_clusters])
def test_empty_input_returns_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points = create_small_df(
        spark, [(x, 1) for x in (0, 1, 10, 11, 50)], "x double, weight long"
    )
    fit = kmeans.refine_centers(points, ["x"], [[(0.0,), (10.0,), (-99.0,)]], k=3)
    assert fit.centers == [(0.5,), (10.5,), (50,)]
