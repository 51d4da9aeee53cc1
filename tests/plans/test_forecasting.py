"""Tests for forecast accuracy, output and resuming interrupted runs."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from hailgrid.models import daily
from hailgrid.models.forest import RANK_FOREST, DemandForest, ForestSettings
from hailgrid.operators.demand import DemandSettings
from hailgrid.plans import forecasting
from hailgrid.queries import demand_sql, forecast
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.sources.tables import read_table
from tests import odd_tables
from tests.builders import (
    TIMES_SQUARE,
    Stop,
    stop,
    trip,
    make_trips_df,
    make_trip_tables,
    write_tables,
)
from tests.compare import assert_same_table, get_file_mtimes, run_sql

SMALL_FOREST = replace(RANK_FOREST, n_trees=5)


def test_forecast_exceeds_minimum_r2_on_holdout_year(spark, sample_dir):
    (metrics,) = forecast.demand_forecast(spark, sample_dir).collect()
    yearly_counts = run_sql(
        sample_dir,
        f"""SELECT count(*) AS n FROM demand_archive WHERE {sql.IS_COMPLETE}
            GROUP BY file_year ORDER BY file_year""",
    )
    assert metrics[:4] == (*yearly_counts["n"].to_pylist(), 200, 6)
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / metrics.label_variance)
    assert metrics.r2 > 0.2


def test_every_edge_case_row_is_trained_on_scored_or_quarantined(
    spark, odd_dir, tmp_path
):
    train_df, test_df = (
        forecasting.read_demand_year(spark, odd_dir, year) for year in (2014, 2015)
    )
    output = forecasting.run_forecast(train_df, test_df, str(tmp_path), SMALL_FOREST)
    metrics = output.metrics.first()
    n_incomplete = spark.read.parquet(f"{tmp_path}/incomplete_rows").count()
    assert n_incomplete == 14
    assert (
        metrics.n_train + metrics.n_test + n_incomplete
        == train_df.count() + test_df.count()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/predictions").dropna().count() == metrics.n_test
    )
    assert len(output.report["examples"]) == 5

    with pytest.raises(ValueError, match="other settings"):
        forecasting.run_forecast(train_df, test_df, str(tmp_path), RANK_FOREST)
    for changed_inputs in (
        (train_df.union(train_df), test_df),
        (train_df, test_df.where("d_cnt > 1")),
    ):
        with pytest.raises(ValueError, match="other input"):
            forecasting.run_forecast(*changed_inputs, str(tmp_path), SMALL_FOREST)


def test_interrupted_pipeline_resumes_only_with_same_input(
    spark, odd_dir, small_dir, tmp_path, monkeypatch
):
    def run_pipeline(source=odd_dir, **settings):
        demand_settings = DemandSettings(**settings)
        return forecasting.run_chain(
            spark, source, str(tmp_path), demand_settings, SMALL_FOREST
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DemandForest, "score", stop)
        run_pipeline()
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(DemandForest, "fit", stop)
    metrics = run_pipeline().metrics.first()

    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert metrics.n_train == run_sql(odd_dir, demand_sql.DEMAND_FLEETS_2014).num_rows
    assert metrics.n_test == run_sql(odd_dir, demand_sql.DEMAND_FLEETS_2015).num_rows
    with pytest.raises(ValueError, match="other demand settings"):
        run_pipeline(horizon=0)
    with pytest.raises(ValueError, match="other trip files"):
        run_pipeline(small_dir)


def test_true_dates_preserve_weekly_seasonality_across_years(spark, tmp_path):
    days = [dt.datetime(2014, 1, 1, 8) + dt.timedelta(days=n) for n in range(730)]
    trips = [
        trip(day, TIMES_SQUARE, day, TIMES_SQUARE, month=f"{day:%Y-%m}")
        for day in days
        for _ in range(5 if day.isoweekday() == 6 else 1)
    ]
    output = forecasting.run_chain(
        spark,
        write_tables(tmp_path / "in", make_trip_tables(trips)),
        f"{tmp_path}/out",
        DemandSettings(cycle=None, horizon=0),
        ForestSettings("count", n_trees=50, true_dates=True),
    )
    assert (
        output.metrics.first().n_test == 365 - 12
    ), "a month's first day has no earlier dropoff"
    scored_pdf = spark.read.parquet(f"{tmp_path}/out/forecast/predictions").toPandas()
    saturdays, other_days = (
        scored_pdf.prediction[scored_pdf.p_cnt == count] for count in (5, 1)
    )
    assert saturdays.min() > other_days.max()


def test_tuning_saves_model_with_lowest_rmse(spark, small_dir, tmp_path):
    archive_df = read_table(spark, small_dir, "demand_archive")
    trials = forecasting.run_tuning(archive_df, f"{tmp_path}/tuning").collect()
    assert {row[:2] for row in trials} == {
        (n, depth) for n in (50, 200) for depth in (2, 5, 8)
    }
    (best_trial,) = (row for row in trials if row.is_best)
    assert best_trial.rmse == min(row.rmse for row in trials) < best_trial.baseline_rmse
    model = DemandForest.load(spark, f"{tmp_path}/tuning/model")
    assert (
        model.settings.n_trees,
        model.settings.max_depth,
        model.n_train,
    ) == best_trial[:3]


def squared_errors(forecasts_df):
    errors = (
        F.sum(F.pow(col(name) - col("actual"), 2)) for name in ("prediction", "naive")
    )
    return forecasts_df.select(*errors).first()


@pytest.fixture(scope="module")
def next_day(spark, sample_dir, tmp_path_factory):
    output_dir = f"{tmp_path_factory.mktemp('next-day')}/run"
    forecasts_df = forecasting.run_next_day_forecast(
        read_valid_trips(spark, sample_dir), output_dir
    )
    return forecasts_df, PipelineModel.load(f"{output_dir}/model")


def test_next_day_forecast_covers_all_district_days_and_beats_naive_baseline(
    spark, sample_dir
):
    forecasts_df = forecast.next_day_forecast(spark, sample_dir)
    expected_sql = f"""{sql.with_trips(5)}
        SELECT district, pickup_date,
               count(*) FILTER (ts::DATE = pickup_date) AS actual,
               count(*) FILTER (ts::DATE = pickup_date - 7) AS naive
        FROM (SELECT DISTINCT cell AS district FROM pickups WHERE year(ts) = 2014)
        JOIN pickups ON cell = district,
        (SELECT DATE '2015-01-01' + range::INT AS pickup_date FROM range(365)) GROUP BY ALL"""
    assert_same_table(
        forecasts_df.drop("prediction"), run_sql(sample_dir, expected_sql)
    )

    model_error, naive_error = squared_errors(forecasts_df)
    assert model_error < naive_error
    assert forecasts_df.where("prediction < 0").isEmpty()


def test_next_day_forecast_has_no_leakage_from_same_day_or_later(
    spark, sample_dir, next_day
):
    forecasts_df, model = next_day
    cutoff = dt.date(2015, 6, 1)
    history_df = read_valid_trips(spark, sample_dir).where(
        col("pickup_ts").cast("date") < cutoff
    )
    as_of_df = daily.forecast(model, daily.build_daily_features(history_df), 2015)
    up_to_cutoff = col("pickup_date") <= cutoff
    assert_same_table(
        *(df.where(up_to_cutoff).drop("actual") for df in (as_of_df, forecasts_df))
    )


def test_next_day_model_is_robust_to_demand_spike(spark, sample_dir):
    trip_df = make_trips_df(spark, [trip("2014-06-03 08:00", odd_tables.TAXI_STAND)])
    spike_df = trip_df.withColumn("copy", explode(sequence(lit(1), lit(50_000)))).drop(
        "copy"
    )
    features_df = daily.build_daily_features(
        read_valid_trips(spark, sample_dir).union(spike_df)
    )
    model_error, naive_error = squared_errors(
        daily.forecast(daily.fit(features_df, 2014), features_df, 2015)
    )
    assert model_error < naive_error


def test_training_weights_are_scale_invariant_and_cover_days_with_full_history(
    spark, sample_dir
):
    features_df = daily.build_daily_features(read_valid_trips(spark, sample_dir))
    spike_factor = when(col("pickup_date") == dt.date(2014, 6, 3), 500).otherwise(1)
    features_df, scaled_df = (
        features_df.withColumn("pickups", col("pickups") * spike_factor * n)
        for n in (1, 1000)
    )
    weights, scaled_weights = (
        daily.build_weighted_training_set(df, 2014)
        .select("district", "pickup_date", "weight")
        .toArrow()
        for df in (features_df, scaled_df)
    )
    assert_same_table(weights, scaled_weights)
    assert weights.num_rows == (365 - 28) * len(weights["district"].unique())
    assert 0 < min(weights["weight"].to_pylist()) < 0.01
