"""Test queries that train a full random forest against properties any good model must satisfy."""

import pytest
from pyspark.sql.functions import col

from hailgrid.models.evaluation import error_metrics
from hailgrid.models.features import FEATURES
from hailgrid.queries import forecast, forecast_sql, streams
from hailgrid.queries import shared_sql as sql
from tests.compare import assert_same_table, collect_sorted, run_sql

TEST_ROWS = (
    f"(SELECT * FROM demand_archive WHERE file_year = 2015 AND {sql.IS_COMPLETE})"
)
LABELLED_TEST_ROWS = (
    f"(SELECT * FROM ({forecast_sql.FORECAST_FEATURES}) WHERE file_year = 2015)"
)


def test_saved_forest_scores_every_test_row(spark, small_dir):
    scored_df = forecast.forest_score_demand(spark, small_dir)
    expected = run_sql(
        small_dir, f"SELECT tf, lat, lon, d_cnt, p_cnt, label FROM {LABELLED_TEST_ROWS}"
    )
    assert_same_table(scored_df.drop("prediction"), expected)
    assert error_metrics(scored_df).first().r2 > 0.2


def test_stream_scoring_predicts_pickup_counts(spark, small_dir):
    scored_df = streams.stream_score_demand(spark, small_dir)
    expected = run_sql(small_dir, f"SELECT * EXCLUDE (file_year) FROM {TEST_ROWS}")
    assert_same_table(scored_df.drop("prediction"), expected)
    assert error_metrics(scored_df.withColumn("label", col("p_cnt"))).first().r2 > 0.2


def test_weighted_cell_mse_is_below_label_variance(spark, small_dir):
    cell_metrics_df = forecast.count_forecast_by_cell(spark, small_dir)
    totals_sql = f"""SELECT lat, lon, count(*) AS n_rows, sum(p_cnt)::BIGINT AS actual
                 FROM {TEST_ROWS} GROUP BY ALL"""
    assert_same_table(
        cell_metrics_df.drop("predicted", "rmse"), run_sql(small_dir, totals_sql)
    )

    metrics = cell_metrics_df.toPandas()
    assert (
        metrics.rmse + 1e-9
        >= (metrics.predicted - metrics.actual).abs() / metrics.n_rows
    ).all()
    variance = run_sql(small_dir, f"SELECT var_pop(p_cnt) FROM {TEST_ROWS}")[0][
        0
    ].as_py()
    assert (
        metrics.rmse**2 * metrics.n_rows
    ).sum() / metrics.n_rows.sum() < 0.8 * variance


def test_monthly_and_hourly_metrics_match_scored_rows(spark, small_dir):
    scored_df = forecast.score_demand(spark, small_dir)
    hourly_df = error_metrics(scored_df, "hour").drop("rmse")
    assert_same_table(forecast.eval_r2(spark, small_dir), hourly_df)

    monthly = forecast.eval_rmse(spark, small_dir).toPandas()
    overall = error_metrics(scored_df).first()
    assert monthly.n_test.sum() == overall.n_test
    assert (monthly.rmse**2 * monthly.n_test).sum() == pytest.approx(
        overall.rmse**2 * overall.n_test
    )


def count_archive_rows(data_dir, condition):
    count_sql = (
        f"SELECT count(*) FROM demand_archive WHERE {sql.IS_COMPLETE} AND ({condition})"
    )
    return run_sql(data_dir, count_sql)[0][0].as_py()


def test_trained_forest_has_200_trees_that_all_split(spark, small_dir):
    trees = forecast.train_forest(spark, small_dir).collect()
    assert [tree.tree_no for tree in trees] == list(range(200))
    assert all(
        1 <= tree.depth <= 5 and tree.n_nodes < 2 << tree.depth for tree in trees
    )


def test_feature_importances_sum_to_one_and_rank_hour_above_holiday(spark, small_dir):
    result = (
        forecast.forest_feature_importance(spark, small_dir)
        .toPandas()
        .set_index("feature")
    )
    assert result.feature_no.to_dict() == {
        name: index for index, name in enumerate(FEATURES)
    }
    assert result.importance.sum() == pytest.approx(1)
    assert result.importance["hour"] > result.importance["is_holiday"] >= 0


def test_backtest_beats_mean_baseline_in_every_quarter(spark, sample_dir):
    results = collect_sorted(forecast.forecast_backtest(spark, sample_dir))
    assert [row[0] for row in results] == [1, 2, 3, 4]
    for quarter, n_train, n_test, baseline_rmse, rmse in results:
        train_filter = f"file_year = 2014 OR run_month < {3 * quarter - 2}"
        test_filter = f"file_year = 2015 AND ceil(run_month / 3) = {quarter}"
        assert [n_train, n_test] == [
            count_archive_rows(sample_dir, condition)
            for condition in (train_filter, test_filter)
        ]
        assert rmse < baseline_rmse


def test_tuning_flags_single_best_of_six_trials(spark, small_dir):
    trials = forecast.forest_tuning(spark, small_dir).collect()
    split_filters = (
        f"file_year = 2014 AND run_month {operator} 9" for operator in ("<=", ">")
    )
    split_sizes = [
        count_archive_rows(small_dir, condition) for condition in split_filters
    ]
    assert [[row.n_train, row.n_valid] for row in trials] == [split_sizes] * 6
    (best,) = (row for row in trials if row.is_best)
    assert best.rmse == min(row.rmse for row in trials) < best.baseline_rmse


def test_forecast_from_raw_trips_beats_mean_baseline_on_large_input(spark, large_dir):
    (metrics,) = forecast.trips_to_forecast(spark, large_dir).collect()
    assert metrics.n_train > 50_000
    assert 0 < metrics.r2 == pytest.approx(1 - metrics.rmse**2 / metrics.label_variance)
