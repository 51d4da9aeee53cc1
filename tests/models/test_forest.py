"""Test random forest training, scoring and persistence."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id

from hailgrid.models import evaluation, features
from hailgrid.models.features import FEATURES, YEARS
from hailgrid.models.forest import COUNT_FOREST, DemandForest, TrainingSet, with_labels
from hailgrid.runtime.session import create_small_df
from hailgrid.sources.tables import read_table
from tests.compare import assert_same_table, get_plan, collect_sorted

SMALL_FOREST = replace(COUNT_FOREST, n_trees=10)


def make_hourly_trend_df(spark, n_rows):
    """Build two years of demand rows where the pickup count is the hour of day plus one."""
    row_id = col("id")
    columns = {
        "file_year": 2014 + pmod(F.hash(row_id), lit(2)),
        "run_month": 1 + floor(row_id / 48) % 12,
        "tf": row_id % 48,
        "lat": lit(42.0),
        "lon": lit(-73.0),
        "d_cnt": row_id % 5,
        "p_cnt": 1 + row_id % 24,
    }
    return features.prepare_features(spark.range(n_rows).withColumns(columns))


@pytest.fixture(scope="module")
def years(spark, sample_dir):
    df = features.prepare_features(read_table(spark, sample_dir, "demand_archive"))
    return [features.filter_years(df, year) for year in YEARS]


@pytest.fixture(scope="module")
def forest(years):
    return DemandForest.fit(years[0])


@pytest.fixture(scope="module")
def scored(forest, years):
    return forest.score(with_labels(years[1], "rank"))


def test_forest_has_expected_tree_count_depth_and_feature_count(spark, forest):
    depths = [row.depth for row in forest.trees(spark).collect()]
    assert (len(depths), max(depths), forest.summary()["n_features"]) == (200, 5, 6)


def test_r2_is_comparable_to_mllib_pipeline_with_different_seed(years, scored):
    train, test = (with_labels(year_df, "rank") for year_df in years)
    regressor = RandomForestRegressor(
        featuresCol="indexed_features", numTrees=200, seed=1
    )
    model = Pipeline(
        stages=[
            features.build_assembler(),
            features.build_category_indexer(),
            regressor,
        ]
    ).fit(train)
    r2 = evaluation.error_metrics(scored).first().r2
    assert r2 > max(
        0.2, evaluation.error_metrics(model.transform(test)).first().r2 - 0.02
    )


def test_each_row_gets_one_prediction_within_training_label_range(
    forest, years, scored
):
    assert_same_table(scored.drop("label", "prediction"), years[1])
    min_prediction, max_prediction = scored.select(
        F.min("prediction"), F.max("prediction")
    ).first()
    assert 0 <= min_prediction < max_prediction <= forest.ranks.count() - 1
    assert scored.select(*FEATURES, "prediction").distinct().count() == (
        scored.select(*FEATURES).distinct().count()
    )


def test_save_and_load_preserve_predictions_and_importances(
    spark, forest, years, scored, tmp_path
):
    forest.save(spark, f"{tmp_path}/model")
    loaded = DemandForest.load(spark, f"{tmp_path}/model")
    assert_same_table(loaded.score(years[1]), scored.drop("label"))
    assert_same_table(loaded.ranks, forest.ranks)
    importance = dict(
        collect_sorted(loaded.importances(spark), "feature", "importance")
    )
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["hour"] > importance["is_holiday"]


def test_scoring_adds_no_exchange(forest, years):
    assert "Exchange" not in get_plan(forest.score(years[1]))


def test_metrics_match_regression_evaluator(scored):
    metrics = evaluation.error_metrics(scored).first()
    for name in ("rmse", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored)
        )


def test_r2_is_null_for_constant_labels(spark):
    scored = create_small_df(spark, [(2, 1), (2, 3)], "label double, prediction double")
    assert evaluation.error_metrics(scored).first() == (2, 0, 1, None)


def test_training_is_independent_of_row_order(years):
    train, test = years
    forests = (
        DemandForest.fit(df, SMALL_FOREST) for df in (train, train.repartition(7))
    )
    assert_same_table(*(forest.score(test) for forest in forests))


def test_regressor_receives_all_training_rows_unchanged(years, monkeypatch):
    fit_inputs = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    forest = DemandForest.fit(years[0], replace(SMALL_FOREST, target="rank"))
    (df,) = fit_inputs
    assert df.count() == forest.n_train
    expected = with_labels(years[0], "rank").select(*FEATURES, "label")
    assert_same_table(df.select(*expected.columns), expected)


def test_duplicate_rows_are_spread_across_partitions(spark):
    duplicates = make_hourly_trend_df(spark, 1).selectExpr(
        "*", "explode(sequence(1, 40001))"
    )
    training = TrainingSet.of(duplicates, "count")
    sizes = [
        size
        for _, size in collect_sorted(
            training.rows.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(sizes) < sum(sizes) == training.n_rows == 40_001


@pytest.mark.parametrize("n_rows", [1, 4])
def test_forest_trained_on_few_rows_scores_unseen_values(spark, n_rows):
    forest = DemandForest.fit(make_hourly_trend_df(spark, n_rows), SMALL_FOREST)
    predictions = forest.score(make_hourly_trend_df(spark, 48)).toPandas().prediction
    assert len(predictions) == 48
    assert 1 <= min(predictions) <= max(predictions) <= n_rows


def test_empty_input_returns_no_predictions(forest, years):
    assert forest.score(years[1].limit(0)).collect() == []


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no complete demand rows"):
        DemandForest.fit(make_hourly_trend_df(spark, 0))


def test_backtest_trains_on_expanding_window_per_quarter(spark):
    df = make_hourly_trend_df(spark, 2400).where(
        "file_year = 2014 OR run_month IN (2, 7, 9)"
    )
    n_prior_year, n_q1, n_q3 = (
        df.where(condition).count()
        for condition in (
            "file_year = 2014",
            "file_year = 2015 AND run_month = 2",
            "file_year = 2015 AND run_month > 2",
        )
    )
    actual = collect_sorted(evaluation.backtest(df, settings=SMALL_FOREST))
    expected = [(1, n_prior_year, n_q1), (3, n_prior_year + n_q1, n_q3)]
    assert [row[:3] for row in actual] == expected
    assert all(rmse < baseline_rmse for *_, baseline_rmse, rmse in actual)
