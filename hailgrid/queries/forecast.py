"""Demand forecast feature engineering, training (on 2014) and evaluation (on 2015)."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hailgrid.models import evaluation, features
from hailgrid.models.features import TEST_YEAR, TRAIN_YEAR, YEARS
from hailgrid.models.forest import (
    COUNT_FOREST,
    RANK_FOREST,
    DemandForest,
    ForestSettings,
    with_labels,
)
from hailgrid.plans import forecasting
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.runtime.session import new_scratch_dir
from hailgrid.sources.demand_csv import DEMAND_COLUMNS
from hailgrid.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    archive_df = read_table(spark, data_dir, "demand_archive")
    return features.filter_years(archive_df, *years) if years else archive_df


def _read_model_rows(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    return features.prepare_features(_read_archive(spark, data_dir, *years))


def _calendar_feature(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return features.with_calendar_features(_read_archive(spark, data_dir)).select(
        "file_year", "tf", column
    )


def _with_feature_array(df: DataFrame) -> DataFrame:
    return (
        features.build_assembler()
        .transform(df)
        .withColumn("features", vector_to_array("features"))
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, settings: ForestSettings
) -> DataFrame:
    forest = DemandForest.fit(_read_model_rows(spark, data_dir, TRAIN_YEAR), settings)
    return forest.score(
        with_labels(_read_model_rows(spark, data_dir, TEST_YEAR), settings.target)
    )


def _save_and_reload_forest(spark: SparkSession, data_dir: str) -> DemandForest:
    model_dir = new_scratch_dir(spark, "forest")
    forecasting.load_or_train_forest(
        _read_archive(spark, data_dir, TRAIN_YEAR), model_dir
    )
    return DemandForest.load(spark, model_dir)


def day_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day index (modulo 7) for each archive row."""
    return _calendar_feature(spark, data_dir, "day")


def hour_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day for each archive row."""
    return _calendar_feature(spark, data_dir, "hour")


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday flag for each archive row, or 0 if its hour bucket is null."""
    return _calendar_feature(spark, data_dir, "is_holiday")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the feature vector for each complete archive row."""
    return _with_feature_array(_read_model_rows(spark, data_dir)).select(
        "file_year", "features", "p_cnt"
    )


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pickup count to its frequency-rank label within each year."""
    return features.label_ranks(_read_model_rows(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows for both years with calendar features, feature vector and rank label."""
    labelled_df = _with_feature_array(
        features.with_rank_labels(_read_model_rows(spark, data_dir, *YEARS))
    )
    derived_columns = "day", "hour", "is_holiday", "features", "label"
    return labelled_df.select("file_year", *DEMAND_COLUMNS, *derived_columns)


def prepare_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label for the ``train`` and ``test`` splits."""
    split = (
        when(col("file_year") == TRAIN_YEAR, "train").otherwise("test").alias("split")
    )
    return forecast_features(spark, data_dir).select(split, "features", "label")


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category indexer on the training year and return raw and indexed test vectors."""
    pipeline = Pipeline(
        stages=[features.build_assembler(), features.build_category_indexer()]
    )
    train_df, test_df = (_read_model_rows(spark, data_dir, year) for year in YEARS)
    array_columns = (
        vector_to_array(name).alias(name) for name in ("features", "indexed_features")
    )
    return pipeline.fit(train_df).transform(test_df).select(*array_columns)


def label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup count's label between the training and test years."""
    return features.compare_labels(_read_model_rows(spark, data_dir))


def categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are treated as categorical and count test rows with unseen categories."""
    return features.categorical_report(_read_model_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature and the pickup count between the training and test years."""
    return features.drift_report(_read_model_rows(spark, data_dir))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the historical-mean baselines that a forest should outperform."""
    return evaluation.baseline_metrics(_read_model_rows(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand forest and list the depth and size of its trees."""
    return DemandForest.fit(_read_model_rows(spark, data_dir, TRAIN_YEAR)).trees(spark)


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's features, label and prediction without saving the model."""
    return _train_and_score(spark, data_dir, RANK_FOREST).select(
        *features.FEATURES, "label", "prediction"
    )


def eval_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand forest's RMSE for each monthly run of the test year."""
    metrics_df = evaluation.error_metrics(
        _train_and_score(spark, data_dir, RANK_FOREST), "run_month"
    )
    return metrics_df.select("run_month", "n_test", "rmse")


def eval_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand forest's R-squared for each hour of the day."""
    metrics_df = evaluation.error_metrics(
        _train_and_score(spark, data_dir, RANK_FOREST), "hour"
    )
    return metrics_df.select("hour", "n_test", "label_variance", "r2")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the demand forest, and report its error metrics and model size."""
    train_df, test_df = (
        forecasting.read_demand_year(spark, data_dir, year) for year in YEARS
    )
    return forecasting.run_forecast(
        train_df, test_df, new_scratch_dir(spark, "forecast")
    ).metrics


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the demand forest, then return its feature importances."""
    return _save_and_reload_forest(spark, data_dir).importances(spark)


def forest_score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the demand forest, then write its predictions for the test set."""
    forest = _save_and_reload_forest(spark, data_dir)
    test_df = _read_archive(spark, data_dir, TEST_YEAR)
    scored_df = forecasting.materialize_predictions(
        forest, test_df, new_scratch_dir(spark, "predictions")
    )
    return scored_df.select(*DEMAND_COLUMNS, "label", "prediction")


def count_forecast_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pickup counts instead of ranks, and report the errors by cell."""
    return evaluation.errors_by_cell(_train_and_score(spark, data_dir, COUNT_FOREST))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the count forest against a mean baseline, retraining before each test-year quarter."""
    return evaluation.backtest(_read_model_rows(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the count forest's size and depth, validating on the last training months."""
    return forecasting.run_tuning(
        _read_archive(spark, data_dir), new_scratch_dir(spark, "tuning")
    )


def trips_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly demand files from two years of trips, then train and evaluate the model."""
    output = forecasting.run_chain(spark, data_dir, new_scratch_dir(spark, "chain"))
    return output.metrics.drop("n_trees", "n_features")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's pickups for each day of 2015, using only earlier days."""
    trips_df = read_valid_trips(spark, data_dir)
    return forecasting.run_next_day_forecast(
        trips_df, new_scratch_dir(spark, "next-day")
    )
