"""Resumable forecast pipelines that save their model, predictions and metrics.

Each stage is published to its final path only once complete, along with a fingerprint of its
input. A rerun with the same output directory therefore resumes after the last completed stage,
and fails if the input has changed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit

from hailgrid.models import daily, evaluation, features
from hailgrid.models.features import FEATURES, TEST_YEAR, TRAIN_YEAR, YEARS
from hailgrid.models.forest import (
    RANK_FOREST,
    DemandForest,
    ForestSettings,
    with_labels,
)
from hailgrid.operators.demand import DEFAULTS, DemandSettings
from hailgrid.operators.trips import file_months
from hailgrid.plans.monthly_demand import (
    FLEETS_2014,
    FLEETS_2015,
    InputFormat,
    write_demand,
)
from hailgrid.runtime.fingerprints import fingerprint_files, fingerprint_rows
from hailgrid.runtime.snapshots import checkpoint
from hailgrid.sources.demand_csv import (
    DEMAND_COLUMNS,
    DemandPartitions,
    read_demand_csv,
)
from hailgrid.sources.files import SharedPath
from hailgrid.sources.tables import LAYOUTS, read_table, read_trips, table_path

logger = logging.getLogger(__name__)

N_EXAMPLES = 5

# Spark readers ignore files whose names start with an underscore.
_INPUT_MANIFEST = "_input.json"


def read_demand_year(
    spark: SparkSession, source: str, year: int, input_format: InputFormat = "tables"
) -> DataFrame:
    """Read one year of demand from the archive table, or label all demand CSV rows with that year."""
    if input_format == "csv":
        df = read_demand_csv(spark, source)
        return df.select(lit(year).alias("file_year"), *DEMAND_COLUMNS)
    archive = read_table(spark, source, "demand_archive")
    return features.filter_years(archive, year).select("file_year", *DEMAND_COLUMNS)


def _run_once[T](
    path: SharedPath, fingerprint: Any, write: Callable[[SharedPath], T]
) -> T | None:
    """Write a stage unless an earlier run completed it with the same input ``fingerprint``."""
    if path.exists():
        if (path / _INPUT_MANIFEST).read_json() != fingerprint:
            raise ValueError(f"{path.uri} was made from other input; use a new folder")
        logger.info("reusing %s", path.uri)
        return None
    with path.publishing() as staging_path:
        result = write(staging_path)
        (staging_path / _INPUT_MANIFEST).write_json(fingerprint)
    return result


def _load_or_build_stage(
    path: SharedPath, fingerprint: Any, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building it first if no earlier run completed it."""

    def write(staging_path: SharedPath) -> DataFrameReader:
        df = build()
        df.write.parquet(staging_path.uri)
        return path.spark.read.schema(df.schema)

    return (_run_once(path, fingerprint, write) or path.spark.read).parquet(path.uri)


def load_or_train_forest(
    train: DataFrame, model_dir: str, settings: ForestSettings = RANK_FOREST
) -> DemandForest:
    """Load the forest fitted on ``train`` from ``model_dir``, or train and save it if missing."""
    spark = train.sparkSession

    def train_and_save(staging_path: SharedPath) -> DemandForest:
        model = DemandForest.fit(
            features.prepare_features(train, settings.true_dates), settings
        )
        model.save(spark, staging_path.uri)
        return model

    forest = _run_once(
        SharedPath(spark, model_dir), fingerprint_rows(train), train_and_save
    )
    forest = forest or DemandForest.load(spark, model_dir)
    if forest.settings != settings:
        raise ValueError(
            f"{model_dir} holds a forest with other settings: {forest.settings}"
        )
    return forest


def materialize_predictions(
    forest: DemandForest, test: DataFrame, output_dir: str
) -> DataFrame:
    """Write and read back each complete test row with its features, ``label`` and ``prediction``."""
    features_df = features.prepare_features(test, forest.settings.true_dates)
    return _load_or_build_stage(
        SharedPath(test.sparkSession, output_dir),
        [forest.summary(), fingerprint_rows(test)],
        lambda: forest.score(with_labels(features_df, forest.settings.target)),
    )


@dataclass(frozen=True)
class ForecastOutput:
    """One row of ``metrics``, and a ``report`` with a model summary and example predictions."""

    metrics: DataFrame
    report: dict


def run_forecast(
    train: DataFrame,
    test: DataFrame,
    output_dir: str,
    settings: ForestSettings = RANK_FOREST,
) -> ForecastOutput:
    """Train on one year of demand rows and evaluate on another.

    Writes ``model``, ``predictions``, ``incomplete_rows``, ``metrics`` and ``report.json``.
    """
    root = SharedPath(train.sparkSession, output_dir)
    forest = load_or_train_forest(train, (root / "model").uri, settings)
    predictions = materialize_predictions(forest, test, (root / "predictions").uri)
    summary = forest.summary()
    incomplete = train.unionByName(test).where(~features.is_complete())
    _load_or_build_stage(root / "incomplete_rows", summary, lambda: incomplete)
    metrics = _load_or_build_stage(
        root / "metrics",
        summary,
        lambda: evaluation.error_metrics(predictions).select(
            lit(forest.n_train).cast("long").alias("n_train"),
            "n_test",
            *(lit(summary[key]).alias(key) for key in ("n_trees", "n_features")),
            "label_variance",
            "rmse",
            "r2",
        ),
    )
    report_path = root / "report.json"
    if not report_path.exists():
        examples = predictions.select("prediction", "label", *FEATURES).take(N_EXAMPLES)
        report_path.write_json(
            {"model": summary, "examples": [row.asDict() for row in examples]}
        )
    return ForecastOutput(metrics, report_path.read_json())


def _check_run_config_unchanged(root: SharedPath, name: str, value: Any) -> None:
    """Record a config value on the first run, and raise if a later run uses a different one."""
    path = root / f"{name}.json"
    if not path.exists():
        path.write_json(value)
    elif path.read_json() != value:
        raise ValueError(
            f"an earlier run used other {name.replace('_', ' ')}; see {path.uri}"
        )


def run_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    demand_settings: DemandSettings = DEFAULTS,
    forest_settings: ForestSettings = RANK_FOREST,
) -> ForecastOutput:
    """Build monthly demand partitions from two years of trips, then train and evaluate a forest."""
    root = SharedPath(spark, output_dir)
    table_paths = [table_path(data_dir, layout.table) for layout in LAYOUTS]
    _check_run_config_unchanged(
        root, "trip_files", fingerprint_files(spark, table_paths)
    )
    _check_run_config_unchanged(root, "demand_settings", asdict(demand_settings))
    yearly_dfs = []
    for year, job in ((TRAIN_YEAR, FLEETS_2014), (TEST_YEAR, FLEETS_2015)):
        demand_dir = f"{output_dir}/demand_{year}"
        partitions = DemandPartitions(spark, demand_dir)
        months = file_months(read_trips(spark, data_dir, job.leading))
        if missing := sorted(set(months) - set(partitions.periods())):
            trips = read_trips(spark, data_dir, job.layouts)
            write_demand(trips, demand_dir, missing, demand_settings)
        yearly_dfs.append(
            partitions.read(months).select(
                lit(year).alias("file_year"), *DEMAND_COLUMNS
            )
        )
    return run_forecast(*yearly_dfs, f"{output_dir}/forecast", forest_settings)


def run_tuning(
    archive: DataFrame, output_dir: str, year: int = TRAIN_YEAR
) -> DataFrame:
    """Tune the count forest on one archive year, and write ``trials`` and the best ``model``."""
    root = SharedPath(archive.sparkSession, output_dir)
    year_df = features.filter_years(archive, year)

    def tune_and_save(staging_path: SharedPath) -> None:
        best_model, trials = evaluation.tune(features.prepare_features(year_df))
        best_model.save(root.spark, (staging_path / "model").uri)
        trials.write.parquet((staging_path / "trials").uri)

    _run_once(root, fingerprint_rows(year_df), tune_and_save)
    return root.spark.read.parquet((root / "trials").uri)


def run_next_day_forecast(
    trips: DataFrame, output_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Write a day-ahead ``model`` fitted on one year's valid trips, and ``forecasts`` for the other."""
    root, (train_year, test_year) = SharedPath(trips.sparkSession, output_dir), years
    daily_features = checkpoint(daily.build_daily_features(trips, years))

    def forecast_and_save(staging_path: SharedPath) -> None:
        model = daily.fit(daily_features, train_year)
        model.save((staging_path / "model").uri)
        daily.forecast(model, daily_features, test_year).write.parquet(
            (staging_path / "forecasts").uri
        )

    _run_once(root, fingerprint_rows(daily_features), forecast_and_save)
    return root.spark.read.parquet((root / "forecasts").uri)
