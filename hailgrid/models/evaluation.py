"""Demand forecast evaluation: error metrics, baselines, backtesting and hyperparameter tuning.

All functions take the output of :func:`hailgrid.models.features.prepare_features`, or rows scored
by a forest.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hailgrid.models.features import YEARS, filter_years
from hailgrid.models.forest import (
    COUNT_FOREST,
    DemandForest,
    ForestSettings,
    TrainingSet,
    with_labels,
)
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import create_snapshot

# The join keys that each baseline uses to look up its training mean.
BASELINES = {
    "hour": ("hour",),
    "cell": ("lat", "lon"),
    "cell_hour": ("lat", "lon", "hour"),
}
_BASELINE_KEY = BASELINES["cell_hour"]

# A single fit leaves the cluster idle between tree levels, so run several concurrently.
_PARALLEL_FITS = 4


def rmse(prediction: Column | None = None) -> Column:
    """Return the aggregate root mean squared error of ``prediction`` against ``label``."""
    error = (col("prediction") if prediction is None else prediction) - col("label")
    return sqrt(avg(error * error))


def error_metrics(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test, label_variance, rmse, r2``, overall or by group.

    ``r2`` is null when the label variance is zero.
    """
    variance = var_pop("label")
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_test"),
        variance.alias("label_variance"),
        rmse().alias("rmse"),
        (1 - try_divide(rmse() * rmse(), variance)).alias("r2"),
    )


def errors_by_cell(scored_df: DataFrame) -> DataFrame:
    """Compute actual pickups, predicted pickups and RMSE per cell for a count forest."""
    return scored_df.groupBy("lat", "lon").agg(
        count("*").alias("n_rows"),
        F.sum("p_cnt").alias("actual"),
        F.sum("prediction").alias("predicted"),
        rmse().alias("rmse"),
    )


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return try_divide(F.sum(value.cast("double") * col(weight_col)), F.sum(weight_col))


def _explode_baselines(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``baseline``, setting unused key columns to 0."""
    key_structs = [
        struct(
            lit(baseline).alias("baseline"),
            *(
                (col(name) if name in key_cols else lit(0)).alias(name)
                for name in _BASELINE_KEY
            ),
        )
        for baseline, key_cols in BASELINES.items()
    ]
    return df.select(inline(array(*key_structs)), *df.drop(*_BASELINE_KEY).columns)


def baseline_metrics(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Compute test errors for predicting ``p_cnt`` as its training mean by hour, cell, and both.

    Keys unseen in training fall back to the global mean. ``n_fallback`` counts those test rows.
    """
    p_cnt, n_test = col("p_cnt"), col("n_test")
    in_train, in_test = (col("file_year") == year for year in years)
    histogram = create_snapshot(
        filter_years(df, *years)
        .groupBy(*_BASELINE_KEY, p_cnt)
        .agg(count_if(in_train).alias("n_train"), count_if(in_test).alias("n_test")),
        train=_weighted_mean(p_cnt, "n_train"),
        test=_weighted_mean(p_cnt, "n_test"),
    )
    train_mean, test_mean = (
        lit(histogram.totals[split]).cast("double") for split in ("train", "test")
    )

    exploded_df = _explode_baselines(histogram.rows)
    join_keys = ["baseline", *_BASELINE_KEY]
    means = create_snapshot(
        exploded_df.groupBy(*join_keys).agg(
            _weighted_mean(p_cnt, "n_train").alias("mean")
        )
    )
    test_df = join_lookup(
        exploded_df.where((n_test > 0) & train_mean.isNotNull()), means, join_keys
    )

    error = coalesce("mean", train_mean) - p_cnt
    deviation = test_mean - p_cnt
    mse, variance = (
        _weighted_mean(diff * diff, "n_test") for diff in (error, deviation)
    )
    return test_df.groupBy("baseline").agg(
        F.sum(n_test).alias("n_test"),
        F.sum(when(col("mean").isNull(), n_test).otherwise(0)).alias("n_fallback"),
        sqrt(mse).alias("rmse"),
        _weighted_mean(F.abs(error), "n_test").alias("mae"),
        (1 - try_divide(mse, variance)).alias("r2"),
    )


def _parallel_map[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class _ErrorMetrics(NamedTuple):
    """Holdout metrics for a forest and for a baseline that predicts the training mean."""

    n_train: int
    n_held_out: int
    baseline_rmse: float
    rmse: float


class _TrialResult(NamedTuple):
    forest: DemandForest
    errors: _ErrorMetrics


def _fit_and_evaluate_forest(
    training: TrainingSet, held_out: DataFrame, settings: ForestSettings
) -> _TrialResult:
    forest = DemandForest.fit(training, settings)
    scored_df = forest.score(with_labels(held_out, settings.target))
    metrics = scored_df.agg(count("*"), rmse(lit(training.mean_label)), rmse()).first()
    return _TrialResult(forest, _ErrorMetrics(training.n_rows, *metrics))


def backtest(
    df: DataFrame,
    years: tuple[int, int] = YEARS,
    settings: ForestSettings = COUNT_FOREST,
) -> DataFrame:
    """Evaluate on each quarter of the test year after retraining on all earlier data."""
    spark, (train_year, test_year) = df.sparkSession, years
    month = col("run_month")
    test_year_df = filter_years(df, test_year).where(month.between(1, 12))
    quarters = (
        test_year_df.select(ceil(month / 3).alias("quarter")).distinct().collect()
    )

    def evaluate_quarter(quarter: int) -> tuple:
        train_df = filter_years(df, train_year).unionByName(
            test_year_df.where(month <= 3 * quarter - 3)
        )
        held_out_df = test_year_df.where(month.between(3 * quarter - 2, 3 * quarter))
        trial = _fit_and_evaluate_forest(
            TrainingSet.of(train_df, settings.target), held_out_df, settings
        )
        return quarter, *trial.errors

    return create_small_df(
        spark,
        _parallel_map(spark, evaluate_quarter, sorted(row.quarter for row in quarters)),
        "quarter_no int, n_train long, n_test long, baseline_rmse double, rmse double",
    )


def tune(
    df: DataFrame,
    last_training_month: int = 9,
    tree_counts: Sequence[int] = (50, 200),
    depths: Sequence[int] = (2, 5, 8),
    settings: ForestSettings = COUNT_FOREST,
) -> tuple[DemandForest, DataFrame]:
    """Grid search over tree count and depth, validating on the later months of one year.

    Returns the forest with the lowest RMSE and the results of all trials. Ties are broken by
    lower depth, then by fewer trees.
    """
    spark = df.sparkSession
    in_train = col("run_month") <= last_training_month
    training = TrainingSet.of(df.where(in_train), settings.target)
    held_out_df = df.where(~in_train)
    if held_out_df.isEmpty():
        raise ValueError(
            f"there are no rows after month {last_training_month} to validate on"
        )
    # Schedule the slowest fits first so that the smaller ones use the remaining capacity.
    param_grid = sorted(product(depths, tree_counts), reverse=True)
    candidates = [
        replace(settings, max_depth=depth, n_trees=n_trees)
        for depth, n_trees in param_grid
    ]
    training = training.grown_for(candidates[0])
    trials = _parallel_map(
        spark, partial(_fit_and_evaluate_forest, training, held_out_df), candidates
    )
    best_forest = min(reversed(trials), key=lambda trial: trial.errors.rmse).forest
    results_df = create_small_df(
        spark,
        [
            (
                forest.settings.n_trees,
                forest.settings.max_depth,
                *metrics,
                forest is best_forest,
            )
            for forest, metrics in trials
        ],
        "n_trees int, max_depth int, n_train long, n_valid long, "
        "baseline_rmse double, rmse double, is_best boolean",
    )
    return best_forest, results_df
