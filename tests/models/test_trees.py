"""Test random forest training on datasets that exceed the cached row limit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod

from hailgrid.models import evaluation, features
from hailgrid.models.binned_rows import N_BINS, read_blocks
from hailgrid.models.forest import (
    CACHED_ROWS_CONF_KEY,
    COUNT_FOREST,
    DemandForest,
    TrainingSet,
    with_labels,
)
from hailgrid.models.trees import Trees, bootstrap_samples
from tests.builders import session_settings, stop
from tests.compare import assert_same_table, collect_sorted


def demand(spark, n_rows, first=0):
    """Build pseudorandom demand rows whose pickup counts depend on hour, location and noise."""

    def hash_mod(modulus):
        return pmod(F.hash("id", lit(modulus)), lit(modulus))

    columns = {
        "file_year": lit(2014),
        "run_month": 1 + hash_mod(12),
        "tf": hash_mod(8760),
        "lat": 42 + hash_mod(320) / 1000,
        "lon": lit(-73.0),
        "d_cnt": hash_mod(4),
        "p_cnt": 1 + hash_mod(3) + floor(hash_mod(8760) % 24 * hash_mod(320) / 500),
    }
    return features.prepare_features(
        spark.range(first, first + n_rows).withColumns(columns)
    )


@pytest.fixture
def uncached(spark):
    with session_settings(spark, {CACHED_ROWS_CONF_KEY: 0}):
        yield


def test_large_input_trains_on_all_rows_without_caching_bootstrap_samples(
    spark, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", stop)
    df = demand(spark, 250_000)
    training = TrainingSet.of(df, "count")
    blocks = list(read_blocks(training.binned.blocks.toArrow().to_batches()))
    assert len({block.number for block in blocks}) == len(blocks)
    assert sum(block.copies.sum() for block in blocks) == 250_000
    pickups = sum(block.copies @ (block.labels + 1) for block in blocks)
    assert pickups == df.select(F.sum("p_cnt")).first()[0]
    assert [len(splits) for splits in training.binned.thresholds] == [
        6,
        23,
        1,
        N_BINS - 1,
        0,
        3,
    ]

    forest = DemandForest.fit(training, replace(COUNT_FOREST, n_trees=1, max_depth=2))
    assert (forest.n_train, collect_sorted(forest.trees(spark))) == (
        250_000,
        [(0, 2, 7)],
    )


def test_uncached_forest_matches_cached_accuracy_and_round_trips(spark, tmp_path):
    train = demand(spark, 5000)
    test = with_labels(demand(spark, 2000, first=5000), "count")
    cached = DemandForest.fit(train, COUNT_FOREST)
    with session_settings(spark, {CACHED_ROWS_CONF_KEY: 0}):
        forest = DemandForest.fit(train, COUNT_FOREST)
    expected, actual = (
        evaluation.error_metrics(f.score(test)).first().r2 for f in (cached, forest)
    )
    assert actual == pytest.approx(expected, abs=0.05)
    expected, actual = (
        f.importances(spark).toPandas().importance for f in (cached, forest)
    )
    assert list(actual) == pytest.approx(list(expected), abs=0.08)

    forest.save(spark, f"{tmp_path}/model")
    loaded = DemandForest.load(spark, f"{tmp_path}/model")
    assert loaded.summary() == forest.summary()
    assert_same_table(loaded.score(test), forest.score(test))


def test_tree_learns_exact_continuous_and_categorical_splits(spark, uncached):
    pickups = expr("1 + 10 * int(d_cnt IN (0, 2)) + 3 * int(hour > 16)")
    df = demand(spark, 2000).withColumn("p_cnt", pickups)
    forest = DemandForest.fit(df, replace(COUNT_FOREST, n_trees=1, max_depth=3))
    assert collect_sorted(forest.trees(spark)) == [(0, 2, 7)]
    assert forest.score(df).where("prediction != p_cnt").isEmpty()
    unseen_df = forest.score(df.withColumn("d_cnt", lit(9)))
    assert collect_sorted(unseen_df.select("prediction").distinct()) == [(11,), (14,)]


def test_training_is_independent_of_row_order_and_batch_size(spark, uncached):
    df = demand(spark, 2000)
    settings = replace(COUNT_FOREST, n_trees=5, max_depth=2)
    expected = DemandForest.fit(df, settings)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        actual = DemandForest.fit(df.repartition(7), settings)
    assert_same_table(actual.score(df), expected.score(df))


def test_tuning_trains_one_forest_and_matches_standalone_rmse(
    spark, uncached, monkeypatch
):
    sizes, grow = [], Trees.grow
    monkeypatch.setattr(
        Trees, "grow", lambda *args: sizes.append(args[1:3]) or grow(*args)
    )
    df = demand(spark, 3000)
    _, trials = evaluation.tune(df, tree_counts=(3, 8), depths=(2, 3))
    errors = {(row.n_trees, row.max_depth): row.rmse for row in trials.collect()}
    assert sizes == [(8, 3)]
    assert len(set(errors.values())) == 4

    smallest_settings = replace(COUNT_FOREST, n_trees=3, max_depth=2)
    standalone_forest = DemandForest.fit(df.where("run_month <= 9"), smallest_settings)
    scored = standalone_forest.score(with_labels(df.where("run_month > 9"), "count"))
    assert errors[3, 2] == pytest.approx(
        evaluation.error_metrics(scored).first().rmse, rel=1e-12
    )


@pytest.mark.parametrize("copies", [1, 7, 64, 65, 10**9])
def test_bootstrap_samples_duplicate_rows_independently(copies):
    samples = bootstrap_samples(np.full(100_000, copies), np.random.default_rng(0))
    first, second = next(samples), next(samples)
    assert (first.mean(), first.var()) == pytest.approx((copies, copies), rel=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
