"""Tests for the shared checkpoint directory and snapshot metrics."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, repeat

from hailgrid.runtime.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_dir,
    ensure_checkpoint_dir,
)
from hailgrid.runtime.snapshots import create_snapshot


def mock_cluster_session(conf, checkpoint_dirs):
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = mock_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///shared"}, checkpoint_dirs
    )
    assert new_scratch_dir(session, "job").startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(mock_cluster_session({}, []))


def test_scratch_dirs_are_unique_per_run(spark):
    assert new_scratch_dir(spark, "job") != new_scratch_dir(spark, "job")


def test_snapshot_reports_row_count_totals_and_size_including_strings(spark):
    df = spark.range(10).withColumn("notes", array(repeat(lit("x"), 1000)))
    snapshot = create_snapshot(df, total=F.sum("id"))
    assert (snapshot.n_rows, snapshot.totals) == (10, {"total": 45})
    assert 10_000 < snapshot.n_bytes < 12_000


def test_snapshot_does_not_double_count_retried_tasks(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    snapshot = create_snapshot(
        spark.range(50_000).mapInArrow(fail_first_attempt, "id long")
    )
    assert snapshot.n_rows == snapshot.rows.distinct().count() == 50_000
