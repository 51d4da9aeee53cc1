"""Tests for MonthlyTable commits, idempotent batch replay and failure recovery."""

import pytest
from pyspark.sql import functions as F

from hailgrid.runtime.session import create_small_df
from hailgrid.sources.files import SharedPath
from hailgrid.sources.monthly_table import MonthlyTable
from tests.builders import Stop, stop
from tests.compare import collect_sorted

SCHEMA = "month string, n long"


def add_up(rows):
    return rows.groupBy("month").agg(F.sum("n").alias("n"))


def counts(spark, **counts_by_month):
    return create_small_df(spark, counts_by_month.items(), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), SCHEMA, combine=add_up)
    assert collect_sorted(table.read()) == []
    table.merge_batch(counts(spark, jan=1, feb=2), 0)
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    dirs_before = table.manifest().folders
    table.merge(counts(spark, feb=10, mar=3), {})
    assert collect_sorted(table.read()) == [("feb", 12), ("jan", 1), ("mar", 3)]
    assert table.manifest().folders["jan"] == dirs_before["jan"]
    (superseded_dir,) = table.superseded_folders()
    assert superseded_dir.endswith(*dirs_before["feb"])


def test_merge_batch_is_idempotent(spark, table):
    table.merge_batch(counts(spark, jan=1, feb=2), 0)
    assert collect_sorted(table.read()) == [("feb", 2), ("jan", 1)]


def test_failure_before_commit_preserves_previous_version(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(SharedPath, "write_json", stop)
        table.merge_batch(counts(spark, jan=5), 1)
    assert collect_sorted(table.read(["jan"])) == [("jan", 1)]
    table.merge_batch(counts(spark, jan=5), 1)
    assert collect_sorted(table.read(["jan"])) == [("jan", 6)]


def test_merge_fails_on_concurrent_commit(spark, table, tmp_path):
    def combine_with_concurrent_commit(df):
        table.replace(counts(spark, jan=7), {"jan": "other writer"})
        return add_up(df)

    with pytest.raises(FileExistsError):
        MonthlyTable(
            spark, str(tmp_path), SCHEMA, combine=combine_with_concurrent_commit
        ).merge(counts(spark, jan=5), {})
    assert collect_sorted(table.read(["jan"])) == [("jan", 7)]


def test_replace_can_empty_partition_but_rejects_rows_for_other_partitions(
    spark, table
):
    with pytest.raises(ValueError, match="feb"):
        table.replace(counts(spark, feb=9), {"jan": "new"})
    table.replace(counts(spark), {"jan": "new"})
    assert collect_sorted(table.read()) == [("feb", 2)]


def test_manifest_resolves_to_latest_version(spark, table):
    for version in range(2, 7):
        table.overwrite(counts(spark, may=version), {})
        assert table.manifest().version == version
    assert collect_sorted(table.read()) == [("may", 6)]


def test_writer_compacts_batches_and_deletes_only_its_own_superseded_dirs(
    spark, table, tmp_path
):
    (preexisting_dir,) = table.manifest().folders["jan"]
    reopened_table = MonthlyTable(spark, str(tmp_path), SCHEMA, combine=add_up)
    for batch_id in range(1, 9):
        previous_df = reopened_table.read()
        reopened_table.merge_batch(counts(spark, jan=1), batch_id)
        assert collect_sorted(previous_df) == [("feb", 2), ("jan", batch_id)]
    assert list(reopened_table.manifest().folders["jan"].values()) == [1, 1, 0]
    assert reopened_table.superseded_folders() == [f"{tmp_path}/{preexisting_dir}"]
