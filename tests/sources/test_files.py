"""Tests for publishing files and directories, and for partition discovery."""

import pytest

from hailgrid.sources.files import SharedPath
from tests.builders import Stop


def test_failed_write_cleans_up_staging_dir(spark, tmp_path):
    (tmp_path / "other.txt").touch()
    with pytest.raises(Stop), SharedPath(
        spark, f"{tmp_path}/result"
    ).publishing() as staging_path:
        spark.range(3).write.parquet(staging_path.uri)
        raise Stop
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    path = SharedPath(spark, f"{tmp_path}/deep/note.json")
    path.write_json({"café": 1})
    with pytest.raises(FileExistsError):
        path.write_json({"café": 2})
    assert path.read_json() == {"café": 1}


def test_partition_discovery_decodes_partition_values(spark, tmp_path):
    values = ["2014-01", "a/b: 5%", ""]
    df = spark.createDataFrame(enumerate(values), "id int, month string")
    df.write.parquet(f"{tmp_path}/table", partitionBy="month")
    assert set(SharedPath(spark, f"{tmp_path}/table").partitions("month")) == set(
        values
    )
