"""What merging monthly runs gives and costs. All rows are made up for the tests."""

import math

import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from hailgrid.plans.merged_demand import merge_runs
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import PREAGGREGATE_THRESHOLD_ROWS
from hailgrid.sources.demand_csv import DemandPartitions
from hailgrid.sources.tables import SCHEMAS
from tests.compare import records_shuffled, collect_sorted


def make_archive_df(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["demand_archive"])


def test_each_row_is_shuffled_once(spark, tmp_path):
    archive_df = make_archive_df(
        spark, [(2014, 1 + tf % 12, tf, 1.5, 2.5, 3, 4) for tf in range(1000)]
    )
    assert records_shuffled(spark, lambda: merge_runs(archive_df, str(tmp_path))) < 1100


def test_merge_handles_duplicates_nulls_and_signed_zeros(spark, tmp_path):
    int32_max = 2**31 - 1
    complete_rows = [
        (2014, 1, 9, -0.0, -0.0, 7, int32_max),
        (2014, 1, 9, 0.0, -0.0, 7, int32_max),
        (2014, 1, 9, 0.0, -0.0, 8, int32_max),
        (2014, 2, 9, 0.0, -0.0, 7, int32_max),
        (2014, None, 9, -0.0, -0.0, 7, int32_max),
        (2015, None, 9, 1.5, 2.5, 1, 1),
        (None, 3, 9, 1.5, 2.5, 1, 1),
        (None, 3, 9, 1.5, 2.5, 1, 2),
    ]
    incomplete_rows = [
        (2014, 3, 9, 0.0, 0.0, 99, None),
        (2014, 3, 9, math.inf, 0.0, 1, 1),
        (2016, 1, None, None, None, None, None),
    ]
    merged_df = merge_runs(
        make_archive_df(spark, (complete_rows + incomplete_rows) * 2), str(tmp_path)
    ).rows
    expected = [
        (None, 9, 1.5, 2.5, 1, 3, 1),
        (2014, 9, 0.0, 0.0, 8, 4 * int32_max, 2),
        (2015, 9, 1.5, 2.5, 1, 1, 0),
    ]
    # Compare reprs because -0.0 == 0.0 would hide a sign mismatch.
    assert repr(collect_sorted(merged_df)) == repr(expected)
    assert DemandPartitions(spark, str(tmp_path), "file_year").periods() == [
        "2014",
        "2015",
        "2016",
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/_rejected/rows")
    assert collect_sorted(rejected_df) == [(*row, 2) for row in incomplete_rows]


def test_empty_input_writes_no_year_partitions(spark, tmp_path):
    assert merge_runs(make_archive_df(spark, []), str(tmp_path)).rows.isEmpty()
    assert DemandPartitions(spark, str(tmp_path), "file_year").periods() == []
    assert spark.read.parquet(f"{tmp_path}/_rejected/rows").isEmpty()


@pytest.mark.parametrize("year", [2014, None])
def test_skewed_cell_hour_is_preaggregated_before_shuffle(spark, tmp_path, year):
    runs = [
        (1, 0.0, 7, 1),
        (1, -0.0, 7, 1),
        (1, 0.0, 8, 1),
        (2, 0.0, 8, 2),
        (None, 0.0, 1, 10),
    ]
    hot_key_df = make_archive_df(
        spark, [(year, month, 9, lat, 2.5, *counts) for month, lat, *counts in runs]
    )
    skewed_df = hot_key_df.withColumn(
        "copy", explode(array_repeat(lit(0), PREAGGREGATE_THRESHOLD_ROWS))
    )
    archive_df = skewed_df.drop("copy").union(
        make_archive_df(spark, [(2015, 1, 9, 0.0, 2.5, 3, 4)])
    )
    actual = []

    def merge_and_collect():
        actual.extend(collect_sorted(merge_runs(archive_df, str(tmp_path)).rows))

    assert records_shuffled(spark, merge_and_collect) < 100
    assert actual == [(year, 9, 0.0, 2.5, 8, 14, 2), (2015, 9, 0.0, 2.5, 3, 4, 1)]
