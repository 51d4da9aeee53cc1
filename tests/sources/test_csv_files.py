"""Reading trip and demand CSV files. The faulty lines are made up for the tests."""

import gzip

import pytest
from pyspark.sql.functions import count

from hailgrid.operators.deliveries import canonical_trips
from hailgrid.queries.inputs import read_deliveries
from hailgrid.sources.demand_csv import read_demand_csv
from hailgrid.sources.trip_csv import CsvFiles
from tests.builders import session_settings, write_file
from tests.compare import get_plan, records_read, collect_sorted

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": 300}
LINES = ["header", *(f"line {i}" * (1 if i % 60 else 90) for i in range(150))]


def test_line_numbers_are_sequential_across_splits(spark, tmp_path):
    write_file(tmp_path / "green_tripdata_2014-01.csv", LINES, "\r\n")
    with session_settings(spark, SMALL_SPLITS):
        files = CsvFiles.from_folder(spark, str(tmp_path), numbered=True)
    assert collect_sorted(files.headers, "header") == [("header",)]
    assert (
        collect_sorted(files.lines, "line_no", "line_text")
        == list(enumerate(LINES, start=1))[1:]
    )


def test_detects_one_header_per_file_regardless_of_splits(spark, tmp_path):
    write_file(tmp_path / "a/green_tripdata_2014-01.csv", LINES)
    write_file(tmp_path / "b/green_tripdata_2014-01.csv", ["other", *LINES])
    with session_settings(spark, SMALL_SPLITS):
        files = CsvFiles.from_folder(spark, str(tmp_path))
    assert collect_sorted(files.headers, "header") == [("header",), ("other",)]


def test_reads_only_files_for_requested_fleets_and_months(spark, tmp_path):
    for name in (
        "green_tripdata_2014-01",
        "green_tripdata_2014-02",
        "yellow_tripdata_2014-01",
    ):
        write_file(tmp_path / f"drop/{name}.csv", ["header"])
    files = CsvFiles.from_folder(
        spark, str(tmp_path), ["2014-01", "2014-03"], ["green"]
    )
    (path,) = files.lines.inputFiles()
    assert path.endswith("green_tripdata_2014-01.csv")
    assert files.months() == ["2014-01"]


def test_rejects_invalid_month_format(spark, tmp_path):
    with pytest.raises(ValueError, match="yyyy-MM"):
        CsvFiles.from_folder(spark, str(tmp_path), ["2014-*"])


def test_drops_only_header_lines_from_concatenated_demand_files(spark, tmp_path):
    header = "tf,lat,lon,d_cnt,p_cnt"
    write_file(
        tmp_path / "year.csv", [header, "1,0.5,2.5,3,4", header, "2,0.5", "x,1,1,1,1"]
    )
    assert collect_sorted(read_demand_csv(spark, str(tmp_path))) == [
        (None, 1.0, 1.0, 1, 1),
        (1, 0.5, 2.5, 3, 4),
        (2, 0.5, None, None, None),
    ]
    assert read_demand_csv(spark, str(tmp_path)).select(count("*")).first() == (3,)


def test_demand_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_file(tmp_path / "a.csv", ["tf,lon,lat,d_cnt,p_cnt", "1,0.5,2.5,3,4"])
    write_file(
        tmp_path / "b.csv", ['note,P_CNT, d_cnt,"lat",lon,tf', '"x,y",8,7,2.5,0.5,6']
    )
    demand_df = read_demand_csv(spark, str(tmp_path))
    assert collect_sorted(demand_df) == [(1, 2.5, 0.5, 3, 4), (6, 2.5, 0.5, 7, 8)]
    write_file(tmp_path / "c.csv", ["tf,lat,lon,d_cnt"])
    with pytest.raises(ValueError, match="c.csv has no column p_cnt"):
        read_demand_csv(spark, str(tmp_path))


def test_split_files_are_scanned_once(spark, tmp_path):
    for name in ("undated", "green_tripdata_2014-01"):
        write_file(tmp_path / f"drop 1%/{name}.csv", ["header", *map(str, range(1000))])

    def read_all():
        trips_df = canonical_trips(CsvFiles.from_folder(spark, str(tmp_path)))
        assert collect_sorted(trips_df.groupBy("file_month").count()) == [
            (None, 1000),
            ("2014-01", 1000),
        ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        assert 2002 <= records_read(spark, read_all) < 2020


def test_reading_headers_does_not_rescan_lines_table(spark, odd_dir):
    assert "parquet" not in get_plan(read_deliveries(spark, odd_dir).headers)


def test_reads_gzip_files_from_local_and_hadoop_filesystems(spark, tmp_path):
    content = gzip.compress("\N{ZERO WIDTH NO-BREAK SPACE}é,b\r\n1,2\r\n".encode())
    (tmp_path / "green_tripdata_2014-01.csv.gz").write_bytes(content)
    (tmp_path / "green_tripdata_2014-02.csv").touch()
    with session_settings(
        spark, {"fs.viewfs.mounttable.drops.link./in": tmp_path.as_uri()}
    ):
        for root in (str(tmp_path), "viewfs://drops/in"):
            files = CsvFiles.from_folder(spark, root)
            assert (files.months(), collect_sorted(files.headers, "header")) == (
                ["2014-01"],
                [("é,b",)],
            )
            assert canonical_trips(files).count() == 1
