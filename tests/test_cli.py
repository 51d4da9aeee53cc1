"""Test the command-line interface."""

import gzip
import json

import pytest

from hailgrid.cli import main
from hailgrid.queries import demand_sql, streams_sql, trips_sql
from hailgrid.sources.demand_csv import read_demand_csv
from tests.builders import write_file
from tests.compare import assert_same_table, collect_sorted, run_sql


def hailgrid(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def delivery(tmp_path):
    lines = [
        "lpep_pickup_datetime,Lpep_dropoff_datetime,"
        "Pickup_latitude,Pickup_longitude,Dropoff_latitude,Dropoff_longitude",
        "1970-01-02 00:10:00,1970-01-02 00:30:00,40.758,-73.9855,40.758,-73.9855",
        "2014-01-01 00:10:00,2014-01-01 00:30:00,40.758,-73.9855,0,0",
    ]
    write_file(tmp_path / "in/green_tripdata_2014-01.csv", lines)
    return "--format", "csv", "--input", tmp_path / "in", "--output", tmp_path / "out"


def test_demand_applies_options_and_rejects_existing_output(
    spark, delivery, tmp_path, capsys, caplog
):
    command = "demand", "green", *delivery, "--months", "2014-01", "--true-dates"
    assert hailgrid(*command, "--precision", 1) == 0
    assert collect_sorted(read_demand_csv(spark, f"{tmp_path}/out")) == [
        (24, 22.5, -67.5, 1, 1),
        (385_704, 22.5, -67.5, 1, 1),
    ]
    reports, preview = capsys.readouterr().out.split("latest_rows:")
    assert "joined_pairs" in reports
    assert 0 < preview.index("|385704|") < preview.index("|24 ")
    assert hailgrid(*command) == 1
    assert "already has output for 2014-01" in caplog.text


def test_file_demand_writes_partition_or_reports_skip_per_file(
    spark, delivery, tmp_path, capsys
):
    content = (tmp_path / "in/green_tripdata_2014-01.csv").read_bytes()
    (tmp_path / "in/a+b 1%.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "in/empty").touch()
    write_file(tmp_path / "in/zones.txt", ["pickup_datetime,zone"])
    command = (
        "file-demand",
        tmp_path / "in/*",
        "--output",
        tmp_path / "out",
        "--precision",
        1,
    )
    assert hailgrid(*command) == 0
    skip_report, preview = capsys.readouterr().out.split("latest_rows:")
    assert "has no header" in skip_report and "lacks dropoff_datetime" in skip_report
    assert (
        preview.count("a+b 1%.csv.gz")
        == preview.count("green_tripdata_2014-01.csv")
        == 2
    )
    partition_dirs = list(tmp_path.glob("out/file_path=*"))
    results = [
        collect_sorted(read_demand_csv(spark, str(path)), "tf", "d_cnt")
        for path in partition_dirs
    ]
    assert results == [[(24, 1), (264, 1)]] * 2
    assert hailgrid(*command) == 1


def test_merge_runs_deduplicates_runs_and_accepts_any_column_order(
    spark, tmp_path, capsys
):
    write_file(
        tmp_path / "jan.csv", ["tf,lat,lon,d_cnt,p_cnt", "9,1.5,2.5,7,4", "9,1.5"]
    )
    write_file(
        tmp_path / "feb/a.csv", ["p_cnt,note,lon,lat,tf,d_cnt", "1,late,2.5,1.5,9,2"]
    )
    write_file(tmp_path / "feb/b.csv", ["tf,lat,lon", "9,1.5,2.5"])
    runs = (1, "jan.csv"), (1, "jan.csv"), (2, "feb")
    options = (
        arg for month, name in runs for arg in ("--run", 2014, month, tmp_path / name)
    )
    assert hailgrid("merge-runs", *options, "--output", tmp_path / "out") == 0
    assert "b.csv" in capsys.readouterr().out
    merged_df = read_demand_csv(spark, f"{tmp_path}/out/file_year=2014")
    assert collect_sorted(merged_df) == [(9, 1.5, 2.5, 7, 5)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/_rejected/rows"), "copies"
    ) == [(2,)]


def test_clean_quarantines_invalid_row_with_line_number(spark, delivery, tmp_path):
    assert hailgrid("clean", *delivery) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted(output_df, "line_no", "status") == [
        (2, "ok"),
        (3, "out_of_box"),
    ]


def test_year_files_forecast_and_score_run_end_to_end(spark, odd_dir, tmp_path):
    years_dir = tmp_path / "years"
    run_dir = tmp_path / "run"
    scores_dir = tmp_path / "scores"
    assert hailgrid("year-files", "--input", odd_dir, "--output", years_dir) == 0
    inputs = (
        "--train",
        years_dir / "file_year=2014",
        "--test",
        years_dir / "file_year=2015",
    )
    options = "--format", "csv", "--n-trees", 3, "--target", "count"
    assert hailgrid("forecast", *inputs, "--output", run_dir, *options) == 0
    model_report = json.loads((run_dir / "report.json").read_text())["model"]
    assert (model_report["n_trees"], model_report["settings"]["target"]) == (3, "count")

    assert (
        hailgrid(
            "score",
            "--model",
            run_dir / "model",
            "--input",
            odd_dir,
            "--output",
            scores_dir,
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{scores_dir}/predictions").count()
        > model_report["n_train"]
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            ("backfill", "--first-month", "2015-02"),
            "rebuilt: 2015-02, 2015-12\nrebuilt: nothing\n",
        ),
        (
            ("add-counts", "--months", "2014-01", "2014-02"),
            "added: 2014-01\nadded: nothing\n",
        ),
    ],
)
def test_incremental_commands_print_processed_months(
    odd_dir, tmp_path, capsys, command, printed
):
    for _ in range(2):
        assert hailgrid(*command, "--input", odd_dir, "--output", tmp_path) == 0
    assert capsys.readouterr().out == printed


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("clean", "verdict=accepted/fleet=green/file_month=2014-01/*.parquet"),
        ("zorder", "points/*.parquet"),
        ("map", "*.txt"),
        ("next-day", "forecasts/*.parquet"),
    ],
)
def test_commands_write_to_output_directory(odd_dir, tmp_path, command, written):
    assert hailgrid(command, "--input", odd_dir, "--output", tmp_path / "out") == 0
    assert any(tmp_path.glob(f"out/{written}"))


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        pytest.param(["backfill"], demand_sql.DEMAND_PROJECTION, id="backfill"),
        pytest.param(["add-counts"], demand_sql.CELL_COUNTS_UPSERT, id="add-counts"),
        pytest.param(
            ["stream", "busy-spells"], streams_sql.STREAM_BUSY_SPELLS, id="stream"
        ),
    ],
)
def test_export_succeeds_only_after_result_is_stored(
    spark, odd_dir, tmp_path, command, statement
):
    result_dir = f"{tmp_path}/kept"
    export_dir = f"{tmp_path}/copy"
    export_command = (
        "export",
        command[-1],
        "--input",
        result_dir,
        "--output",
        export_dir,
    )
    assert hailgrid(*export_command) == 1
    assert hailgrid(*command, "--input", odd_dir, "--output", result_dir) == 0
    assert hailgrid(*export_command) == 0
    assert_same_table(spark.read.parquet(export_dir), run_sql(odd_dir, statement))


@pytest.mark.usefixtures("spark")
def test_chain_passes_true_dates_to_demand_and_forecast_stages(odd_dir, tmp_path):
    options = "--true-dates", "--horizon", 0, "--area", 42, 43, -74, -73, "--n-trees", 2
    assert hailgrid("chain", "--input", odd_dir, "--output", tmp_path, *options) == 0
    settings = json.loads((tmp_path / "demand_settings.json").read_text())
    assert (settings["cycle"], settings["horizon"], settings["area"]["west"]) == (
        None,
        0,
        -74,
    )
    forest_metadata = json.loads((tmp_path / "forecast/model/forest.json").read_text())
    assert forest_metadata["settings"]["true_dates"]


def test_named_query_writes_parquet(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    assert (
        hailgrid(
            "query", "trip_quality_report", "--input", odd_dir, "--output", output_dir
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(output_dir), run_sql(odd_dir, trips_sql.TRIP_QUALITY_REPORT)
    )


def test_invalid_month_raises_usage_error(delivery):
    with pytest.raises(SystemExit, match="2"):
        hailgrid("demand", "all", *delivery, "--months", "2014-13")


@pytest.mark.usefixtures("spark")
def test_missing_input_is_reported_without_traceback(tmp_path, caplog):
    assert (
        hailgrid("map", "--input", tmp_path / "nowhere", "--output", tmp_path / "out")
        == 1
    )
    assert "nowhere" in caplog.text
