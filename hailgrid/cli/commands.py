"""CLI command handlers. Each reads its arguments, runs one job and prints the job's reports."""

import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hailgrid.cli.options import (
    DEMAND,
    FOREST,
    FORMAT,
    INPUT,
    MONTHS,
    OUTPUT,
    TRUE_DATES,
    Option,
    demand_settings,
    forest_settings,
    month_option,
    option,
)
from hailgrid.models.features import YEARS
from hailgrid.models.forest import DemandForest
from hailgrid.operators.demand import MONTHLY, PREVIEW_ROWS, latest_rows
from hailgrid.operators.trips import file_months, filter_by_file_month
from hailgrid.plans import (
    backfill,
    exports,
    file_demand,
    forecasting,
    ingest,
    merged_demand,
    monthly_demand,
)
from hailgrid.plans.cell_counts import CellCountTable
from hailgrid.plans.reports import DemandOutput
from hailgrid.queries.catalog import all_queries
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.sources.tables import read_table, read_trips, stream_table, stream_trips
from hailgrid.sources.trip_csv import CsvFiles
from hailgrid.streaming.activity import BusySpells, SuppliedPickups
from hailgrid.streaming.base import StreamJob
from hailgrid.streaming.closed_hours import FinalizedHourlyCountsJob
from hailgrid.streaming.counts import LiveCellCounts, LiveDemand, SurgeAlerts
from hailgrid.streaming.feeds import DemandScoringJob, TripIngest, UniqueTrips

Run = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Run, tuple[Option, ...]]] = {}

TRIP_STREAMS = {
    "ingest": TripIngest,
    "unique-trips": UniqueTrips,
    "cell-counts": LiveCellCounts,
    "demand": LiveDemand,
    "surge-alerts": SurgeAlerts,
    "busy-spells": BusySpells,
    "supplied-pickups": SuppliedPickups,
    "closed-hours": FinalizedHourlyCountsJob,
}

_SHOWN_ROWS = 40
_SHOWN_RUNS = 1000
_TRIGGER_INTERVAL = option(
    "--every", "keep running, with a batch every so many seconds", type=int
)
_YEARS = option(
    "--years", "the training and the test year", type=int, nargs=2, default=YEARS
)


def command(name: str, *options: Option) -> Callable[[Run], Run]:
    """Register a function as a command, using its docstring as the help text."""

    def register(handler: Run) -> Run:
        COMMANDS[name] = handler, options
        return handler

    return register


def _show(title: str, df: DataFrame) -> None:
    print(f"{title}:")
    df.show(_SHOWN_ROWS, truncate=False)


def _show_reports(output: DemandOutput) -> None:
    for name, report in output.reports.items():
        _show(name, report.orderBy(report.columns[0]))


def _show_demand(output: DemandOutput, group_cols: Sequence[str]) -> None:
    _show_reports(output)
    print("latest_rows:")
    latest = latest_rows(output.rows, by=group_cols).orderBy(*group_cols, "row_no")
    latest.show(_SHOWN_RUNS * PREVIEW_ROWS, truncate=False)


def _show_forecast(output: forecasting.ForecastOutput) -> None:
    print(json.dumps(output.report, indent=2))
    _show("metrics", output.metrics)


def _run_stream(job: StreamJob, stream: DataFrame, trigger_seconds: int | None) -> None:
    if trigger_seconds is None:
        job.catch_up(stream)
    else:
        job.start(
            stream, processingTime=f"{trigger_seconds} seconds"
        ).awaitTermination()


@command(
    "demand",
    option("job", "which trips to pool", choices=monthly_demand.JOBS),
    INPUT,
    OUTPUT,
    MONTHS,
    FORMAT,
    TRUE_DATES,
    *DEMAND,
)
def demand(spark: SparkSession, args: Namespace) -> None:
    """Write one CSV folder of demand rows per month, and show each month's latest rows."""
    job = monthly_demand.JOBS[args.job]
    job = replace(job, settings=demand_settings(args, job.settings))
    result = monthly_demand.run_demand(
        spark, job, args.input, args.output, args.months, args.format
    )
    _show_demand(result, MONTHLY)


@command(
    "file-demand",
    option(
        "files", "trip CSV files, plain or .gz: names, patterns or folders", nargs="+"
    ),
    OUTPUT,
    TRUE_DATES,
    *DEMAND,
)
def demand_per_file(spark: SparkSession, args: Namespace) -> None:
    """Write one CSV folder of demand rows per trip file, and show each file's latest rows."""
    settings = demand_settings(args, file_demand.ENDPOINT_SETTINGS)
    result = file_demand.run_file_demand(spark, args.files, args.output, settings)
    _show_demand(result, file_demand.PER_FILE)


@command(
    "merge-runs",
    option(
        "--run",
        "a monthly run and its demand CSV; may be repeated",
        nargs=3,
        action="append",
        dest="runs",
        metavar=("YEAR", "MONTH", "PATH"),
    ),
    option("--input", "a data folder, whose demand archive is merged instead"),
    OUTPUT,
)
def merge_runs(spark: SparkSession, args: Namespace) -> None:
    """Merge monthly demand runs into one CSV folder per year, with one row per hour and cell."""
    if bool(args.runs) == bool(args.input):
        raise ValueError("give either --run or --input")
    if args.input:
        merged_demand.merge_runs(
            read_table(spark, args.input, "demand_archive"), args.output
        )
    else:
        runs = [
            merged_demand.Run(int(year), int(month), path)
            for year, month, path in args.runs
        ]
        _show_reports(merged_demand.merge_csv_runs(spark, runs, args.output))


@command(
    "backfill",
    INPUT,
    OUTPUT,
    month_option("--first-month", "the first month to bring up to date"),
    month_option("--last-month", "the last month to bring up to date"),
    option("--max-steps", "stop after this many steps of twelve months", type=int),
    TRUE_DATES,
    *DEMAND,
)
def backfill_demand(spark: SparkSession, args: Namespace) -> None:
    """Backfill a demand table, rebuilding only months whose trips changed."""
    rebuilt_months = backfill.backfill(
        read_trips(spark, args.input),
        args.output,
        args.first_month,
        args.last_month,
        max_steps=args.max_steps,
        settings=demand_settings(args),
    )
    print("rebuilt:", ", ".join(rebuilt_months) or "nothing")


@command("add-counts", INPUT, OUTPUT, MONTHS)
def add_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new file months into a table of hourly cell counts."""
    trips = read_trips(spark, args.input)
    months = file_months(
        filter_by_file_month(trips, args.months) if args.months else trips
    )
    added_months = CellCountTable(spark, args.output).add(trips, months)
    print("added:", ", ".join(added_months) or "nothing")


@command("clean", INPUT, OUTPUT, FORMAT)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Write valid trips with the canonical schema and quarantine invalid ones."""
    if args.format == "csv":
        files = CsvFiles.from_folder(spark, args.input, numbered=True)
        table = ingest.store_csv_trips(files, args.output)
    else:
        table = ingest.store_clean_trips(read_trips(spark, args.input), args.output)
    _show("rows", table.all_rows().groupBy("status").count())


@command(
    "zorder",
    INPUT,
    OUTPUT,
    option("--files", "how many files to write", type=int),
    option(
        "--split-hot-keys",
        "give a crowded key several files of its own",
        action="store_true",
    ),
)
def zorder(spark: SparkSession, args: Namespace) -> None:
    """Write GPS points clustered by Z-order key."""
    points = read_table(spark, args.input, "gps_points")
    ingest.store_by_zorder(
        points, args.output, "point_id", args.files, args.split_hot_keys
    )


@command("map", INPUT, OUTPUT)
def map_layer(spark: SparkSession, args: Namespace) -> None:
    """Write each cell's pickups as GeoJSON, one feature per line."""
    exports.write_map_layer(read_valid_trips(spark, args.input), args.output)


@command("year-files", INPUT, OUTPUT)
def year_files(spark: SparkSession, args: Namespace) -> None:
    """Write the demand archive as one CSV folder per year."""
    archive = read_table(spark, args.input, "demand_archive")
    _show("control totals", exports.write_year_files(archive, args.output))


@command(
    "forecast",
    option(
        "--train", "the demand to train on: a data folder, or CSV files", required=True
    ),
    option(
        "--test", "the demand to test on: a data folder, or CSV files", required=True
    ),
    OUTPUT,
    FORMAT,
    _YEARS,
    TRUE_DATES,
    *FOREST,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Train the random forest on one year of demand data and evaluate it on another."""
    train, test = (
        forecasting.read_demand_year(spark, source, year, args.format)
        for source, year in zip((args.train, args.test), args.years, strict=True)
    )
    _show_forecast(
        forecasting.run_forecast(train, test, args.output, forest_settings(args))
    )


@command("chain", INPUT, OUTPUT, TRUE_DATES, *DEMAND, *FOREST)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate a random forest from two years of trips, reusing completed stages."""
    settings = demand_settings(args), forest_settings(args)
    _show_forecast(forecasting.run_chain(spark, args.input, args.output, *settings))


@command(
    "tune",
    INPUT,
    OUTPUT,
    option("--year", "the year to use", type=int, default=YEARS[0]),
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune and save the number of trees and maximum depth of the pickup count model."""
    archive = read_table(spark, args.input, "demand_archive")
    _show("trials", forecasting.run_tuning(archive, args.output, args.year))


@command("next-day", INPUT, OUTPUT, _YEARS)
def next_day(spark: SparkSession, args: Namespace) -> None:
    """Fit and store the day-ahead model, and write its forecasts for the test year."""
    trips = read_valid_trips(spark, args.input)
    forecasting.run_next_day_forecast(trips, args.output, tuple(args.years))


@command(
    "stream",
    option("job", "what to keep", choices=TRIP_STREAMS),
    INPUT,
    OUTPUT,
    _TRIGGER_INTERVAL,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the trip files added since the last run."""
    job = TRIP_STREAMS[args.job](spark, args.output)
    _run_stream(job, stream_trips(spark, args.input), args.every)


@command(
    "score",
    option("--model", "a stored forest", required=True),
    INPUT,
    OUTPUT,
    _TRIGGER_INTERVAL,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the archive files added since the last run using a saved random forest."""
    job = DemandScoringJob(spark, args.output, DemandForest.load(spark, args.model))
    _run_stream(job, stream_table(spark, args.input, "demand_archive"), args.every)


@command(
    "export",
    option(
        "job",
        "whose result the input is",
        choices=["backfill", "add-counts", *TRIP_STREAMS],
    ),
    INPUT,
    OUTPUT,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the current result of an incremental or streaming job to plain Parquet."""
    if args.job == "backfill":
        result = backfill.open_demand_table(spark, args.input).read()
    elif args.job == "add-counts":
        result = CellCountTable(spark, args.input).read()
    else:
        result = TRIP_STREAMS[args.job](spark, args.input).result()
    if not result.inputFiles():
        raise FileNotFoundError(f"{args.input} holds no rows of {args.job}")
    result.write.parquet(args.output)


@command(
    "query",
    option("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    INPUT,
    option(
        "--output", "write the result here as Parquet instead of showing its first rows"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run any named query."""
    result = all_queries()[args.name].run(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args.name, result)
