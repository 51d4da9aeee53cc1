"""Shared command-line options and helpers that convert them to job settings."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from typing import Any

from hailgrid.models.forest import RANK_FOREST, ForestSettings
from hailgrid.operators.demand import DEFAULTS, DemandSettings
from hailgrid.operators.trips import ServiceArea
from hailgrid.sources.trip_csv import check_month

Option = Callable[[ArgumentParser], object]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a reusable option as a function that adds the argument to a parser."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def month_option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define an option that accepts months in ``YYYY-MM`` format."""
    return option(name, help_text, type=check_month, metavar="YYYY-MM", **kwargs)


INPUT = option("--input", "the folder that holds the input", required=True)
OUTPUT = option("--output", "the folder to write to", required=True)
MONTHS = month_option("--months", "the file months to run (default: all)", nargs="+")
FORMAT = option(
    "--format",
    "whether the input is Parquet tables (the default) or headed CSV files",
    choices=("tables", "csv"),
    default="tables",
)

DEMAND = (
    option(
        "--validate", "drop whole trips or only bad ends", choices=("trip", "endpoint")
    ),
    option(
        "--precision",
        f"characters in a geohash (default: {DEFAULTS.precision})",
        type=int,
    ),
    option(
        "--horizon",
        f"count dropoffs below tf + this (default: {DEFAULTS.horizon})",
        type=int,
    ),
    option(
        "--dropoffs",
        "count hours with a dropoff, or sum them",
        choices=("hours", "sum"),
    ),
    option(
        "--area",
        "the service area's edges",
        type=float,
        nargs=4,
        metavar=("S", "N", "W", "E"),
    ),
)
FOREST = (
    option(
        "--target",
        "predict frequency ranks or pickup counts",
        choices=("rank", "count"),
    ),
    option(
        "--n-trees", f"trees in the forest (default: {RANK_FOREST.n_trees})", type=int
    ),
    option(
        "--max-depth", f"depth of a tree (default: {RANK_FOREST.max_depth})", type=int
    ),
    option("--seed", f"the random seed (default: {RANK_FOREST.seed})", type=int),
)
TRUE_DATES = option(
    "--true-dates",
    "tf is plain hours since 1970, with no yearly cycle, and holidays follow the calendar",
    action="store_true",
)


def _settings_overrides(
    args: Namespace, settings: DemandSettings | ForestSettings
) -> dict[str, Any]:
    """Return the supplied arguments whose names match a field of ``settings``."""
    values = {field.name: getattr(args, field.name, None) for field in fields(settings)}
    return {name: value for name, value in values.items() if value is not None}


def demand_settings(
    args: Namespace, defaults: DemandSettings = DEFAULTS
) -> DemandSettings:
    """Return a job's demand settings with command-line overrides applied."""
    overrides = _settings_overrides(args, defaults)
    if args.area:
        overrides["area"] = ServiceArea(*args.area)
    if args.true_dates:
        overrides["cycle"] = None
    return replace(defaults, **overrides)


def forest_settings(args: Namespace) -> ForestSettings:
    """Return the default random forest settings with command-line overrides applied."""
    return replace(RANK_FOREST, **_settings_overrides(args, RANK_FOREST))
