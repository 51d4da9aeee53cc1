"""All queries by name, for the command line and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "trips",
    "demand",
    "cells",
    "search",
    "series",
    "maps",
    "flows",
    "forecast",
    "streams",
)


@dataclass(frozen=True)
class Query:
    """A query, with the DuckDB statement of its result where SQL can state it."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """The public functions of each topic's module, each with the SQL constant of the same name."""
    queries = {}
    for topic in TOPICS:
        module, statements = (
            import_module(f"{__package__}.{topic}{end}") for end in ("", "_sql")
        )
        for name, run in vars(module).items():
            if (
                inspect.isfunction(run)
                and run.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = Query(run, getattr(statements, name.upper(), None))
    return queries
