"""Test helpers for building trips, writing small tables and overriding session settings."""

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hailgrid.runtime.session import create_small_df
from hailgrid.sources.tables import (
    GREEN,
    SCHEMAS,
    TRIP_SCHEMA,
    YELLOW_2014,
    YELLOW_2015,
    table_path,
)

Position = tuple[float | None, float | None]

# Three locations in the geohash cells dr5ru7, dr5x1n and dr5ryz.
TIMES_SQUARE = (40.758, -73.9855)
JFK = (40.6413, -73.7781)
LAGUARDIA = (40.7769, -73.874)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Trip(NamedTuple):
    fleet: str
    file_month: str
    pickup_ts: dt.datetime | None
    dropoff_ts: dt.datetime | None
    pickup_lat: float | None
    pickup_lon: float | None
    dropoff_lat: float | None
    dropoff_lon: float | None


def at(time: str | dt.datetime | None) -> dt.datetime | None:
    """Parse an ISO timestamp. For ``HH:MM`` or ``HH:MM:SS``, the date defaults to 2014-01-01."""
    if not isinstance(time, str):
        return time
    return dt.datetime.fromisoformat(time if "-" in time else f"2014-01-01 {time}")


def trip(
    pickup_ts: str | dt.datetime | None = "08:00",
    pickup: Position = TIMES_SQUARE,
    dropoff_ts: str | dt.datetime | None = "08:20",
    dropoff: Position = TIMES_SQUARE,
    fleet: str = "yellow",
    month: str = "2014-01",
) -> Trip:
    """Build a trip with valid defaults."""
    return Trip(fleet, month, at(pickup_ts), at(dropoff_ts), *pickup, *dropoff)


def make_trips_df(spark: SparkSession, trips: Iterable[Trip]) -> DataFrame:
    """Create a DataFrame of trips with the canonical schema."""
    return create_small_df(spark, trips, TRIP_SCHEMA)


def make_trip_tables(trips: Iterable[Trip]) -> dict[str, list[tuple]]:
    """Group trips into rows for the three source layouts, keyed by table name."""
    tables = {}
    for record in trips:
        yellow_layout = YELLOW_2014 if record.file_month < "2015" else YELLOW_2015
        layout = GREEN if record.fleet == GREEN.fleet else yellow_layout
        tables.setdefault(layout.table, []).append(record[1:])
    return tables


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Append one Parquet file to every table in ``data_dir``, empty if no rows are given for it."""
    for name, ddl in SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def write_file(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + line_end for line in lines), newline="")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a job crash."""


def stop(*_args: object, **_kwargs: object) -> None:
    """Raise ``Stop``. Patch this over any function to simulate a job crash at that call."""
    raise Stop
