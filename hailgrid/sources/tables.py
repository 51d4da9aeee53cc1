"""Readers for the source Parquet tables, normalizing the three trip layouts to one schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hailgrid.sources.files import without_wildcards

# Maps the six canonical trip fields to their source column names, without the layout prefix.
TRIP_FIELDS = {
    "pickup_ts": "pickup_datetime",
    "dropoff_ts": "dropoff_datetime",
    "pickup_lat": "pickup_latitude",
    "pickup_lon": "pickup_longitude",
    "dropoff_lat": "dropoff_latitude",
    "dropoff_lon": "dropoff_longitude",
}
TIME_FIELDS = ("pickup_ts", "dropoff_ts")
FIELD_TYPES = {
    name: "timestamp_ntz" if name in TIME_FIELDS else "double" for name in TRIP_FIELDS
}
FIELDS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())
TRIP_SCHEMA = f"fleet string, file_month string, {FIELDS_SCHEMA}"

YELLOW_FLEET = "yellow"
GREEN_FLEET = "green"
FLEETS = (YELLOW_FLEET, GREEN_FLEET)


@dataclass(frozen=True)
class TripLayout:
    """Column naming for a fleet's source table. Only the timestamp columns' prefix varies."""

    table: str
    fleet: str
    time_prefix: str

    def source_name(self, field: str) -> str:
        """Return the source column name for a canonical field."""
        return (self.time_prefix if field in TIME_FIELDS else "") + TRIP_FIELDS[field]

    @property
    def schema(self) -> str:
        """The DDL schema used to read this layout's table."""
        fields = (
            f"{self.source_name(name)} {dtype}" for name, dtype in FIELD_TYPES.items()
        )
        return ", ".join(["file_month string", *fields])

    def normalize(self, df: DataFrame) -> DataFrame:
        """Map rows in this layout to the canonical trip schema."""
        fields = (f"{self.source_name(name)} AS {name}" for name in TRIP_FIELDS)
        return df.selectExpr(f"'{self.fleet}' AS fleet", "file_month", *fields)


YELLOW_2014 = TripLayout("yellow_trips_2014", YELLOW_FLEET, "")
YELLOW_2015 = TripLayout("yellow_trips_2015", YELLOW_FLEET, "tpep_")
GREEN = TripLayout("green_trips", GREEN_FLEET, "lpep_")
LAYOUTS = (YELLOW_2014, YELLOW_2015, GREEN)

SCHEMAS = {
    **{layout.table: layout.schema for layout in LAYOUTS},
    "trip_csv_lines": "file_path string, line_no bigint, line_text string",
    "demand_archive": (
        "file_year int, run_month int, tf bigint, lat float, lon float, d_cnt bigint, p_cnt int"
    ),
    "gps_points": "point_id bigint, lat double, lon double, remark string",
    "zkey_points": "record_id bigint, zkey bigint",
    "search_probes": "probe_id bigint, lat double, lon double, key_bits int",
    "area_cells": "area_id bigint, cell string",
    "taxi_stands": "stand_id bigint, stand_name string, lat double, lon double, radius_m int",
}

# Approximate limit on the bytes read per table in each micro-batch when processing a backlog.
BATCH_BYTES = 64 << 30


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source requires a directory unless the path is a glob; this one matches files too.
    escaped_dir = without_wildcards(data_dir)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_path(escaped_dir, f"{{{table}}}"))


def union_fleets(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union canonical trip DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def read_trips(
    spark: SparkSession, data_dir: str, layouts: Sequence[TripLayout] = LAYOUTS
) -> DataFrame:
    """Read the given trip tables into the canonical schema, without validation."""
    return union_fleets(
        layout.normalize(read_table(spark, data_dir, layout.table))
        for layout in layouts
    )


def stream_trips(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the three trip tables with their own schemas, then normalize and union them."""
    return union_fleets(
        layout.normalize(stream_table(spark, data_dir, layout.table, batch_bytes))
        for layout in LAYOUTS
    )
