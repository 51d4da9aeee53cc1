"""Validation, endpoint extraction and data quality checks for canonical trips."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from hailgrid.functions import clock
from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    GridCell,
    cell_id_at,
    precision_bits,
)
from hailgrid.sources.tables import TRIP_FIELDS

ENDPOINTS = ("pickup", "dropoff")
ENDPOINT_FIELDS = ("ts", "lat", "lon")
OK = "ok"


@dataclass(frozen=True)
class ServiceArea:
    """Bounding box with exclusive bounds. Positions outside it are treated as meter errors."""

    south: float = 35.0
    north: float = 50.0
    west: float = -80.0
    east: float = -50.0

    def __post_init__(self) -> None:
        if not (
            -90 <= self.south < self.north <= 90
            and -180 <= self.west < self.east <= 180
        ):
            raise ValueError(f"{self} is not a box on the globe")

    def holds(self, prefix: str = "") -> Column:
        """Check whether ``<prefix>lat, <prefix>lon`` is in bounds: false for NaN, null for null."""
        lat = col(f"{prefix}lat")
        lon = col(f"{prefix}lon")
        return (
            (lat > self.south)
            & (lat < self.north)
            & (lon > self.west)
            & (lon < self.east)
        )


SERVICE_AREA = ServiceArea()


def endpoint_is_complete(prefix: str = "") -> Column:
    """Check whether an endpoint's timestamp and both coordinates are non-null."""
    has_ts, has_lat, has_lon = (
        col(prefix + name).isNotNull() for name in ENDPOINT_FIELDS
    )
    return has_ts & has_lat & has_lon


def endpoint_is_valid(prefix: str = "", area: ServiceArea = SERVICE_AREA) -> Column:
    """Check whether an endpoint is complete and inside the service area. Never returns null."""
    return endpoint_is_complete(prefix) & area.holds(prefix)


def trip_is_complete() -> Column:
    """Check whether all six trip fields are non-null."""
    return endpoint_is_complete("pickup_") & endpoint_is_complete("dropoff_")


def trip_is_in_area(area: ServiceArea = SERVICE_AREA) -> Column:
    """Check whether both endpoints of a trip are inside the service area."""
    return area.holds("pickup_") & area.holds("dropoff_")


def trip_status(area: ServiceArea = SERVICE_AREA) -> Column:
    """Return the first matching status: ``missing_field``, ``out_of_box`` or ``ok``."""
    return (
        when(~trip_is_complete(), "missing_field")
        .when(~trip_is_in_area(area), "out_of_box")
        .otherwise(OK)
    )


def duration_seconds() -> Column:
    """Return dropoff time minus pickup time, each truncated to whole seconds."""
    return clock.epoch_second(col("dropoff_ts")) - clock.epoch_second(col("pickup_ts"))


def endpoint_cell_id(endpoint: str, precision: int) -> Column:
    """Return the cell id of a trip's ``pickup`` or ``dropoff``."""
    return cell_id_at(f"{endpoint}_lat", f"{endpoint}_lon", precision)


def endpoint_type() -> Column:
    """Label a row from :func:`explode_endpoints` as ``pickup`` or ``dropoff``."""
    return when(col("is_pickup"), "pickup").otherwise("dropoff").alias("kind")


def count_endpoints() -> tuple[Column, Column]:
    """Return ``pickups`` and ``dropoffs`` count aggregates for :func:`explode_endpoints` rows."""
    is_pickup = col("is_pickup")
    return count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")


def sum_endpoint_counts() -> tuple[Column, Column]:
    """Return aggregates that sum existing ``pickups`` and ``dropoffs`` counts."""
    return F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")


def valid_trips(trips: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Return trips with two valid endpoints.

    Any date is accepted, and a dropoff may precede its pickup.
    """
    return trips.where(trip_is_complete() & trip_is_in_area(area))


def explode_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into two ``is_pickup, ts, lat, lon`` rows in a single scan.

    Other columns are preserved.
    """
    is_pickup = col("is_pickup")
    endpoint_cols = {
        name: when(is_pickup, col(f"pickup_{name}")).otherwise(col(f"dropoff_{name}"))
        for name in ENDPOINT_FIELDS
    }
    exploded = trips.withColumn("is_pickup", explode(lit([True, False])))
    return exploded.withColumns(endpoint_cols).drop(*TRIP_FIELDS)


def good_ends(trips: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Return the valid endpoints of unvalidated trips, checking each endpoint independently."""
    return explode_endpoints(trips).where(endpoint_is_valid(area=area))


def with_hour_and_cell(
    endpoints: DataFrame, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Add each endpoint's hour bucket ``tf`` and geohash ``cell``."""
    cell = GridCell.at(col("lat"), col("lon"), precision_bits(precision))
    return endpoints.withColumns(
        {"tf": clock.hour_bucket(col("ts")), "cell": cell.geohash}
    )


def filter_by_file_month(trips: DataFrame, months: Iterable[str]) -> DataFrame:
    """Return trips whose ``file_month`` is in ``months``."""
    return trips.where(col("file_month").isin(list(months)))


def file_months(trips: DataFrame) -> list[str]:
    """Collect the distinct ``file_month`` values (at most twelve per year) in ascending order."""
    return sorted(
        row.file_month for row in trips.select("file_month").distinct().collect()
    )


def quality_report(trips: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Compute data quality metrics per ``fleet`` and ``file_month``.

    Counts rejected trips, trips with only one valid endpoint, and anomalies that pass validation.
    """
    pickup_is_valid, dropoff_is_valid = (
        endpoint_is_valid(f"{endpoint}_", area) for endpoint in ENDPOINTS
    )
    flagged = trips.withColumns(
        {
            "present": trip_is_complete(),
            "good_ends": pickup_is_valid.cast("int") + dropoff_is_valid.cast("int"),
        }
    )
    is_complete = col("present")
    is_valid = col("good_ends") == 2
    month_mismatch = clock.year_month(col("pickup_ts")) != col("file_month")
    return flagged.groupBy("fleet", "file_month").agg(
        count("*").alias("n_rows"),
        count_if(~is_complete).alias("n_missing"),
        count_if(is_complete & ~is_valid).alias("n_out_of_box"),
        count_if(is_valid).alias("n_valid"),
        count_if(col("good_ends") == 1).alias("n_one_good_end"),
        count_if(is_valid & (col("dropoff_ts") < col("pickup_ts"))).alias("n_reversed"),
        count_if(is_valid & month_mismatch).alias("n_other_month"),
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return trips duplicated on all six fields, with their count and first and last file month."""
    counts = trips.groupBy(*TRIP_FIELDS).agg(
        count("*").alias("copies"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )
    return counts.where(col("copies") > 1)
