"""Build the demand table: pickups per hour bucket and cell, with the cell's dropoff history.

A demand row is ``tf, lat, lon, d_cnt, p_cnt``. By default:

* ``p_cnt`` counts the pickups in hour bucket ``tf`` in the cell centered on ``lat, lon``.
* ``d_cnt`` counts the *hours*, not the trips, in which the cell had a dropoff, from the start of
  the run up to and including ``tf + 2``.
* Pickup hours with no such dropoff hour are excluded.

Joining every pickup hour of a cell to its dropoff hours would be quadratic. One aggregation and a
running count over each cell's hours give the same result, so the cost of even the busiest cell is
bounded by the number of hours in a run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    cell_id_at,
    cell_from_id,
    precision_bits,
)
from hailgrid.operators import trips as trip_ops
from hailgrid.operators.trips import SERVICE_AREA, ServiceArea
from hailgrid.sources.tables import GREEN_FLEET

MONTHLY = ("file_month",)
PREVIEW_ROWS = 30


@dataclass(frozen=True)
class DemandSettings:
    """Settings for aggregating trips into demand rows.

    Attributes:
        validate: ``trip`` drops a trip if either endpoint is invalid; ``endpoint`` drops only the
            invalid endpoint.
        precision: geohash length of a cell, in characters.
        cycle: hours after which ``tf`` wraps, or ``None`` for hours since the Unix epoch.
        horizon: dropoffs count if their ``tf`` is less than the pickup's ``tf + horizon``. Use 0
            to avoid leaking future data into a model.
        dropoffs: ``hours`` counts the hours that had a dropoff; ``sum`` counts the dropoffs.
        area: the service area that valid endpoints must fall within.
    """

    validate: Literal["trip", "endpoint"] = "trip"
    precision: int = DEMAND_PRECISION
    cycle: int | None = clock.HOURS_PER_CYCLE
    horizon: int = 3
    dropoffs: Literal["hours", "sum"] = "hours"
    area: ServiceArea = SERVICE_AREA

    def __post_init__(self) -> None:
        precision_bits(self.precision)
        if self.validate not in ("trip", "endpoint"):
            raise ValueError(
                f"validate must be 'trip' or 'endpoint', not {self.validate!r}"
            )
        if self.dropoffs not in ("hours", "sum"):
            raise ValueError(
                f"dropoffs must be 'hours' or 'sum', not {self.dropoffs!r}"
            )
        if self.cycle is not None and self.cycle < 1:
            raise ValueError(
                f"cycle must be a positive number of hours, not {self.cycle}"
            )


DEFAULTS = DemandSettings()


def prepare_endpoints(
    trips: DataFrame, settings: DemandSettings = DEFAULTS
) -> DataFrame:
    """Validate raw trips and add ``tf`` and ``cell_id`` to each remaining endpoint."""
    if settings.validate == "trip":
        endpoints = trip_ops.explode_endpoints(
            trip_ops.valid_trips(trips, settings.area)
        )
    else:
        endpoints = trip_ops.good_ends(trips, settings.area)
    return endpoints.withColumns(
        {
            "tf": clock.hour_bucket(col("ts"), settings.cycle),
            "cell_id": cell_id_at("lat", "lon", settings.precision),
        }
    )


def bucket_counts(
    trips: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Count ``pickups``, ``dropoffs`` and ``green_pickups`` in raw trips per run, ``tf`` and cell.

    The ``by`` columns identify a run; each run has an independent history.
    """
    is_green_pickup = col("is_pickup") & (col("fleet") == GREEN_FLEET)
    return (
        prepare_endpoints(trips, settings)
        .groupBy(*by, "tf", "cell_id")
        .agg(
            *trip_ops.count_endpoints(),
            count_if(is_green_pickup).alias("green_pickups"),
        )
    )


def endpoint_counts(
    trips: DataFrame,
    kind: Literal["pickup", "dropoff"],
    settings: DemandSettings = DEFAULTS,
    by: Sequence[str] = MONTHLY,
) -> DataFrame:
    """Count either ``pickups`` or ``dropoffs`` in raw trips per run, ``tf`` and cell."""
    endpoints = prepare_endpoints(trips, settings).where(
        col("is_pickup") == (kind == "pickup")
    )
    return endpoints.groupBy(*by, "tf", "cell_id").agg(count("*").alias(f"{kind}s"))


def _history_window(settings: DemandSettings, by: Sequence[str]) -> WindowSpec:
    """Return the window over a cell's dropoff history for each pickup hour.

    Uses a range frame because hours without activity have no row.
    """
    window = Window.partitionBy(*by, "cell_id").orderBy("tf")
    return window.rangeBetween(Window.unboundedPreceding, settings.horizon - 1)


def _dropoff_tf() -> Column:
    return when(col("dropoffs") > 0, col("tf"))


def _is_demand_row() -> Column:
    return (col("pickups") > 0) & (col("d_cnt") > 0)


def with_dropoff_history(
    counts: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Add ``d_cnt`` to every row of :func:`bucket_counts`."""
    measure = (
        count(_dropoff_tf()) if settings.dropoffs == "hours" else F.sum("dropoffs")
    )
    return counts.withColumn(
        "d_cnt", coalesce(measure.over(_history_window(settings, by)), lit(0))
    )


def matched_pickup_hours(history: DataFrame) -> DataFrame:
    """Filter :func:`with_dropoff_history` output to rows with both pickups and dropoff history."""
    return history.where(_is_demand_row())


def demand_rows(
    history: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Build demand rows from :func:`with_dropoff_history`, with cell centers as 32-bit floats."""
    cell = cell_from_id(settings.precision)
    return matched_pickup_hours(history).select(
        *by,
        "tf",
        cell.center_lat.cast("float").alias("lat"),
        cell.center_lon.cast("float").alias("lon"),
        "d_cnt",
        col("pickups").cast("int").alias("p_cnt"),
    )


def demand_table(
    trips: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Build demand rows from raw canonical trips in one scan and two shuffles of counts."""
    history = with_dropoff_history(bucket_counts(trips, settings, by), settings, by)
    return demand_rows(history, settings, by)


def dropoff_matches(
    counts: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Return each pickup hour with its matching dropoff hours, as a range instead of pairs.

    The range covers all of the cell's dropoff hours from ``first_dropoff_tf`` to
    ``last_dropoff_tf``.
    """
    window = _history_window(settings, by)
    ranges = counts.select(
        *by,
        "tf",
        "cell_id",
        "pickups",
        F.min(_dropoff_tf()).over(window).alias("first_dropoff_tf"),
        F.max(_dropoff_tf()).over(window).alias("last_dropoff_tf"),
        count(_dropoff_tf()).over(window).alias("dropoff_hours"),
        F.sum("dropoffs").over(window).alias("dropoffs"),
    )
    return ranges.where((col("pickups") > 0) & (col("dropoff_hours") > 0))


def unmatched_pickup_hours(
    counts: DataFrame, settings: DemandSettings = DEFAULTS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Return pickup hours excluded from demand because no dropoff precedes their horizon."""
    first_dropoff_tf = col("first_dropoff_tf")
    is_unmatched = first_dropoff_tf.isNull() | (
        first_dropoff_tf >= col("tf") + settings.horizon
    )
    cell_window = Window.partitionBy(*by, "cell_id")
    return (
        counts.withColumn("first_dropoff_tf", F.min(_dropoff_tf()).over(cell_window))
        .where((col("pickups") > 0) & is_unmatched)
        .select(*by, "tf", "cell_id", col("pickups").alias("p_cnt"), first_dropoff_tf)
    )


def stage_counts(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's rows at every pipeline stage, from :func:`with_dropoff_history` output.

    ``joined_pairs`` is the sum of ``d_cnt``: by default, the number of matching (pickup hour,
    dropoff hour) pairs. Runs without valid trips get zero counts.
    """
    has_pickups = col("pickups") > 0
    counts = history.groupBy(*runs.columns).agg(
        F.sum(col("pickups") - col("green_pickups")).alias("clean_yellow"),
        F.sum("green_pickups").alias("clean_green"),
        F.sum("pickups").alias("pooled"),
        count_if(has_pickups).alias("pickup_groups"),
        count(_dropoff_tf()).alias("dropoff_groups"),
        F.sum(when(has_pickups, col("d_cnt"))).alias("joined_pairs"),
        count_if(_is_demand_row()).alias("demand_rows"),
    )
    return runs.join(counts, runs.columns, "left").fillna(0)


def demand_sort_order() -> list[Column]:
    """Return the demand sort order: ``tf`` descending, with ``lat, lon`` as tie-breakers."""
    return [desc("tf"), asc("lat"), asc("lon")]


def latest_rows(
    demand: DataFrame, n_rows: int = PREVIEW_ROWS, by: Sequence[str] = MONTHLY
) -> DataFrame:
    """Return each run's top ``n_rows`` in demand sort order, with a 1-based ``row_no``.

    Spark limits every partition to ``n_rows`` per run before the shuffle.
    """
    row_no = row_number().over(Window.partitionBy(*by).orderBy(*demand_sort_order()))
    ranked = demand.select(*by, row_no.alias("row_no"), *demand.drop(*by).columns)
    return ranked.where(col("row_no") <= n_rows)
