"""Parse raw CSV files into canonical trips and report on their schemas.

Each header is parsed once and joined to its file's lines, so one job handles files with different
column orders and a large file never has to be processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    bit_and,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from hailgrid.functions import csv_text
from hailgrid.operators.trips import SERVICE_AREA, ServiceArea, trip_status
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.tables import LAYOUTS, TIME_FIELDS, TRIP_FIELDS, TripLayout
from hailgrid.sources.trip_csv import CsvFiles, extract_file_fleet, extract_file_month

UNKNOWN_LAYOUT = "unknown_layout"

_LAYOUT_PREFIX_PATTERN = "|".join(
    rf"\A{layout.time_prefix}" for layout in LAYOUTS if layout.time_prefix
)

# Bit flags for the types a value is compatible with. A column's mask is the bitwise AND of its
# values' masks, and an empty value is compatible with every type.
_TYPE_BITS = {"empty": 1, "integer": 2, "double": 4, "timestamp": 8}
_ANY_TYPE = sum(_TYPE_BITS.values())


def _with_normalized_names(headers: DataFrame) -> DataFrame:
    """Add header ``names`` (case-normalized, trimmed, prefixes removed) and ``missing_columns``."""
    header_names = csv_text.header_names(col("header"))
    names = transform(
        header_names, lambda name: regexp_replace(name, _LAYOUT_PREFIX_PATTERN, "")
    )
    missing = array_except(lit(list(TRIP_FIELDS.values())), "names")
    return headers.withColumn("names", names).withColumn("missing_columns", missing)


def has_layout(layout: TripLayout) -> Column:
    """Check whether ``header`` contains the layout's pickup timestamp column."""
    names = csv_text.header_names(col("header"))
    return coalesce(array_contains(names, layout.source_name("pickup_ts")), lit(False))


def unreadable_files(files: CsvFiles) -> DataFrame:
    """Return ``file_path, missing_columns`` for files whose header lacks a required column."""
    missing = _with_normalized_names(files.headers).select(
        "file_path", "missing_columns"
    )
    return missing.where(size("missing_columns") > 0)


def parse_lines(files: CsvFiles, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Parse each data line into six trip fields, plus ``fleet``, ``file_month`` and ``status``.

    Columns are resolved by name, using the first occurrence of a duplicate name. Missing or
    malformed values become null. The status is ``unknown_layout`` if the header is missing or
    lacks a required column; otherwise it is the trip's validation status.
    """
    indices = [
        array_position("names", name).cast("int") - 1 for name in TRIP_FIELDS.values()
    ]
    file_info = _with_normalized_names(files.headers).select(
        "file_path",
        "header",
        extract_file_fleet().alias("fleet"),
        extract_file_month().alias("file_month"),
        when(size("missing_columns") == 0, array(*indices)).alias("places"),
    )
    lines = files.data_lines(create_snapshot(file_info), "left")
    raw_cols = {
        name: csv_text.field_value(get("fields", col("places")[i]))
        for i, name in enumerate(TRIP_FIELDS)
    }
    typed_cols = {
        name: (csv_text.to_time if name in TIME_FIELDS else csv_text.to_number)(
            col(name)
        )
        for name in TRIP_FIELDS
    }
    tokenized = lines.withColumn("fields", csv_text.split_fields(col("line_text")))
    parsed = with_columns_no_pushdown(tokenized.withColumns(raw_cols), typed_cols)
    metadata_cols = ["file_path", "line_no", "line_text", "fleet", "file_month"]
    status = when(col("places").isNull(), UNKNOWN_LAYOUT).otherwise(trip_status(area))
    return parsed.select(*metadata_cols, *TRIP_FIELDS, status.alias("status"))


def canonical_trips(files: CsvFiles) -> DataFrame:
    """Return all trips, unvalidated. A fleet or month missing from the file name is null."""
    return parse_lines(files).select("fleet", "file_month", *TRIP_FIELDS)


def _compatible_type_mask(value: Column) -> Column:
    return (
        when(value.isNull() | (value == ""), _ANY_TYPE)
        .when(csv_text.is_integer(value), _TYPE_BITS["integer"] | _TYPE_BITS["double"])
        .when(csv_text.is_decimal(value), _TYPE_BITS["double"])
        .when(csv_text.to_time(value).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _infer_type(type_mask: Column) -> Column:
    candidates = (
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def schema_report(files: CsvFiles) -> DataFrame:
    """Report the populated and missing value counts and the inferred type per file and column."""
    # Every value is grouped by file, and a numeric ID is a much cheaper grouping key than a path.
    file_info = create_snapshot(
        files.headers.where(col("header") != "")
        .withColumn("names", csv_text.split_fields(col("header")))
        .withColumn("file_no", monotonically_increasing_id())
    )
    col_counts = file_info.select(
        "file_path", "file_no", "header", size("names").alias("width")
    )
    col_stats = (
        files.data_lines(col_counts, "inner")
        .withColumn("fields", csv_text.split_fields(col("line_text")))
        .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
        .withColumn("value", csv_text.field_value(get("fields", col("place"))))
        .withColumn("fits", _compatible_type_mask(col("value")))
        .groupBy("file_no", "place")
        .agg(
            count_if(col("fits") != _ANY_TYPE).alias("n_values"),
            count_if(col("fits") == _ANY_TYPE).alias("n_missing"),
            bit_and("fits").alias("fits"),
        )
    )
    return (
        file_info.rows.select(
            "file_path", "file_no", posexplode("names").alias("place", "name")
        )
        .join(col_stats, ["file_no", "place"], "left")
        .fillna({"n_values": 0, "n_missing": 0, "fits": _ANY_TYPE})
        .select(
            "file_path",
            (col("place") + 1).alias("column_no"),
            csv_text.unquote(col("name")).alias("column_name"),
            "n_values",
            "n_missing",
            _infer_type(col("fits")).alias("inferred_type"),
        )
    )
