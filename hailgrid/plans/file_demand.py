"""Build one demand table per trip file, regardless of its file name.

Pickups and dropoffs are validated independently. Each input file gets a
``file_path=<escaped name>/`` partition of CSV with headers, sorted by ``tf`` descending. All files
are processed in one job, with large files split across tasks.
"""

import os
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    parse_url,
    replace,
    substring,
    url_decode,
)

from hailgrid.operators import deliveries, demand
from hailgrid.operators.demand import DemandSettings
from hailgrid.plans.reports import DemandOutput
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.snapshots import checkpoint
from hailgrid.sources.demand_csv import DemandPartitions
from hailgrid.sources.tables import TRIP_FIELDS
from hailgrid.sources.trip_csv import CsvFiles

ENDPOINT_SETTINGS = DemandSettings(validate="endpoint")
PER_FILE = ("file_path",)


def write_file_demand(
    files: CsvFiles,
    input_paths: DataFrame,
    output_dir: str,
    settings: DemandSettings = ENDPOINT_SETTINGS,
) -> DemandOutput:
    """Write demand for each readable file, failing fast if any of their partitions already exists.

    The ``skipped_files`` report explains why each remaining ``file_path`` in ``input_paths`` was skipped.
    """
    output = DemandPartitions(input_paths.sparkSession, output_dir, "file_path")
    unreadable = deliveries.unreadable_files(files)
    with_header = files.headers.dropna().select("file_path")
    readable_paths = [
        row.file_path
        for row in with_header.join(unreadable, "file_path", "left_anti").collect()
    ]
    output.check_unwritten(readable_paths)
    trips = deliveries.parse_lines(files).select("file_path", "fleet", *TRIP_FIELDS)
    demand_df = checkpoint(demand.demand_table(trips, settings, PER_FILE))
    output.write(demand_df, readable_paths, demand.demand_sort_order())

    skip_reason = concat(lit("lacks "), array_join("missing_columns", ", ")).alias(
        "reason"
    )
    without_header = input_paths.subtract(with_header).withColumn(
        "reason", lit("has no header")
    )
    skipped = unreadable.select("file_path", skip_reason).union(without_header)
    return DemandOutput(output.read(readable_paths)).with_report(
        skipped, output_dir, "skipped_files"
    )


def run_file_demand(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    settings: DemandSettings = ENDPOINT_SETTINGS,
) -> DemandOutput:
    """Write per-file demand for plain or gzipped files, given as paths, globs or directories.

    Each partition is named after its file's path relative to the deepest common parent directory.
    """
    files = CsvFiles.from_paths(spark, paths)
    matched_paths = [urlsplit(uri).path for uri in files.lines.inputFiles()]
    if not matched_paths:
        raise FileNotFoundError(f"there are no files at {', '.join(paths)}")
    prefix_len = os.path.commonprefix(matched_paths).rfind("/") + 1
    encoded_path = substring(
        parse_url("file_path", lit("PATH")), prefix_len + 1, 2**31 - 1
    )
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_files = CsvFiles(
        *(
            df.withColumn("file_path", relative_path)
            for df in (files.headers, files.lines)
        )
    )
    input_paths = create_small_df(
        spark,
        ([unquote(path[prefix_len:])] for path in matched_paths),
        "file_path string",
    )
    return write_file_demand(relative_files, input_paths, output_dir, settings)
