"""Read and write demand data as CSV with headers, partitioned by month, year or source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_position,
    col,
    get,
    lit,
    size,
    transform,
)

from hailgrid.functions import csv_text
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.files import SharedPath, without_wildcards
from hailgrid.sources.trip_csv import CsvFiles

_COLUMN_TYPES = {
    "tf": "bigint",
    "lat": "float",
    "lon": "float",
    "d_cnt": "bigint",
    "p_cnt": "int",
}
DEMAND_COLUMNS = tuple(_COLUMN_TYPES)
DEMAND_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())


def find_files_missing_columns(files: CsvFiles) -> DataFrame:
    """Return ``file_path, missing_columns`` for files whose header is missing a demand column."""
    missing_cols = array_except(
        lit(list(DEMAND_COLUMNS)), csv_text.header_names(col("header"))
    )
    missing_cols_df = files.headers.select(
        "file_path", missing_cols.alias("missing_columns")
    )
    return missing_cols_df.where(size("missing_columns") > 0)


def parse_demand(files: CsvFiles) -> DataFrame:
    """Parse demand rows, with their ``file_path``, from files that have all demand columns.

    Columns are resolved by name from each file's header, and extra columns are ignored. Header
    lines are skipped, including those repeated inside concatenated files. Unparseable values
    become null.
    """
    required_cols = lit(list(DEMAND_COLUMNS))
    header_cols = csv_text.header_names(col("header"))
    col_indices = transform(
        required_cols, lambda name: array_position(header_cols, name) - 1
    )
    headers_df = files.headers.withColumn("places", col_indices.cast("array<int>"))
    lines_df = files.data_lines(
        create_snapshot(headers_df.where(array_min("places") >= 0)), "inner"
    )
    parsed_cols = {
        name: csv_text.field_value(get("fields", col("places")[i])).try_cast(dtype)
        for i, (name, dtype) in enumerate(_COLUMN_TYPES.items())
    }
    fields_df = lines_df.withColumn("fields", csv_text.split_fields(col("line_text")))
    return with_columns_no_pushdown(fields_df, parsed_cols).select(
        "file_path", *DEMAND_COLUMNS
    )


def read_demand_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read demand CSV files or directories, raising ``ValueError`` if a file lacks a column."""
    files = CsvFiles.from_paths(spark, [paths] if isinstance(paths, str) else paths)
    if invalid_file := find_files_missing_columns(files).first():
        raise ValueError(
            f"{invalid_file.file_path} has no column {', '.join(invalid_file.missing_columns)}"
        )
    return parse_demand(files).drop("file_path")


class DemandPartitions:
    """A demand dataset partitioned as ``<root>/<period column>=<value>``.

    A partition becomes visible only once it is fully written, and is never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_col: str = "file_month",
        period_type: str = "string",
    ) -> None:
        self._root = SharedPath(spark, root)
        self._period = period_col
        self._schema = f"{period_col} {period_type}, {DEMAND_SCHEMA}"

    def periods(self) -> list[str]:
        """List the periods that have been written."""
        return list(self._root.partitions(self._period))

    def check_unwritten(self, periods: Sequence[str | int]) -> None:
        """Raise ``FileExistsError`` if any of the periods already has a partition."""
        existing_periods = sorted(set(map(str, periods)) & set(self.periods()))
        if existing_periods:
            raise FileExistsError(
                f"{self._root.uri} already has output for {', '.join(existing_periods)}"
            )

    def write(
        self,
        demand_df: DataFrame,
        periods: Sequence[str | int],
        order_by: Sequence[Column] = (),
    ) -> None:
        """Write all given periods in one parallel job. Empty periods get a header-only file.

        If ``order_by`` is given, each partition's rows are sorted when read in file name order.
        """
        self.check_unwritten(periods)
        period_col = col(self._period)
        output_df = demand_df.where(period_col.isin(list(periods))).select(
            period_col, *DEMAND_COLUMNS
        )
        if order_by:
            output_df = output_df.orderBy(self._period, *order_by)
        with self._root.staging() as staging_dir:
            output_df.write.partitionBy(self._period).csv(staging_dir.uri, header=True)
            for period in set(map(str, periods)) - set(
                staging_dir.partitions(self._period)
            ):
                header_only_file = (
                    staging_dir.partition(self._period, period) / "part-00000.csv"
                )
                header_only_file.write_text(",".join(DEMAND_COLUMNS) + "\n")
            for dir_name in staging_dir.partitions(self._period).values():
                (staging_dir / dir_name).move_to(self._root / dir_name)

    def read(self, periods: Sequence[str | int] | None = None) -> DataFrame:
        """Read the given periods (all by default), with the period column first."""
        spark = self._root.spark
        partition_dirs = self._root.partitions(self._period)
        selected_periods = partition_dirs if periods is None else map(str, periods)
        paths = [
            (self._root / partition_dirs[period]).uri for period in selected_periods
        ]
        if not paths:
            return create_small_df(spark, [], self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._root.uri)
        df = reader.csv(
            list(map(without_wildcards, paths)), header=True, enforceSchema=False
        )
        # Spark reads an empty partition value back as null.
        return df.select(self._period, *DEMAND_COLUMNS).fillna("", self._period)
