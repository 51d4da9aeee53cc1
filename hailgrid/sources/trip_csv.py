"""Read CSV files with per-file headers and extract the fleet and month from their names.

Trip files are named ``<fleet>_tripdata_<yyyy-MM>.csv``. Any file may also be gzip-compressed, with
an additional ``.gz`` suffix.
"""

from __future__ import annotations

import io
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    trim,
    udf,
)

from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot

_MONTH_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])"


def check_month(month: str) -> str:
    """Validate that ``month`` is in ``yyyy-MM`` format and return it."""
    if not re.fullmatch(_MONTH_PATTERN, month):
        raise ValueError(f"a month is spelled yyyy-MM, not {month!r}")
    return month


def extract_file_month() -> Column:
    """Extract the ``yyyy-MM`` before the final ``.csv[.gz]`` of ``file_path``; null if absent."""
    return nullif(
        regexp_extract("file_path", rf"({_MONTH_PATTERN})\.csv(\.gz)?\z", 1), lit("")
    )


def extract_file_fleet() -> Column:
    """Extract the file name prefix before ``_tripdata`` from ``file_path``; null if absent."""
    return nullif(regexp_extract("file_path", r"([^/]*)_tripdata[^/]*\z", 1), lit(""))


def list_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list the ``file_path`` of each non-empty file whose name matches ``pattern``."""
    files_df = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.where("length > 0").select("_metadata.file_path")


def _with_file_and_split(text_df: DataFrame) -> DataFrame:
    """Add each line's file path, split offset and a ``row_id`` consecutive within its split."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Return ``file_path, line_no, line_text``, using per-split counts to avoid shuffling lines."""
    # Checkpoint because a re-read could split the files differently, e.g. after executor loss.
    lines_df = checkpoint(_with_file_and_split(text_df))
    split_key = ["file_path", "split_start"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = lines_df.groupBy(*split_key).agg(
        (running_count - F.max("row_id")).alias("shift")
    )
    return join_lookup(lines_df, create_snapshot(offsets_df), split_key).select(
        "file_path", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def _read_headers(files_df: DataFrame, text_df: DataFrame) -> DataFrame:
    """Return ``file_path, header`` by reading only the first line of each file on the executors.

    Falls back to scanning ``text_df`` if the file system is accessible only through Spark.
    """

    @udf("string", useArrow=True)
    def read_first_line(uri: str):
        try:
            file_system, path = FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
            stream = file_system.open_input_stream(path)
            with io.TextIOWrapper(stream, "utf-8-sig", "replace") as file:
                return file.readline().removesuffix("\n")
        except (OSError, ArrowException):
            return None

    headers = files_df.withColumn("header", read_first_line("file_path"))
    headers = create_snapshot(headers, unreached=count_if(isnull("header")))
    if not headers.totals["unreached"]:
        return headers.rows
    first_splits = (
        _with_file_and_split(text_df).where("split_start = 0").groupBy("file_path")
    )
    return checkpoint(first_splits.agg(min_by("line_text", "row_id").alias("header")))


@dataclass(frozen=True)
class CsvFiles:
    """A collection of CSV files as unparsed text.

    Attributes:
        headers: ``file_path, header``, one row per non-empty file, materialized once.
        lines: ``file_path, line_no, line_text`` for the data lines. May include header lines.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> CsvFiles:
        """Build from a DataFrame with one row per file line."""
        first_lines_df = lines_df.where(col("line_no") == 1)
        headers_df = first_lines_df.select(
            "file_path", col("line_text").alias("header")
        )
        return cls(checkpoint(headers_df), lines_df.where(col("line_no") > 1))

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        pattern: str = "*",
        numbered: bool = False,
    ) -> CsvFiles:
        """Recursively read files whose names match ``pattern`` from the given paths or globs.

        Large files are split and read in parallel. Numbering their lines requires checkpointing
        the text, so ``line_no`` is null unless ``numbered`` is set.
        """
        text_df = spark.read.text(
            list(paths), pathGlobFilter=pattern, recursiveFileLookup=True
        )
        if numbered:
            return cls.from_lines(_with_line_numbers(text_df))
        null_line_no = lit(None).cast("long").alias("line_no")
        lines_df = _with_file_and_split(text_df).select(
            "file_path", null_line_no, "line_text"
        )
        return cls(_read_headers(list_files(spark, paths, pattern), text_df), lines_df)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        months: Sequence[str] | None = None,
        fleets: Sequence[str] | None = None,
        numbered: bool = False,
    ) -> CsvFiles:
        """Read CSV files under ``root``, opening only those for the requested months and fleets."""
        prefix = "*" if fleets is None else "{" + ",".join(fleets) + "}_tripdata_"
        month_glob = (
            "*" if months is None else "{" + ",".join(map(check_month, months)) + "}"
        )
        return cls.from_paths(
            spark, [root], f"{prefix}{month_glob}.{{csv,csv.gz}}", numbered
        )

    def months(self) -> list[str]:
        """Return the sorted distinct months from the names of files that have a header."""
        months_df = (
            self.headers.select(extract_file_month().alias("month")).dropna().distinct()
        )
        return sorted(row.month for row in months_df.collect())

    def where(self, condition: Column) -> CsvFiles:
        """Filter the files by a condition on ``file_path``."""
        return CsvFiles(self.headers.where(condition), self.lines.where(condition))

    def data_lines(self, file_metadata: Snapshot, how: str) -> DataFrame:
        """Join lines to their file's metadata, dropping blank lines and header lines."""
        text = col("line_text")
        df = join_lookup(
            self.lines.where(trim(text) != ""), file_metadata, ["file_path"], how
        )
        return df.where(~text.eqNullSafe(col("header")))
