"""Fingerprints for detecting whether a job's input has changed since a previous run."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64


def fingerprint(columns: Iterable[str]) -> Column:
    """Return an aggregate expression that fingerprints the columns, independent of row order."""
    # Spark's hash functions skip nulls, so hash a null flag after each value.
    row_hash = xxhash64(
        *(expr for name in columns for expr in (col(name), isnull(name)))
    )
    # Sum the hashes because duplicate rows would cancel out under XOR.
    return concat_ws(" rows, ", count("*"), F.sum(row_hash.cast("decimal(20, 0)")))


def fingerprint_rows(df: DataFrame) -> str:
    """Fingerprint an entire DataFrame in a single scan."""
    return df.agg(fingerprint(df.columns)).first()[0]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint all files under ``paths`` by name, size and mtime, without opening them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return fingerprint_rows(
        files_df.select("_metadata.file_name", "length", "modificationTime")
    )
