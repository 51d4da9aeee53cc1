"""Test helpers for comparing DataFrames with DuckDB results over the same tables."""

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hailgrid.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(str(data_dir), table))
            if table in statement:
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics omit NaN. By default DuckDB trusts them and skips its filters.
                source = f"read_parquet('{files}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM {source}")
        return pa.table(connection.sql(statement))


def _type_name(column: pa.DataType) -> str:
    return f"list<{column.value_type}>" if pa.types.is_list(column) else str(column)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, doubles last, so that floating-point error can't change the order."""
    exact_cols, double_cols = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(column.type):
            # Adding zero normalizes -0.0 to 0.0.
            serialized = [
                repr([item + 0.0 for item in value]) for value in column.to_pylist()
            ]
            exact_cols[name] = pa.array(serialized, pa.string())
        else:
            (double_cols if pa.types.is_float64(column.type) else exact_cols)[
                name
            ] = column
    keys = pa.table(exact_cols | double_cols)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif actual_col.to_pylist() != expected_col.to_pylist():
            row_idx = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Recursively list file modification times in nanoseconds, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    # Long sessions soon evict skipped stages. They processed no records, so omitting them is safe.
    return [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]


def records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total input records across its stages."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def records_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )
