"""An optimizer barrier that prevents expensive expressions from being duplicated in a plan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but place them last and evaluate them once per row.

    Catalyst pushes a filter below a projection by inlining the definition of every column it
    references. Across several projections, this duplicates parsing or bit arithmetic until the
    generated code no longer compiles. Filters on a generator's output cannot be pushed down, so
    the columns are passed through a generator that yields exactly one row.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )
