"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    size,
    transform,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Repair invalid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nested_literal(value: Any, schema: str) -> Column:
    """Encode a nested Python value as a single JSON literal that the optimizer parses once.

    A projection directly over a local relation is evaluated before constant folding and would
    parse the value on every use. Only use large literals above a generator in the query plan,
    such as the one added by ``with_columns_no_pushdown``.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if reused or referenced in a loop."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without downstream filters recomputing it."""
    return inline(F.array(struct))


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` consecutive array elements."""

    def map_windows(array: Column) -> Column:
        first_items = F.slice(
            array, 1, greatest(size(array) - (window_size - 1), lit(0))
        )
        return transform(
            first_items,
            lambda first, i: func(
                first, *(array[i + k] for k in range(1, window_size))
            ),
        )

    return let(items, map_windows)
