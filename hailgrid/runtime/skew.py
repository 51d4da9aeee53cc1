"""Joins, windows and running totals that keep tasks balanced on skewed data."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hailgrid.runtime.snapshots import Snapshot, create_snapshot

# Maximum measured size, in bytes, of a lookup table that can be broadcast.
BROADCAST_BYTES_KEY = "spark.hailgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Row count at which a key is considered hot and is spread across multiple tasks.
HOT_KEY_ROWS_KEY = "spark.hailgrid.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000

# The hot key list is capped at this value or the shuffle partition count, whichever is larger.
_MIN_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Unlike a join, a window buffers all rows for a key. This many rows take a few megabytes.
PREAGGREGATE_THRESHOLD_ROWS = 100_000

# Buckets are hash-partitioned, so each task needs several for the load to be even.
_BUCKETS_PER_TASK = 5
_MIN_ROWS_PER_BUCKET = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(lookup: Snapshot) -> bool:
    """Return whether the snapshot's measured size is within the broadcast threshold."""
    max_bytes = lookup.rows.sparkSession.conf.get(
        BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return lookup.n_bytes <= int(max_bytes)


def find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the values of a bigint key that have too many rows for a single task.

    Keys are detected by sampling, which affects only partitioning, never the result. The list is
    capped, but long enough that any key beyond the cap has fewer rows than the average task.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_KEY, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        df.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_keys_df = counts_df.where(col("count") >= fraction * threshold).orderBy(
        desc("count")
    )
    return [
        row.key
        for row in hot_keys_df.take(
            max(_MIN_HOT_KEYS, get_shuffle_partitions(df.sparkSession))
        )
    ]


def hash_join_key(fact_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join columns to the bigint that identifies hot keys in a salted join.

    Columns are cast to the fact table's types so that both sides hash consistently.
    """
    return xxhash64(*(col(name).try_cast(dict(fact_df.dtypes)[name]) for name in on))


def _with_salt(
    df: DataFrame, is_hot: Column, is_other_hot: Column, across: bool
) -> DataFrame:
    """Add a ``_salt`` column to one side of a join, replicating rows where needed.

    A row gets one hashed salt if its key is hot on this side, every salt if it is hot on the other
    side, and salt 0 otherwise. For keys that are hot on both sides, the salts form a square grid.
    Each record is replicated along one grid row if ``across`` is true, or one grid column if not,
    so that every pair of records matches exactly once.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    grid_size = math.isqrt(n_salts - 1) + 1
    # Hashing the partition ID spreads out exact duplicates and is stable across task retries.
    hashable_cols = (
        name for name, dtype in df.dtypes if not re.search(r"map<|\bvariant\b", dtype)
    )
    row_hash = F.hash(spark_partition_id(), *hashable_cols)
    stride, step = (grid_size, 1) if across else (1, grid_size)
    start = pmod(row_hash, lit(grid_size)) * stride
    salts = (
        when(
            is_hot & is_other_hot,
            sequence(start, start + (grid_size - 1) * step, lit(step)),
        )
        .when(is_hot, array(pmod(row_hash, lit(n_salts))))
        .when(is_other_hot, sequence(lit(0), lit(n_salts - 1)))
        .otherwise(array(lit(0)))
    )
    return df.withColumn("_salt", salts).withColumn("_salt", explode("_salt"))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: list[int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates the matching rows on the other side.

    Only inner joins can safely replicate fact rows, so only they also handle hot lookup keys. When
    joining the same facts repeatedly, precompute :func:`find_hot_keys` on their
    :func:`hash_join_key` and pass the result as ``hot``.
    """
    key_hash = hash_join_key(fact_df, on)
    is_fact_hot = key_hash.isin(
        find_hot_keys(fact_df, key_hash) if hot is None else hot
    )
    is_lookup_hot = (
        key_hash.isin(find_hot_keys(lookup_df, key_hash))
        if how == "inner"
        else lit(False)
    )
    fact_df = _with_salt(fact_df, is_fact_hot, is_lookup_hot, across=True)
    lookup_df = _with_salt(lookup_df, is_lookup_hot, is_fact_hot, across=False)
    return fact_df.join(lookup_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_lookup(
    fact_df: DataFrame,
    lookup: Snapshot,
    on: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Join skewed facts to a lookup, broadcasting it if small enough and salting otherwise.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(lookup):
        return fact_df.join(broadcast(lookup.rows), list(on), how)
    return salted_join(fact_df, lookup.rows, on, how, hot)


def preaggregate_skewed_keys(
    df: DataFrame,
    partition_by: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate`` to rows with skewed keys, ahead of a window over ``partition_by``.

    Pre-aggregation keeps a skewed key from overloading a window task but costs an extra shuffle,
    so other keys skip it. Skewed keys are detected by sampling, so the window must produce the
    same result whether or not a key was pre-aggregated.
    """
    key_hash = xxhash64(*partition_by)
    sample_df = df.sample(
        _SAMPLED_ROWS_PER_HOT_KEY / PREAGGREGATE_THRESHOLD_ROWS, seed=0
    )
    counts_df = sample_df.groupBy(key_hash.alias("key")).count()
    skewed_keys_df = counts_df.where(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY).orderBy(
        desc("count")
    )
    skewed_keys = [
        row.key
        for row in skewed_keys_df.take(
            max(_MIN_HOT_KEYS, get_shuffle_partitions(df.sparkSession))
        )
    ]
    if not skewed_keys:
        return df
    is_skewed = key_hash.isin(skewed_keys)
    return df.where(~is_skewed).union(
        aggregate(df.where(is_skewed)).select(*df.columns)
    )


def _with_range_bucket(df: DataFrame, order_by: str, n_buckets: int) -> DataFrame:
    """Add ``_slice``, the index of the row's approximate quantile bucket on ``order_by``."""
    numeric_df = df.withColumn("_position", col(order_by).cast("double"))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = numeric_df.approxQuantile("_position", probabilities, 0.5 / n_buckets)
    splits = sorted({-math.inf, *quantiles, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_slice")
    return bucketizer.transform(numeric_df).drop("_position")


def _with_window_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_by)
    return df.select(
        "*",
        *(
            F.sum(name).over(window.orderBy(order_by)).alias(f"{name}_up_to")
            for name in count_cols
        ),
        *(F.sum(name).over(window).alias(f"{name}_total") for name in count_cols),
    )


def with_running_totals(
    df: DataFrame,
    order_by: str,
    count_cols: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_up_to`` and ``<name>_total`` for each count column, per ``partition_by`` group.

    ``<name>_up_to`` is the cumulative sum ordered by ``order_by``, including ties, and
    ``<name>_total`` is the group total. Values of ``order_by`` must be finite.

    A plain window would process an entire group in one task. Above a few thousand rows, the data
    is instead split into quantile buckets on ``order_by``. Each bucket is summed independently and
    then offset by the total of the preceding buckets. Pre-aggregate the input so that no single
    ``order_by`` value has many rows.
    """
    snapshot = create_snapshot(df)
    max_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    n_buckets = min(max_buckets, snapshot.n_rows // _MIN_ROWS_PER_BUCKET)
    if n_buckets <= 1:
        return _with_window_totals(snapshot.rows, order_by, count_cols, partition_by)

    bucketed_df = _with_range_bucket(snapshot.rows, order_by, n_buckets)
    bucket_key = [*partition_by, "_slice"]
    sums_df = bucketed_df.groupBy(*bucket_key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offset_cols = {
        f"{name}_up_to": col(f"{name}_up_to") - col(name) for name in count_cols
    }
    offsets_df = (
        _with_window_totals(sums_df, "_slice", count_cols, partition_by)
        .withColumns(offset_cols)
        .drop(*count_cols)
    )

    window = Window.partitionBy(*bucket_key).orderBy(order_by)
    totals_df = join_lookup(
        bucketed_df, create_snapshot(offsets_df), bucket_key
    ).withColumns(
        {
            f"{name}_up_to": col(f"{name}_up_to") + F.sum(name).over(window)
            for name in count_cols
        }
    )
    return totals_df.select(*df.columns, *offsets_df.drop(*bucket_key).columns)
