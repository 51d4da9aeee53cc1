"""Tests for joins and running totals on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import (
    BROADCAST_BYTES_KEY,
    PREAGGREGATE_THRESHOLD_ROWS,
    find_hot_keys,
    join_lookup,
    preaggregate_skewed_keys,
    with_running_totals,
)
from hailgrid.runtime.snapshots import create_snapshot
from tests.builders import session_settings
from tests.compare import assert_same_table, get_plan, collect_sorted


@pytest.fixture
def facts(spark):
    """Return a fact table where half the rows have key 0 and the rest have unique or null keys."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 5 > 0, row_id)
    return spark.range(4000, numPartitions=4).select(key.alias("key"), row_id)


@pytest.fixture
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (1, "c"), (-1, "d"), (None, "e")]
    return create_snapshot(create_small_df(spark, rows, "key long, name string"))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = join_lookup(facts, lookup, ["key"], how)
    assert_same_table(salted_df, facts.join(lookup.rows, "key", how))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_hot_key_is_distributed_across_partitions(spark, facts, lookup, hot_side):
    if hot_side == "lookup":
        facts, lookup = lookup.rows, create_snapshot(facts)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with session_settings(spark, no_aqe_conf):
        joined_df = join_lookup(facts, lookup, ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert_same_table(joined_df, facts.join(lookup.rows, "key"))


@pytest.mark.usefixtures("as_if_huge")
def test_two_sided_skew_splits_both_sides_across_partitions(spark, facts):
    lookup_df = spark.range(60).selectExpr("0L AS key", "id AS other")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 64,
    }
    with session_settings(spark, no_aqe_conf):
        joined_df = join_lookup(facts, create_snapshot(lookup_df), ["key"])
        pairs_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(pairs_pdf) == len(pairs_pdf.drop_duplicates(["id", "other"])) == 2000 * 60
    )
    max_distinct = pairs_pdf.groupby("task").nunique().max()
    assert max_distinct["id"] < 2000 * 0.7 and max_distinct["other"] < 60 * 0.7


@pytest.mark.usefixtures("as_if_huge")
def test_finds_as_many_hot_keys_as_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1200}):
        assert sorted(find_hot_keys(spark.range(6000), col("id") % 1200)) == list(
            range(1200)
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, lookup):
    for threshold, is_broadcast in (
        (lookup.n_bytes, True),
        (lookup.n_bytes - 1, False),
    ):
        with session_settings(spark, {BROADCAST_BYTES_KEY: threshold}):
            assert (
                "Broadcast" in get_plan(join_lookup(facts, lookup, ["key"]))
            ) == is_broadcast


@pytest.mark.parametrize("crowded", [-1, None])
def test_only_skewed_keys_are_preaggregated(spark, crowded):
    n_rows = 2 * PREAGGREGATE_THRESHOLD_ROWS
    key = when(col("id") < n_rows, crowded).otherwise(7)
    df = spark.range(n_rows + 3).select(lit(1).alias("n"), key.alias("key"))
    preaggregated_df = preaggregate_skewed_keys(
        df,
        ["key"],
        lambda skewed_df: skewed_df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert collect_sorted(preaggregated_df) == [
        (1, 7),
        (1, 7),
        (1, 7),
        (n_rows, crowded),
    ]


@pytest.mark.parametrize("n_rows", [100, 10_000])
def test_running_totals_include_ties_and_reset_per_group(spark, n_rows):
    rng = random.Random(0)
    # Adjacent large keys collide when cast to double but must still be treated as distinct.
    keys = [*range(-20, 20), *range(2**62, 2**62 + 5), -(2**63)]
    rows = [
        (rng.choice("ab"), rng.choice(keys), rng.randrange(9)) for _ in range(n_rows)
    ]
    totals, running_totals = Counter(), {}
    for name, key, n in sorted(rows):
        totals[name] += n
        running_totals[name, key] = totals[name]
    df = create_small_df(spark, rows, "name string, key long, n long")
    assert collect_sorted(with_running_totals(df, "key", ["n"], ["name"])) == [
        (name, key, n, running_totals[name, key], totals[name])
        for name, key, n in sorted(rows)
    ]
