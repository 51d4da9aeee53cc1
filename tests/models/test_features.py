"""Test label encoding, categorical indexing and calendar features."""

from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col

from hailgrid.functions import clock
from hailgrid.models import features
from hailgrid.models.features import FEATURES
from hailgrid.queries.forecast import categorical_features, index_categoricals
from hailgrid.runtime.session import create_small_df
from hailgrid.sources.tables import read_table
from tests.builders import at
from tests.compare import assert_same_table, collect_sorted


def test_label_ranks_break_frequency_ties_lexicographically(spark):
    counts = [(2014, count) for count in (1, 1, 1, 2, 2, 10, 10, 3)]
    ranks = features.label_ranks(
        create_small_df(spark, counts, "file_year int, p_cnt int")
    )
    assert collect_sorted(ranks, "label", "p_cnt") == [(0, 1), (1, 10), (2, 2), (3, 3)]


def test_rank_labels_match_string_indexer(spark, odd_dir):
    df = features.prepare_features(read_table(spark, odd_dir, "demand_archive"))
    year_df = features.filter_years(df, 2015)
    indexer = StringIndexer(inputCol="p_cnt", outputCol="label").fit(year_df)
    assert_same_table(features.with_rank_labels(year_df), indexer.transform(year_df))


def test_reported_categories_match_indexed_features(spark, odd_dir):
    report = {
        row.feature: row for row in categorical_features(spark, odd_dir).collect()
    }
    assert {name for name, row in report.items() if row.is_categorical} == {
        "is_holiday",
        "lat",
    }
    assert report["lat"].n_unseen > 0

    def index_feature(name, value):
        categories = report[name].categories
        return [*categories, value].index(value) if categories else value

    for row in index_categoricals(spark, odd_dir).collect():
        assert row.indexed_features == list(map(index_feature, FEATURES, row.features))


def test_holiday_flag_matches_calendar_with_true_dates(spark):
    times = [
        (at(text),)
        for text in ("2014-07-04 12:00", "2014-07-11 12:00", "2015-01-02 01:00")
    ]
    tf = clock.hour_bucket(col("ts"), cycle=None).alias("tf")
    df = features.with_calendar_features(
        create_small_df(spark, times, "ts timestamp_ntz").select(tf), True
    )
    assert df.drop("tf").collect() == [(1, 12, 1), (1, 12, 0), (1, 1, 0)]
