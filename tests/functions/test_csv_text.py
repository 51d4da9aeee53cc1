"""Tests for splitting CSV lines and parsing field values."""

import csv
import io
import random

from pyspark.sql.functions import col, transform

from hailgrid.functions import csv_text
from hailgrid.runtime.session import create_small_df
from tests.builders import at


def apply(spark, column_fn, texts):
    df = create_small_df(spark, zip(texts), "text string").select(
        column_fn(col("text"))
    )
    return [row[0] for row in df.collect()]


def fields(line):
    return transform(csv_text.split_fields(line), csv_text.unquote)


def test_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('aé ,"', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, fields, buffer.getvalue().splitlines()) == records


def test_long_quoted_field_is_not_split(spark):
    long_field = 'a, "b" ' * 50_000
    line = '1,"' + long_field.replace('"', '""') + '",2'
    assert apply(spark, fields, [line]) == [["1", long_field, "2"]]


def test_to_number_accepts_only_decimal_numbers(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = ["", "NaN", "Infinity", "1d", "0x1p3", "1,5", "1\n", ".", "e5", None]
    assert apply(spark, csv_text.to_number, valid) == list(valid.values())
    assert set(apply(spark, csv_text.to_number, invalid)) == {None}


def test_to_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = ["2016-02-29 23:59:59", "2014-03-09 02:30:00"]
    invalid = [
        "2015-02-29 00:00:00",
        "2014-01-01",
        "2014-01-01 24:00:00",
        "2014-01-01 00:00:00Z",
    ]
    assert apply(spark, csv_text.to_time, valid) == list(map(at, valid))
    assert set(apply(spark, csv_text.to_time, invalid)) == {None}
