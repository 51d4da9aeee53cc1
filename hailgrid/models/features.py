"""Feature and label engineering for demand rows, plus year-over-year comparison reports.

Each demand row has a ``file_year``, which selects its holiday list and the partition within which
its label is ranked.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    ifnull,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from hailgrid.functions import clock, sphere
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import join_lookup, with_running_totals
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot

FEATURES = ("day", "hour", "is_holiday", "lat", "lon", "d_cnt")
MAX_CATEGORIES = 4

TRAIN_YEAR = 2014
TEST_YEAR = 2015
YEARS = (TRAIN_YEAR, TEST_YEAR)


def is_complete() -> Column:
    """Return whether a demand row has no null, NaN or infinite values."""
    not_null = (
        col("tf").isNotNull() & col("d_cnt").isNotNull() & col("p_cnt").isNotNull()
    )
    return not_null & sphere.is_finite(col("lat")) & sphere.is_finite(col("lon"))


def filter_years(demand_df: DataFrame, *years: int) -> DataFrame:
    """Filter demand rows to the given ``file_year`` values."""
    return demand_df.where(col("file_year").isin(*years))


def with_calendar_features(demand_df: DataFrame, true_dates: bool = False) -> DataFrame:
    """Add the ``day``, ``hour`` and ``is_holiday`` features, all derived from ``tf``.

    With ``true_dates``, ``tf`` must be hours since the Unix epoch, and holidays use calendar dates.
    """
    tf = col("tf")
    if true_dates:
        is_holiday = clock.falls_on_holiday(clock.timestamp_from_epoch_hour(tf)).cast(
            "int"
        )
    else:
        is_holiday = clock.bucket_holiday_flag(col("file_year"), tf)
    return demand_df.withColumns(
        {
            "day": clock.bucket_day(tf),
            "hour": clock.bucket_hour(tf),
            "is_holiday": is_holiday,
        }
    )


def prepare_features(demand_df: DataFrame, true_dates: bool = False) -> DataFrame:
    """The complete demand rows, with all six features."""
    return with_calendar_features(demand_df.where(is_complete()), true_dates)


def build_assembler() -> VectorAssembler:
    """Build the stage that assembles the feature columns into the ``features`` vector."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def build_category_indexer(max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Build the stage that indexes low-cardinality features, mapping value 0 to index 0.

    Values unseen in training share one extra index, so their rows can still be scored.
    """
    return VectorIndexer(
        inputCol="features",
        outputCol="indexed_features",
        maxCategories=max_categories,
        handleInvalid="keep",
    )


def label_ranks(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` per year and ``p_cnt``, with the descending frequency rank as ``label``.

    Ranks start at 0 and ties sort lexicographically, so 10 precedes 2. For ``n`` total pickups
    there are at most ``sqrt(2 * n)`` distinct counts, which keeps the window partitions small.
    """
    window = Window.partitionBy("file_year").orderBy(
        desc("n_rows"), col("p_cnt").cast("string")
    )
    counts_df = df.groupBy("file_year", "p_cnt").agg(count("*").alias("n_rows"))
    return counts_df.withColumn("label", (row_number().over(window) - 1).cast("double"))


def with_rank_labels(df: DataFrame, ranks: Snapshot | None = None) -> DataFrame:
    """Add ``label``: the frequency rank of each row's ``p_cnt`` within its year."""
    labels = (ranks or create_snapshot(label_ranks(df))).select(
        "file_year", "p_cnt", "label"
    )
    return join_lookup(df, labels, ["file_year", "p_cnt"]).select(*df.columns, "label")


def compare_labels(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Report the row count and label per ``p_cnt`` for both years, and whether the labels match."""

    def value_for_year(year: int, column: str) -> Column:
        return F.max(when(col("file_year") == year, col(column)))

    train_label, test_label = (value_for_year(year, "label") for year in years)
    return (
        label_ranks(filter_years(df, *years))
        .groupBy("p_cnt")
        .agg(
            *(
                ifnull(value_for_year(year, "n_rows"), lit(0)).alias(f"rows_{year}")
                for year in years
            ),
            *(value_for_year(year, "label").alias(f"label_{year}") for year in years),
            coalesce(train_label == test_label, lit(False)).alias("same_label"),
        )
    )


def unpivot_features(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``columns`` into ``feature, value`` rows, casting the values to double."""
    cast_df = df.withColumns({name: col(name).cast("double") for name in columns})
    return cast_df.unpivot(list(id_cols), list(columns), "feature", "value")


def _value_counts(
    df: DataFrame, columns: Sequence[str], years: tuple[int, int]
) -> DataFrame:
    """Count each column's values in both years, returning ``feature, value, n_train, n_test``."""
    in_train, in_test = (col("file_year") == year for year in years)
    return (
        unpivot_features(filter_years(df, *years), columns, "file_year")
        .groupBy("feature", "value")
        .agg(count_if(in_train).alias("n_train"), count_if(in_test).alias("n_test"))
    )


def _add_missing_features(report_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from a per-feature report."""
    names_df = create_small_df(report_df.sparkSession, zip(features), "feature string")
    return names_df.join(report_df, "feature", "left")


def categorical_report(
    df: DataFrame, years: tuple[int, int] = YEARS, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Report which features :func:`build_category_indexer` treats as categorical.

    ``categories`` lists their training values, and ``n_unseen`` counts test rows with other values.
    """
    counts_df = checkpoint(_value_counts(df, FEATURES, years))
    value = col("value")
    in_train = col("n_train") > 0
    index = row_number().over(Window.partitionBy("feature").orderBy(value != 0, value))
    categories_df = (
        counts_df.where(in_train)
        .withColumn("index", index)
        .where(col("index") <= max_categories)
        .groupBy("feature")
        .agg(
            sort_array(collect_list(struct("index", value)))["value"].alias(
                "categories"
            )
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        count_if(in_train).alias("n_values"),
        F.sum(when(~in_train, col("n_test"))).alias("n_unseen"),
    )
    is_categorical = col("n_values") <= max_categories
    empty_array = array().cast("array<double>")
    report_df = _add_missing_features(
        totals_df.join(categories_df, "feature", "left"), FEATURES
    )
    return report_df.fillna(0).select(
        "feature",
        "n_values",
        is_categorical.alias("is_categorical"),
        coalesce(when(is_categorical, col("categories")), empty_array).alias(
            "categories"
        ),
        when(is_categorical, col("n_unseen")).otherwise(0).alias("n_unseen"),
    )


def drift_report(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Report yearly means and exact Kolmogorov-Smirnov distance for each feature and ``p_cnt``."""
    columns = (*FEATURES, "p_cnt")
    count_cols = ("n_train", "n_test")
    cumulative_df = with_running_totals(
        _value_counts(df, columns, years), "value", count_cols, ["feature"]
    )
    train_cdf, test_cdf = (
        try_divide(f"{name}_up_to", f"{name}_total") for name in count_cols
    )
    report_df = cumulative_df.groupBy("feature").agg(
        *(
            try_divide(F.sum(col("value") * col(name)), F.sum(name)).alias(
                f"mean_{year}"
            )
            for year, name in zip(years, count_cols, strict=True)
        ),
        F.max(F.abs(train_cdf - test_cdf)).alias("ks"),
    )
    return _add_missing_features(report_df, columns)
