"""Jobs that export results for downstream tools and later runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if

from hailgrid.models.features import is_complete
from hailgrid.operators import maps, sketches
from hailgrid.runtime.snapshots import checkpoint, create_snapshot
from hailgrid.sources.batch_log import BatchLog
from hailgrid.sources.demand_csv import DemandPartitions


def _control_totals(demand: DataFrame) -> DataFrame:
    """Compute totals per ``file_year``. Grouping by key, then by cell, gives both distinct counts."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "sum_d_cnt", "sum_p_cnt")]
    key_totals = demand.groupBy("file_year", "lat", "lon", "tf").agg(
        count("*").alias("n_rows"),
        F.sum("d_cnt").alias("sum_d_cnt"),
        F.sum("p_cnt").alias("sum_p_cnt"),
    )
    cell_totals = key_totals.groupBy("file_year", "lat", "lon").agg(
        *sums,
        count("*").alias("n_keys"),
        F.min("tf").alias("min_tf"),
        F.max("tf").alias("max_tf"),
    )
    n_rows, *count_sums = sums
    return cell_totals.groupBy("file_year").agg(
        n_rows,
        count("*").alias("n_cells"),
        F.sum("n_keys").alias("n_keys"),
        *count_sums,
        F.min("min_tf").alias("min_tf"),
        F.max("max_tf").alias("max_tf"),
    )


def write_year_files(demand: DataFrame, output_dir: str) -> DataFrame:
    """Write CSV with headers, partitioned by ``file_year``, and return the written data's control totals.

    Incomplete rows go to ``_rejected/rows``. For each year, ``n_rejected`` plus ``n_rows`` equals
    the input row count.
    """
    rejected_counts = create_snapshot(
        demand.groupBy("file_year").agg(count_if(~is_complete()).alias("n_rejected")),
        years=collect_set("file_year"),
    )
    years = rejected_counts.totals["years"]
    output = DemandPartitions(demand.sparkSession, output_dir, "file_year", "int")
    output.write(demand.where(is_complete()), years)
    demand.where(~is_complete()).write.mode("append").parquet(
        f"{output_dir}/_rejected/rows"
    )

    totals = rejected_counts.rows.join(
        _control_totals(output.read(years)), "file_year", "left"
    )
    return totals.fillna(0, ["n_rows", "n_cells", "n_keys", "sum_d_cnt", "sum_p_cnt"])


def write_map_layer(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write the cells of valid trips as newline-delimited GeoJSON features."""
    layer = checkpoint(maps.map_layer(trips))
    layer.select("feature").write.text(output_dir)
    return layer


def store_monthly_activity(
    trips: DataFrame, output_dir: str, load_no: int
) -> DataFrame:
    """Append monthly sketches for a batch of valid trips and return all stored sketches.

    :func:`hailgrid.operators.sketches.estimate_activity` computes estimates for any set of months
    from these rows. Late-arriving trips for a stored month are appended as a new batch. A batch
    whose ``load_no`` is already stored is treated as a replay and ignored.
    """
    summaries = sketches.monthly_activity(trips)
    batch_log = BatchLog(trips.sparkSession, output_dir, summaries.schema.toDDL())
    batch_log.append(summaries, load_no)
    return batch_log.read().drop("batch_no")
