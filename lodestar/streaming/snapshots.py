"""Daily snapshots of the ledger kept up to date by a stream of extract files, late files correcting their days."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.parse import add_parsed
from lodestar.sources.ledger import RAW_LEDGER_SCHEMA
from lodestar.sources.results import replace_days
from lodestar.sources.tables import read_written
from lodestar.streaming.jobs import run_stream, source_path, work_dir

DAY_SCHEMA = "snapshot_date date, new_rows bigint, new_values bigint, new_total double, new_min double, new_max double, batch_id int"
SNAPSHOT_SCHEMA = ("new_rows bigint, row_count bigint, value_count bigint, total double, mean double, min_value double, max_value double, snapshot_date date")


def loaded_by_day(lines: DataFrame) -> DataFrame:
    """What each day of loading adds: rows, and number, sum and range of the local amounts that parse."""
    value = F.col("value")
    return add_parsed(lines.select(F.to_date("loaded_at").alias("snapshot_date"), "amount_local"), "amount_local", "value").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("new_rows"), F.count(value).alias("new_values"), F.coalesce(F.sum(value), F.lit(0.0)).alias("new_total"),
        F.min(value).alias("new_min"), F.max(value).alias("new_max"))


def running_snapshots(days: DataFrame) -> DataFrame:
    """Snapshots of all rows loaded up to the end of each day. One row per day is left by then, so one window holds them."""
    merged = days.groupBy("snapshot_date").agg(*[F.sum(c).alias(c) for c in ("new_rows", "new_values", "new_total")],
                                               F.min("new_min").alias("new_min"), F.max("new_max").alias("new_max"))
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, values = F.sum("new_total").over(so_far), F.sum("new_values").over(so_far)
    return merged.select("new_rows", F.sum("new_rows").over(so_far).alias("row_count"), values.alias("value_count"), total.alias("total"),
                         F.try_divide(total, values).alias("mean"), F.min("new_min").over(so_far).alias("min_value"),
                         F.max("new_max").over(so_far).alias("max_value"), "snapshot_date")


def keep_snapshots(spark: SparkSession, source: str, folder: str) -> None:
    """Read new files and write the snapshots of the days that they change, replacing the partitions of those days.

    A batch leaves one small row per day in a folder of its own, overwritten when the batch is repeated
    after a failure, so no file counts twice. A day changes its own snapshot and all later ones.
    """
    days = os.path.join(folder, "days")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loaded_by_day(batch).coalesce(1).write.mode("overwrite").parquet(os.path.join(days, f"batch_id={batch_id}"))
        seen = spark.read.schema(DAY_SCHEMA).parquet(days)
        first = seen.where(F.col("batch_id") == batch_id).agg(F.min("snapshot_date")).first()[0]
        if first is not None:
            replace_days(running_snapshots(seen).where(F.col("snapshot_date") >= first), os.path.join(folder, "snapshots"))

    run_stream(spark.readStream.schema(RAW_LEDGER_SCHEMA).parquet(source), folder, "append", write)


def ledger_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger snapshot of every day on which rows were loaded, brought up to date from the files that are new."""
    source = source_path(data_dir, "ledger_lines")
    folder = work_dir(spark, "ledger_snapshots", source)
    keep_snapshots(spark, source, folder)
    names = ["snapshot_date", "new_rows", "row_count", "value_count", "total", "mean", "min_value", "max_value"]
    return read_written(spark, os.path.join(folder, "snapshots"), SNAPSHOT_SCHEMA).select(names)
