"""Readers for the workspace tables stored as Parquet, one folder per table set, and for what jobs have written."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan: column pruning and filter pushdown come from Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, as the session names it in `spark.checkpoint.dir`."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return folder


def _file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a job has written; an empty table of the given schema if it hasn't written anything yet."""
    files, where = _file_system(spark, path)
    if not files.exists(where):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without files yet
            raise
        return spark.createDataFrame([], schema)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself in this run."""
    files, where = _file_system(spark, path)
    files.delete(where, True)
