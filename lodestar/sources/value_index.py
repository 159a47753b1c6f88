"""A stored index from values to the columns that hold them, so that relating a new table reads that table alone."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.relate import column_values
from lodestar.sources.results import registered, store_result
from lodestar.sources.tables import shared_folder


def table_version(df: DataFrame) -> str:
    """Changes with the files of a stored table; their contents aren't read."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    parts = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{parts[0]}:{parts[1]}".encode()).hexdigest()[:16]


def indexed_values(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """The different `column_values` of a stored table, worked out and stored once for each version of it."""
    folder = os.path.join(shared_folder(spark), "lodestar-value-index", name, table_version(df))
    known = registered(spark, folder).first()
    return store_result(column_values(name, df).distinct(), folder) if known is None else spark.read.parquet(known["path"])
