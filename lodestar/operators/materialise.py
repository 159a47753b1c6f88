"""Materialise an intermediate result once and cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint into the folder the session names in `spark.checkpoint.dir`, else persist.

    Used where an expensive projection (the amount parser over every cell) feeds
    several passes: it runs once, later passes read its narrow output, and the
    optimizer no longer plans the whole expression chain for every branch.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out
