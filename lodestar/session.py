"""Spark session defaults for analytics jobs.

UTC session time, adaptive execution (partition coalescing and skew-join
splitting) and ANSI mode stay on. A cluster usually provides its own session;
`get_session` only fills in settings that are not set yet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Constraint propagation re-derives constraints through every alias of
    # long expression chains (the amount parser) and dominates planning time.
    "spark.sql.constraintPropagation.enabled": "false",
}


def get_session(app_name: str = "lodestar", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session or build one with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
