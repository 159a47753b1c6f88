"""Random samples that stay the same, however a table is ordered, repeated or split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """At most `most` different rows, each as likely as any other; all of them when there are fewer.

    The rows with the smallest hashes are kept: each task passes on its own smallest ones only, and the
    hash depends on nothing but a row's values. Another seed draws another sample.
    """
    values = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    hashed = df.distinct().withColumn("__hash", F.xxhash64(F.lit(seed), *values))
    return hashed.orderBy("__hash", *df.columns).limit(most).select(df.columns)
