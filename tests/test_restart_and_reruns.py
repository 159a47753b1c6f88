"""Restart and rerun promises: exactly-once file streams, replaced snapshot partitions, idempotent refresh."""

import math
import os
import uuid
from itertools import accumulate

from pyspark.sql import functions as F

from lodestar.jobs import  quality
from lodestar.streaming import snapshots
from tests.compare import assert_same_rows


def _scratch(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "lodestar-tests", name, uuid.uuid4().hex)


def test_snapshots_follow_late_files_and_agree_with_the_pulse(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ledger_lines.parquet").where("loaded_at >= '2024-10-01'")
    tables = _scratch(spark, "snapshot-tables")
    landing = os.path.join(tables, "ledger_lines.parquet")
    lines.where("line_id % 3 != 0").write.parquet(landing)
    first = snapshots.ledger_snapshot_stream(spark, tables).agg(F.sum("new_rows")).first()[0]
    lines.where("line_id % 3 = 0").write.mode("append").parquet(landing)
    rows = {r.snapshot_date: r for r in snapshots.ledger_snapshot_stream(spark, tables).orderBy("snapshot_date").collect()}
    assert first < sum(r.new_rows for r in rows.values()) == lines.count()
    assert list(accumulate(r.new_rows for r in rows.values())) == [r.row_count for r in rows.values()]
    for day in list(rows)[:: len(rows) // 3]:
        pulse = {r.metric: r.value for r in quality.daily_pulse_snapshot(spark, tables, day=day.isoformat()).collect()}
        r = rows[day]
        assert_same_rows([[float(r.row_count), float(r.value_count), r.total, r.mean, r.min_value, r.max_value]],
                         [[pulse[m] for m in ("row_count", "value_count", "total", "mean", "min", "max")]])
    assert_same_rows(snapshots.ledger_snapshot_stream(spark, tables).collect(), [tuple(r) for r in rows.values()])


def test_cleaning_recipe_replays_without_statistics(spark, sf001):
    from lodestar.operators import clean
    camp = spark.read.parquet(f"{sf001}/campaigns.parquet")
    res = clean.clean(camp)
    again = clean.replay(camp, res.recipe)
    a = sorted(map(tuple, res.df.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b
    assert res.report[0]["rows_removed"] == camp.count() - camp.dropDuplicates().count()
