"""Table loaders shared by the jobs, with the derived columns most jobs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import cast_date_text
from lodestar.functions.text import product_key
from lodestar.operators.amounts import with_amounts
from lodestar.sources.tables import read_table

LEDGER_AMOUNTS = ["amount_local", "amount_doc"]
CAMPAIGN_NUMERIC = ["spend", "impressions", "clicks", "leads", "conversions", "ctr", "cpl",
                    "conversion_rate"]
CAMPAIGN_TEXT = ["campaign_id", "campaign_name", "channel", "status", "region", "budget"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ledger_with_amounts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Ledger lines with `<col>_value` and `<col>_status` for the amount columns asked for.

    Parse only what a job uses: each parsed column adds a staged parser to
    the fused code of the stage.
    """
    return with_amounts(table(spark, data_dir, "ledger_lines"), columns or LEDGER_AMOUNTS)


def ledger_with_days(df: DataFrame) -> DataFrame:
    """Add `posting_day` (date) and `date_status` from the posting-date text."""
    return (df.withColumn("__d", cast_date_text(F.col("posting_date")))
            .withColumn("posting_day", F.col("__d.day"))
            .withColumn("date_status", F.col("__d.status")).drop("__d"))


def stock_moves_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock movements with the cross-table product key (trimmed, upper-cased)."""
    return table(spark, data_dir, "stock_moves").withColumn("product_key", product_key("product_code"))
