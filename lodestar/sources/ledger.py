"""Typed ingest of a raw general-ledger extract and what is registered about it.

The raw extract is read with a declared schema (no inference pass over the
data), every column is cast to its business type with the canonical parsers
(a bad cell becomes null, no row is dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from lodestar.functions.dates import cast_date_text
from lodestar.functions.parse import add_parsed, strip_ws
from lodestar.functions.text import account_code, empty_to_null
from lodestar.operators.amounts import amount_column_stats, parse_status_counts

RAW_LEDGER_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("company_code", StringType()),
    StructField("fiscal_year", IntegerType()), StructField("doc_number", StringType()),
    StructField("line_no", IntegerType()), StructField("posting_date", StringType()),
    StructField("gl_account", StringType()), StructField("cost_center", StringType()),
    StructField("currency", StringType()), StructField("amount_local", StringType()),
    StructField("amount_doc", StringType()), StructField("line_text", StringType()),
    StructField("loaded_at", TimestampType()),
])

TYPED_COLUMNS = ["line_id", "company_code", "fiscal_year", "doc_number", "line_no", "posting_day", "gl_account",
                 "cost_center", "currency", "amount_local", "amount_doc", "line_text", "loaded_at"]


def read_raw_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract (Parquet or CSV files) with the declared schema."""
    reader = spark.read.schema(RAW_LEDGER_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def type_ledger(raw: DataFrame) -> DataFrame:
    """Cast a raw extract to the typed ledger; one output row per input row."""
    df = add_parsed(raw, "amount_local", "__amount_local")
    df = add_parsed(df, "amount_doc", "__amount_doc")
    return df.select(
        "line_id", empty_to_null(strip_ws(F.col("company_code"))).alias("company_code"), "fiscal_year",
        "doc_number", "line_no", cast_date_text(F.col("posting_date")).getField("day").alias("posting_day"),
        account_code("gl_account").alias("gl_account"),
        empty_to_null(strip_ws(F.col("cost_center"))).alias("cost_center"),
        empty_to_null(F.upper(strip_ws(F.col("currency")))).alias("currency"),
        F.col("__amount_local").alias("amount_local"), F.col("__amount_doc").alias("amount_doc"),
        "line_text", "loaded_at")


def ledger_details(raw: DataFrame, typed: DataFrame) -> dict:
    """Parse-status counts of the amount columns and a profile of every typed column."""
    status = parse_status_counts(amount_column_stats(raw, "ledger_lines", ["amount_local", "amount_doc"])).collect()
    measures = {"non_null": F.count, "distinct_about": F.approx_count_distinct, "min": F.min, "max": F.max}
    row = typed.agg(*[f(c).alias(f"{c}.{name}") for c in typed.columns for name, f in measures.items()]).first()
    return {"parse_status": [r.asDict() for r in status],
            "profile": {c: {name: row[f"{c}.{name}"] for name in measures} for c in typed.columns}}
