"""Column-shaping and cleaning jobs: recipe steps on the ledger, campaigns and projects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.parse import add_parsed
from lodestar.functions.text import title_case
from lodestar.jobs.inputs import table
from lodestar.operators import clean as C
from lodestar.operators import shape as S
from lodestar.operators.examples import apply_examples
from lodestar.plans.model_query import infer_edges_by_name
from lodestar.sources.ledger import ledger_details, read_raw_ledger, type_ledger
from lodestar.sources.results import results_folder, store_result
from lodestar.sources.tables import table_path

log = logging.getLogger(__name__)

# The stored column-shaping recipe replayed on the campaign export.
CAMPAIGN_RECIPE = [
    {"type": "trim", "enabled": True},
    {"type": "rename", "column": "channel", "new_name": "campaign_type", "enabled": True},
    {"type": "replace_cell", "column": "campaign_type", "find": "e-mail", "replace": "Email", "ignore_case": True,
     "enabled": True},
    {"type": "upper", "column": "region", "enabled": False},
    {"type": "parse_amount", "column": "budget", "new_column": "budget_value", "enabled": True},
    {"type": "drop", "column": "conversion_rate", "enabled": True},
    {"type": "filter_equals", "column": "status", "value": "Active", "enabled": True},
]


# Prepares ledger lines for a list by account group: texts made alike, dates typed, one company kept.
LEDGER_RECIPE = [
    {"type": "replace_substring", "column": "line_text", "find": "invoice", "replace": "bill", "ignore_case": True},
    {"type": "upper", "column": "currency"},
    {"type": "fillna", "column": "cost_center", "value": "none"},
    {"type": "lower", "column": "company_code", "enabled": False},
    {"type": "filter_equals", "column": "company_code", "value": "1000"},
    {"type": "split_width", "column": "gl_account", "width": 3, "prefix": "account_group"},
    {"type": "convert_dates"},
]


def step_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per ledger text column that lose leading or trailing white space; the trimmed ledger is stored with its recipe step."""
    ledger = table(spark, data_dir, "ledger_lines")
    store_result(S.trim_text_columns(ledger), results_folder(spark, "step_trim", data_dir),
                 lambda _: {"recipe": [{"type": "trim", "enabled": True}]})
    return S.trim_changes(ledger)


def step_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company code, document number and line number joined with '-' into one key."""
    return table(spark, data_dir, "ledger_lines").select(
        "line_id", S.merge_columns(["company_code", "doc_number", "line_no"], "-").alias("doc_line_key"))


def step_split_delim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign names split on a literal blank into four numbered parts."""
    parts = S.split_parts("campaign_name", " ", 4, "name")
    return table(spark, data_dir, "campaigns").select("campaign_id", *[v.alias(k) for k, v in parts.items()])


def step_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget size band from ordered rules on the parsed budget; first match wins."""
    camp = add_parsed(table(spark, data_dir, "campaigns"), "budget", "budget_value")
    band = S.conditional(F.col("budget_value"), F.col("budget"),
                         [("is_null", None, "unknown"), (">", 20000, "large"), (">=", 5000, "medium")], "small")
    return camp.select("campaign_id", "budget", band.alias("budget_band"))


def derive_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter tag (Q1..Q4 as a whole word) from the ledger line text, null when absent."""
    return table(spark, data_dir, "ledger_lines").select(
        "line_id", S.first_regex_group("line_text", r"\b(Q[1-4])\b").alias("quarter_tag"))


def derive_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project names with every run of letters title-cased."""
    return table(spark, data_dir, "projects").select("project_id", title_case("project_name").alias("title_name"))


def derive_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per click, null when spend or clicks is missing or clicks is zero."""
    return table(spark, data_dir, "campaigns").select("campaign_id", S.safe_ratio("spend", "clicks").alias("cost_per_click"))


def clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ledger row once (nulls equal), stored with the number of rows removed."""
    ledger = table(spark, data_dir, "ledger_lines")
    return store_result(C.remove_duplicates(ledger)[0], results_folder(spark, "clean_dedup", data_dir),
                        lambda kept: {"removed_rows": ledger.count() - kept.count()})


def clip_quantities(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Stock quantities clipped to the IQR fences when outliers are rare, with the step report."""
    moves = table(spark, data_dir, "stock_moves")
    step = C.iqr_clip_step(moves, ["quantity"])
    src = moves.select("move_id", F.col("quantity").alias("orig"), "quantity")
    result = C.apply_step(src, step).select(
        "move_id", "quantity", F.coalesce(F.col("quantity") != F.col("orig"), F.lit(False)).alias("was_clipped"))
    return result, step["report"].get("quantity", {"clipped": False})


def clean_clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock quantities clipped to interquartile fences when fewer than 5 % are outside."""
    result, report = clip_quantities(spark, data_dir)
    log.info("clip report: %s", report)
    return result


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-step cleaning recipe on the campaign export (repeats, median fill, mode fill, IQR clip).

    The cleaned table is stored with the change report and the recipe, whose medians, modes and fences replay it.
    """
    res = C.clean(table(spark, data_dir, "campaigns"))
    return store_result(res.df, results_folder(spark, "clean_campaigns", data_dir), lambda _: {"report": res.report, "recipe": res.recipe})


def recipe_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored column-shaping recipe (with its disabled step) on the campaign export."""
    return S.replay(table(spark, data_dir, "campaigns"), CAMPAIGN_RECIPE)


def recipe_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of a ledger recipe does: cells changed and rows left. The shaped table is stored with its recipe."""
    shaped, seen = S.replay_counting(table(spark, data_dir, "ledger_lines"), LEDGER_RECIPE)
    store_result(shaped, results_folder(spark, "recipe_step_report", data_dir), lambda _: {"recipe": LEDGER_RECIPE})
    rows = [(i + 1, step["type"], step.get("column"), seen.get.get(f"changed_{i}", 0), seen.get[f"rows_{i}"]) for i, step in enumerate(LEDGER_RECIPE)]
    return spark.createDataFrame(rows, "position int, step string, column_name string, changed_cells bigint, rows_left bigint")


def infer_from_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """New campaign columns from values that users typed for a few campaigns: the rule behind them, applied to every campaign."""
    seen = ["campaign_name", "region", "clicks", "leads"]
    examples = table(spark, data_dir, "typed_examples").select(F.col("request_id").alias("request"), *seen, "typed")
    return apply_examples(table(spark, data_dir, "campaigns"), "campaign_id", seen, examples)


def upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger: declared schema, every column cast to its type, bad cells null, no row dropped.

    The typed table is stored and registered with parse-status counts, column profiles and the
    columns that may relate it to the chart of accounts.
    """
    raw = read_raw_ledger(spark, table_path(data_dir, "ledger_lines"))

    def describe(typed: DataFrame) -> dict:
        edges = infer_edges_by_name({"ledger_lines": typed, "gl_accounts": table(spark, data_dir, "gl_accounts")})
        return {**ledger_details(raw, typed), "relationship_candidates": [[e.left_table, e.left_column, e.right_table, e.right_column] for e in edges]}

    return store_result(type_ledger(raw), results_folder(spark, "upload_ledger", data_dir), describe)


def page_metrics_import(spark: SparkSession, data_dir: str,
                        host: str = "www.kestrel-outfitters.example") -> DataFrame:
    """Search-console exports of one site as typed per-page metrics with slug and page kind."""
    from lodestar.sources.page_metrics import normalise
    return normalise(table(spark, data_dir, "page_metrics"), host)


# SQL statement (DuckDB) for the row-wise steps above.

STEP_MERGE_SQL = """
SELECT line_id, concat_ws('-', coalesce(company_code, ''), coalesce(doc_number, ''),
                          coalesce(line_no::VARCHAR, '')) AS doc_line_key
FROM ledger_lines
"""

STEP_SPLIT_DELIM_SQL = """
SELECT campaign_id, string_split(campaign_name, ' ')[1] AS name_1, string_split(campaign_name, ' ')[2] AS name_2,
       string_split(campaign_name, ' ')[3] AS name_3, string_split(campaign_name, ' ')[4] AS name_4
FROM campaigns
"""

DERIVE_ARITHMETIC_SQL = """
SELECT campaign_id, CASE WHEN clicks = 0 THEN NULL ELSE spend / clicks END AS cost_per_click FROM campaigns
"""

# White space as Python's str.strip knows it, as an RE2 class for DuckDB.
_WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LEDGER_TEXT_COLUMNS = ["company_code", "doc_number", "posting_date", "gl_account", "cost_center", "currency",
                        "amount_local", "amount_doc", "line_text"]

STEP_TRIM_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL
                        AND regexp_replace({c}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') <> {c})::BIGINT AS changed_cells
FROM ledger_lines""" for c in _LEDGER_TEXT_COLUMNS)

# The same result as an SQL statement (DuckDB).
RECIPE_STEP_REPORT_SQL = """
WITH l AS (SELECT *, coalesce(company_code = '1000', false) AS kept FROM ledger_lines)
SELECT unnest(range(1, 8))::INT AS position,
       unnest(['replace_substring', 'upper', 'fillna', 'lower', 'filter_equals', 'split_width', 'convert_dates']) AS step,
       unnest(['line_text', 'currency', 'cost_center', 'company_code', 'company_code', 'gl_account', NULL]) AS column_name,
       unnest([count(*) FILTER (regexp_replace(line_text, 'invoice', 'bill', 'gi') != line_text), count(*) FILTER (upper(currency) != currency),
               count(*) FILTER (cost_center IS NULL), 0, 0, 0, 0])::BIGINT AS changed_cells,
       unnest([count(*), count(*), count(*), count(*), sum(kept::INT), sum(kept::INT), sum(kept::INT)])::BIGINT AS rows_left
FROM l
"""
