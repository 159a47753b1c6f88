"""Amounts, statistics and recipes worked out again in pandas, with amounts read by the plain-Python parser."""

import math
import re
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lodestar.jobs import amounts, calendar, campaigns, ledger, relations, shaping, statistics
from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.test_parse import CODES, SYMBOLS, by_the_rules

NUMBERS = ["budget_value", "spend", "impressions", "clicks", "leads", "conversions", "ctr", "cpl", "conversion_rate"]


def value(x):
    """A plain Python value: None for every kind of missing one."""
    return None if x is None or x is pd.NaT or x is pd.NA or (isinstance(x, float) and math.isnan(x)) else x.item() if isinstance(x, np.generic) else x


def rows_of(df):
    return [tuple(value(x) for x in r) for r in df.itertuples(index=False, name=None)]


class Tables:
    """The tables of a folder as pandas frames, with the number and status of every amount text."""

    def __init__(self, folder):
        self.path, con = folder, duck_for(folder)
        self.lines = con.sql("SELECT *, trim(company_code) AS company FROM ledger_lines").df()
        self.campaigns = con.sql("SELECT * FROM campaigns").df()
        self.duck = con
        for df, columns in ((self.lines, ["amount_local", "amount_doc"]), (self.campaigns, ["budget"])):
            for c in columns:
                parsed = [by_the_rules(value(x)) for x in df[c]]
                df[f"{c}_value"], df[f"{c}_status"] = [v for v, _ in parsed], [s for _, s in parsed]
                df[f"{c}_value"] = df[f"{c}_value"].astype(float)
        self.columns = [("ledger_lines", "amount_local", self.lines), ("ledger_lines", "amount_doc", self.lines), ("campaigns", "budget", self.campaigns)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root, odd_dir):
    return Tables(odd_dir if request.param == "odd" else f"{data_root}/{request.param}")


def same(spark, tables, job, want):
    assert_same_rows(job(spark, tables.path).collect(), want)


def test_trace_gate_and_reconciliation(spark, tables):
    trace, gate, checked = [], [], []
    for table, c, df in tables.columns:
        ok, v = df[f"{c}_status"] == "ok", df[f"{c}_value"].dropna()
        n, null, bad = len(df), int((df[f"{c}_status"] == "null_token").sum()), int((df[f"{c}_status"] == "unparseable").sum())
        rate, total, middle = (int(ok.sum()) / (n - null) if n > null else 1.0), v.sum(), v.abs().median()
        each = total / ok.sum() if ok.sum() else 0.0
        trace.append((table, c, n, int(ok.sum()), null, bad, rate, v.min(), v.max(), total, middle, each))
        inflation = abs(each) / middle if middle else 0.0
        reason = "low_success" if rate < 0.5 and bad else "inflation" if inflation > 50 else None
        gate.append((table, c, rate, inflation, reason is not None, reason))
        plain = df[c].map(lambda x: float(x.strip()) if isinstance(x, str) and re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", x.strip(), re.A) else None).astype(float)
        checked.append((table, c, plain.sum(), int(plain.notna().sum()), total, int(ok.sum()), null, bad, total - plain.sum(), int((ok & plain.isna()).sum())))
    same(spark, tables, amounts.calc_trace, trace)
    same(spark, tables, amounts.validation_gate, gate)
    same(spark, tables, amounts.reconciliation, checked)


def test_currency_markers(spark, tables):
    marker = re.compile(f"[{re.escape(SYMBOLS)}]|(?<![A-Za-z0-9])(?:{'|'.join(CODES)})(?![A-Za-z0-9])")
    order, top, mixed = [*SYMBOLS, *CODES], [], []
    for table, c, df in tables.columns:
        found = [marker.findall(x) for x in df[c].dropna()]
        counts = pd.Series([m for ms in found for m in ms], dtype=object).value_counts()
        best = min(counts.index, key=lambda m: (-counts[m], order.index(m)), default=None)
        top.append((table, c, best, int(counts[best]) if best else 0, sum(map(bool, found))))
        mixed.append((table, c, tuple(sorted(counts.index)), len(counts), len(counts) > 1))
    codes = sorted({x.strip().upper() for x in tables.lines.currency.dropna()} - {""})
    mixed.append(("ledger_lines", "currency", tuple(codes), len(codes), len(codes) > 1))
    same(spark, tables, amounts.dominant_currency, top)
    same(spark, tables, amounts.detect_multi_currency, mixed)


def test_pivot_cells_and_histogram(spark, tables):
    df = tables.lines
    want = []
    for level, keys in enumerate((["company", "fiscal_year"], ["company"], [])):
        for key, part in df.groupby(keys, dropna=False) if keys else [((), df)]:
            key = [*map(value, key), None, None][:2]
            want.append((level, key[0], key[1] if key[1] is None else int(key[1]), part.amount_local_value.sum(), len(part), part.doc_number.nunique()))
    same(spark, tables, ledger.pivot_subtotals, want)
    cell = df[(df.company == "1000") & (df.fiscal_year == 2023)]
    same(spark, tables, ledger.explain_cell, rows_of(cell[["line_id", "amount_local", "amount_local_value", "amount_local_status"]]))
    v = df.amount_local_value.dropna()
    width = (v.max() - v.min()) / 20
    rows = np.histogram(v, [v.min() + i * width for i in range(20)] + [v.max()])[0]
    same(spark, tables, ledger.histogram, [(i, v.min() + i * width, v.min() + (i + 1) * width, int(n)) for i, n in enumerate(rows)])


def test_periods(spark, tables):
    days = {r.line_id: r for r in ledger.cast_posting_dates(spark, tables.path).dropDuplicates(["line_id"]).collect()}
    column = next(c for c in next(iter(days.values())).__fields__ if "day" in c)
    df = tables.lines.assign(day=pd.to_datetime(tables.lines.line_id.map(lambda i: days[i][column]), errors="coerce"))
    if df.line_id.duplicated().any():  # copies may differ in their dates; the job's own days are tested elsewhere
        df = df.drop_duplicates("line_id", keep=False)
    df = df[df.day.notna()]
    if len(df) < len(tables.lines):
        path = f"{spark.conf.get('spark.checkpoint.dir')}/lodestar-tests/periods-{id(tables)}"
        ids = spark.createDataFrame([(int(i),) for i in df.line_id], "line_id bigint")
        spark.read.parquet(f"{tables.path}/ledger_lines.parquet").join(ids, "line_id").write.mode("overwrite").parquet(f"{path}/ledger_lines.parquet")
    months = df.groupby(df.day.dt.to_period("M"))
    every = pd.period_range(df.day.min(), df.day.max(), freq="M")
    sums = [(str(p), float(months.get_group(p).amount_local_value.sum()) if p in months.groups else 0.0, len(months.groups.get(p, [])),
             int((months.get_group(p).amount_local_status == "ok").sum()) if p in months.groups else 0) for p in every]
    assert_same_rows(calendar.aggregate_time_monthly(spark, path).collect(), sums)
    amounts_ = [s for _, s, _, _ in sums]
    first, last = amounts_[0], amounts_[-1]
    assert_same_rows(calendar.trend_summary(spark, path).collect(), [(len(sums), sum(amounts_), sum(amounts_) / len(sums), first, last,
                     "up" if last > first else "down" if last < first else "flat", 100 * (last - first) / abs(first) if first else None)])
    want = []
    for mode, labels in (("MoM", df.day.dt.strftime("%Y-%m")), ("QoQ", df.day.dt.year.astype(str) + "Q" + df.day.dt.quarter.astype(str)), ("YoY", df.day.dt.strftime("%Y"))):
        before = None
        for period, total in df.groupby(labels).amount_local_value.sum().items():
            want.append((mode, period, total, before, None if before is None else total - before, 100 * (total - before) / abs(before) if before else None))
            before = total
    assert_same_rows(calendar.compare_periods(spark, path).collect(), want)


def test_campaign_correlations(spark, tables):
    df, pairs = tables.campaigns, []
    for i, a in enumerate(NUMBERS):
        for b in NUMBERS[i + 1:]:
            both = df[[a, b]].dropna().astype(float)
            r = float(np.corrcoef(both[a], both[b])[0, 1]) if len(both) > 1 and both.nunique().min() > 1 else None
            pairs.append((a.removesuffix("_value"), b.removesuffix("_value"), len(both), r, r is not None and abs(r) >= 0.7))
    same(spark, tables, campaigns.correlation_matrix, pairs)
    drivers = sorted(((a if b == "conversions" else b, r) for a, b, _, r, _ in pairs if "conversions" in (a, b) and r is not None), key=lambda x: (-abs(x[1]), x[0]))[:5]
    same(spark, tables, statistics.rank_drivers, [(name, r, abs(r), i) for i, (name, r) in enumerate(drivers, 1)])


def test_points_against_normal_quantiles(spark, tables):
    want = []
    for c in NUMBERS[1:]:
        x = np.sort(tables.campaigns[c].dropna().astype(float))
        normal = np.array([NormalDist().inv_cdf((i + 0.5) / len(x)) for i in range(len(x))])
        slope, start = np.polyfit(normal, x, 1)
        want += [(c, i + 1, v, q, start + slope * q, np.corrcoef(normal, x)[0, 1] ** 2) for i, (v, q) in enumerate(zip(x, normal))]
    same(spark, tables, campaigns.normal_quantiles, want)


def test_summary_report(spark, tables):
    got = {(r.section, r.column_name, r.metric): r.text if r.value is None else r.value for r in campaigns.summary_report(spark, tables.path).collect()}
    df = tables.campaigns
    for c in ("channel", "status", "region", "budget"):
        counts = df[c].value_counts()
        assert got["texts", c, "distinct"] == len(counts) and got["texts", c, "most_common"] == min(counts[counts == counts.max()].index)
        assert got["texts", c, "least_common"] == min(counts[counts == counts.min()].index) and math.isclose(got["texts", c, "missing_pct"], 100 * df[c].isna().mean(), abs_tol=1e-9)
    assert math.isclose(got["numbers", "spend", "mean"], df.spend.mean()) and got["table", "campaigns", "rows"] == len(df)
    assert abs(got["correlations", "budget / spend", "r"]) >= 0.7 and {section for section, *_ in got} == {"numbers", "texts", "outliers", "shape", "correlations", "table"}


def tail(density, start):
    """Upper tail of a density by the midpoint rule, the rest of the axis mapped to the unit interval."""
    u = (np.arange(2_000_000) + 0.5) / 2_000_000
    return float(np.mean(density(start + u / (1 - u)) / (1 - u) ** 2))


def test_statistical_tests(spark, tables):
    df, log_gamma = tables.campaigns, math.lgamma
    a, b = (df[df.channel == c].spend.dropna() for c in ("Email", "Search"))
    va, vb = a.var() / len(a), b.var() / len(b)
    t, d = (a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    student = math.exp(log_gamma((d + 1) / 2) - log_gamma(d / 2)) / math.sqrt(d * math.pi)
    same(spark, tables, statistics.t_test, [(len(a), len(b), a.mean(), b.mean(), t, d, 2 * tail(lambda x: student * (1 + x * x / d) ** (-(d + 1) / 2), abs(t)))])

    known = df.dropna(subset=["channel", "conversion_rate"])
    groups = known.groupby("channel").conversion_rate
    k, n = groups.ngroups, len(known)
    between = (groups.size() * (groups.mean() - known.conversion_rate.mean()) ** 2).sum()
    within = ((known.conversion_rate - groups.transform("mean")) ** 2).sum()
    f, p, q = between / (k - 1) / (within / (n - k)), k - 1, n - k
    scale = math.exp(log_gamma((p + q) / 2) - log_gamma(p / 2) - log_gamma(q / 2)) * (p / q) ** (p / 2)
    same(spark, tables, statistics.anova, [(k, n, p, q, f, tail(lambda x: scale * x ** (p / 2 - 1) * (1 + p * x / q) ** (-(p + q) / 2), f))])

    seen = pd.crosstab(df.channel, df.status).to_numpy()
    expected = np.outer(seen.sum(1), seen.sum(0)) / seen.sum()
    chi, dof = float(((seen - expected) ** 2 / expected).sum()), (seen.shape[0] - 1) * (seen.shape[1] - 1)
    same(spark, tables, statistics.chi_square, [(*seen.shape, int(seen.sum()), chi, dof, tail(
        lambda x: np.exp((dof / 2 - 1) * np.log(x) - x / 2 - dof / 2 * math.log(2) - log_gamma(dof / 2)), chi))])


def test_band_around_a_fit(spark, tables):
    df = tables.campaigns.dropna(subset=["leads", "conversions"])
    slope, intercept = np.polyfit(df.leads.astype(float), df.conversions.astype(float), 1)
    predicted = intercept + slope * df.leads.astype(float)
    low, high = np.percentile(df.conversions.astype(float) - predicted, [2.5, 97.5])
    same(spark, tables, statistics.regression_band, [(i, p, p + low, p + high) for i, p in zip(df.campaign_id, predicted)])


def test_recipe_steps(spark, tables):
    df = tables.campaigns
    band = [("unknown" if text is None else "large" if (v or 0) > 20000 else "medium" if (v or 0) >= 5000 else "small")
            for text, v in zip(map(value, df.budget), map(value, df.budget_value))]
    same(spark, tables, shaping.step_conditional, list(zip(df.campaign_id, map(value, df.budget), band)))

    tidy = df.assign(**{c: df[c].map(lambda x: x.strip() if isinstance(x, str) else None) for c in ("campaign_id", "campaign_name", "channel", "status", "region", "budget")})
    tidy["channel"] = tidy.channel.map(lambda x: "Email" if x and x.lower() == "e-mail" else x)
    kept = tidy[tidy.status == "Active"].drop(columns=["conversion_rate", "budget_status"])
    kept["start_date"] = kept.start_date.dt.date
    want = [[float(x) if c in ("spend", "ctr", "cpl", "budget_value") and x is not None else int(x) if isinstance(x, float) else x for c, x in zip(kept.columns, r)] for r in rows_of(kept)]
    same(spark, tables, shaping.recipe_replay, want)

    moves = tables.duck.sql("SELECT move_id, quantity FROM stock_moves").df()
    q1, q3 = moves.quantity.quantile([0.25, 0.75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    outside = (moves.quantity < low) | (moves.quantity > high)
    clips = q3 != q1 and outside.sum() / moves.quantity.count() < 0.05
    clipped = moves.quantity.clip(low, high) if clips else moves.quantity
    same(spark, tables, shaping.clean_clip_iqr, [(i, value(x), bool(o and clips)) for i, x, o in zip(moves.move_id.map(value), clipped, outside)])


def test_relationship_scores(spark, data_root):
    """All column pairs of the smallest tables scored with Python sets."""
    con, names = duck_for(f"{data_root}/sf0.001"), relations.PROPOSAL_TABLES
    kinds = {"BIGINT": "number", "INTEGER": "number", "DOUBLE": "number", "VARCHAR": "text", "DATE": "date", "TIMESTAMP": "date", "BOOLEAN": "boolean"}
    columns = []
    for at, t in enumerate(names):
        for c, kind, *_ in con.sql(f"DESCRIBE {t}").fetchall():
            family, seen = kinds[kind], set()
            for (v,) in con.sql(f"SELECT DISTINCT {c} FROM {t} WHERE {c} IS NOT NULL").fetchall():
                seen.add(re.sub(r"^(-?\d+)\.0$", r"\1", str(v).lower() if family == "boolean" else str(v).strip()))
            columns.append((at, t, c, family, seen))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    scored = {}
    for at, t, c, family, seen in columns:
        for to, u, d, other, values in columns:
            if at >= to:
                continue
            short, long = sorted((len(c), len(d)))
            name = 1.0 if c.replace("_", "") == d.replace("_", "") else 0.5 + 0.4 * short / long if c.endswith(d) or d.endswith(c) else 1 - distance(c, d) / long
            kind = 1.0 if family == other else {"number text": 0.45, "date text": 0.35}.get(" ".join(sorted((family, other))), 0.0)
            shared = len(seen & values)
            overlap = max(shared / max(1, len(seen | values)), 0.7 * shared / max(1, min(len(seen), len(values))))
            score = 0.3 * name + 0.2 * kind + 0.5 * overlap
            if (name >= 0.25 or kind >= 0.45) and score >= 0.45:
                scored.setdefault((t, u), []).append((-score, c, d, name, kind, overlap))
    want = {(t, c, u, d): (name, kind, overlap) for (t, u), found in scored.items() for _, c, d, name, kind, overlap in sorted(found)[:3]}
    got = {(r.left_table, r.left_column, r.right_table, r.right_column): r for r in relations.propose_relationships(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == set(want)
    for pair, r in got.items():
        if not {"loaded_at", "recorded_at", "created_at", "deadline"} & set(pair):  # times are written differently
            assert np.allclose([r.name_score, r.type_score, r.overlap], want[pair], atol=1e-9), pair
