"""Quality rules with cutoffs that provably reject few good texts.

Counts of symbols, repeated lines and repeated word triples are turned into measures. One rule
holds a cutoff for each measure and is tightened in a fixed order. Every stratum of the
documents gets the strictest rule for which an exact binomial test on labelled texts shows
that it rejects at most a small share of the good ones. The tests go from lenient to strict
and end at the first failure, so only the number of strata needs correcting for. A stratum
with too few labelled texts for a proof gets no cutoffs and keeps all that passes the fixed
base rules.

Everything is a DataFrame expression; the documents' words never leave their rows.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, inf, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

FALSE_REJECTION = 0.02
"""Largest share of good texts that all cutoffs of a stratum together may reject."""

CONFIDENCE_LOST = 0.05
"""Chance that the rule of any stratum breaks this promise."""

LEAST_GOOD = ceil(log(CONFIDENCE_LOST) / log(1 - FALSE_REJECTION))
"""Good texts without which no rule can be certified, not even one that rejects none of them."""

MEASURES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.5, 0.05, 0.01),
    "word_length": ("word_chars / greatest(n_words, 1)", 30.0, 10.0, 4.0),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.5, 0.2, 0.01),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.98, 0.3, 0.02),
}
"""Measure of a document and its loosest cutoff, one that ordinary prose keeps, and the strictest; greater values are worse."""

STEPS = 20


def tightened_rules() -> list[dict[str, float]]:
    """Cutoffs of all measures, each rule as strict as the one before or stricter.

    One measure after another goes down to what ordinary prose keeps, then all go on together.
    """
    rule, rules = dict.fromkeys(MEASURES, inf), []
    for name, (_, loosest, usual, _) in MEASURES.items():
        for i in range(STEPS + 1):
            rule = rule | {name: loosest + (usual - loosest) * i / STEPS}
            rules.append(rule)
    return rules + [{name: usual + (strictest - usual) * i / STEPS for name, (_, _, usual, strictest) in MEASURES.items()} for i in range(1, STEPS + 1)]


def text_counts(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns `keep` and counts of each whole text; null counts as a text without words.

    `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` and `n_dup_lines`
    (lines with a word; those equal to an earlier one), `n_repeat_words` (words in windows of
    three that occur twice or more). Repeated rows and nulls in `keep` pass through.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("__text"))
    rows = rows.select(*keep, "__text", F.regexp_extract_all("__text", F.lit(WORD), 0).alias("__words"),
                       F.filter(F.split("__text", "\n"), lambda line: line.rlike(WORD)).alias("__lines"))
    n = F.size("__words")
    rows = rows.select(*keep, "__words", n.cast("long").alias("n_words"), F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.size("__lines").cast("long").alias("n_lines"),
                       (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
                       F.length(F.bin(n)).cast("int").alias("__bits"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # A window is one number: a hash in the upper bits, its place in the lower ones. Sorted, equal windows are neighbours.
    window = F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)))
    rows = rows.select(*keep, *counts, "__bits", F.when(F.col("n_words") >= 3, F.slice(window, F.lit(1), F.size("__words") - 2)).alias("__windows"))
    rows = rows.select(*keep, *counts, "__bits", F.sort_array(F.transform("__windows", lambda h, i: F.call_function(
        "shiftleft", F.call_function("shiftright", h, F.col("__bits")), F.col("__bits")).bitwiseOR(i.cast("long")))).alias("__windows"))
    top = lambda x: F.call_function("shiftright", x, F.col("__bits"))
    same = F.filter("__windows", lambda x, i: top(x).eqNullSafe(top(F.get("__windows", i - 1))) | top(x).eqNullSafe(top(F.get("__windows", i + 1))))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bits")) - 1
    rows = rows.select(*keep, *counts, "__bits", same.alias("__same"))
    rows = rows.select(*keep, *counts, F.sort_array(F.transform("__same", lambda x: x.bitwiseAND(place))).alias("__places"))
    covered = F.transform("__places", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("__places", i + 1) - p, F.lit(3).cast("long"))))
    return rows.select(*keep, *counts, F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).alias("n_repeat_words"))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series eight places up."""
    x = n.cast("double") + 8
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - reduce(lambda a, b: a + b, [F.log(n + i) for i in range(1, 9)])


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial of n trials, for k below n * share; 1 for greater k.

    Terms shrink from k downwards, so their sum needs a few times the square root of k.
    """
    top = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
           + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    steps = F.least(k, (40 * F.sqrt(k + 1)).cast("long"))
    total = F.aggregate(F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>")),
                        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
                        lambda a, i: F.struct((a["term"] * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("term"),
                                              (a["sum"] + a["term"] * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("sum")))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.exp(top) * total["sum"])


def certified_cutoffs(good: DataFrame, stratum: str) -> DataFrame:
    """One row per stratum with enough good texts and a column per measure: its cutoff in the strictest certified rule, or null.

    Strata below `LEAST_GOOD` texts are left out, and don't count in the correction.
    """
    tightened = tightened_rules()
    rules = F.array(*[F.struct(*[F.lit(float(c)).alias(name) for name, c in rule.items()]) for rule in tightened])
    within = lambda rule: reduce(lambda a, b: a & b, [F.col(f"__{name}") <= rule[name] for name in MEASURES])
    passed = good.select(stratum, *[F.expr(measure).alias(f"__{name}") for name, (measure, *_) in MEASURES.items()]).select(
        stratum, F.size(F.filter(rules, within)).alias("__passed"))
    strata = stored(passed.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.sum((F.col("__passed") <= i).cast("long")) for i in range(len(tightened))]).alias("rejected")).where(F.col("n") >= LEAST_GOOD))
    allowed = CONFIDENCE_LOST / max(strata.count(), 1)
    certified = F.filter(F.transform("rejected", lambda k, i: F.when(binomial_tail(k, F.col("n"), FALSE_REJECTION) <= allowed, i)), lambda i: i.isNotNull())
    chosen = strata.select(stratum, F.get(rules, F.array_max(certified)).alias("rule"))
    return chosen.select(stratum, *[F.col(f"rule.{name}").alias(name) for name in MEASURES])


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its counts, `base_failed` and `kept`.

    `labels` holds ids and `quality`, 1 for good texts. The base rules reject texts of fewer
    than 50 words and texts more than half of whose words repeat in triples; a null text has
    no words. Repeated labels count by their smallest value, labels without id not at all.
    A null stratum is one of its own. Repeated documents get a row each.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(stratum).alias("stratum"), F.col(text_column).alias("text"))
    counts = stored(text_counts(rows, ["id", "stratum"]).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("quality"))
    good = counts.where(~F.col("base_failed")).join(marked.where("quality = 1"), "id", "left_semi")
    cutoffs = certified_cutoffs(good, "stratum").withColumnRenamed("stratum", "of").withColumnsRenamed({m: f"most_{m}" for m in MEASURES})
    broken = reduce(lambda a, b: a | b, [F.coalesce(F.expr(measure) > F.col(f"most_{name}"), F.lit(False)) for name, (measure, *_) in MEASURES.items()])
    out = counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("kept", ~F.col("base_failed") & ~broken)
    return out.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs per language."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
