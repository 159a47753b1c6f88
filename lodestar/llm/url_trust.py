"""Allow or block pages by rules on their URLs, and hosts that no rule names by the company they keep.

Trust starts at hosts whose pages the rules mostly allow and follows links: what a trusted host links to
is probably fine. Distrust starts at hosts whose pages the rules mostly block and follows links
backwards: who links to junk is probably junk. Both are personalised PageRanks over the links between
hosts. A page without a rule is blocked if its host has gathered more distrust than trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.sources.tables import read_table

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
"""Verdict, host (with its subdomains) and how the path starts; of several that fit a page, the longest holds."""

DAMPING = 0.7
"""The part of its trust that a host passes on."""
LEFT_OVER = 1e-3
"""The propagation ends when a step moves less than this part of what the seeds started with."""
MOST_BROADCAST = 100_000
"""Blocked hosts up to this number are sent to all tasks; beyond, pages and hosts meet by a salted join."""
SALTS = 16

_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without a URL or `://`."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_substr(after, F.lit("^[^/?#]+"))
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Text and verdict of the longest rule that fits a page, null if none does. The list is written by hand, so short."""
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    cases = [((host == of) | host.endswith("." + of)) & path.startswith(start) for _, of, start in longest]
    texts = [F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, of, start in longest]
    return reduce(lambda chain, case: chain.when(*case), zip(cases[1:], texts[1:]), F.when(cases[0], texts[0])) if rules else F.lit(None).cast(
        "struct<rule: string, verdict: string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target, weight (pages with such a link). Needs `host` and `html`."""
    linked = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1), lambda h: F.translate(h, _UPPER, _LOWER)))
    links = pages.select(F.col("host").alias("source"), F.explode(linked).alias("target"))
    return links.where("source != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """What every host gathers of each kind: kind, host, amount.

    `seeds`: kind ('trust' or 'distrust'), host, amount. A host passes DAMPING of what it receives on to its
    neighbours, by the weight of the links: trust forwards, distrust backwards. Every step is one join and
    one aggregate over the hosts reached, and is written down, so a lost executor costs one step only.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    out = ways.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    ways = stored(ways.join(out, ["kind", "source"]).select("kind", "source", "target", (DAMPING * F.col("weight") / F.col("all")).alias("share")))
    wave = stored(seeds.select("kind", "host", "amount"))
    gathered, start = wave, wave.agg(F.sum("amount")).first()[0]
    while start and not ways.isEmpty():
        wave = stored(wave.join(ways.withColumnRenamed("source", "host"), ["kind", "host"]).groupBy("kind", F.col("target").alias("host")).agg(
            F.sum(F.col("amount") * F.col("share")).alias("amount")))
        gathered = gathered.unionByName(wave)
        if (wave.agg(F.sum("amount")).first()[0] or 0.0) < LEFT_OVER * start:
            break
    return gathered.groupBy("kind", "host").agg(F.sum("amount").alias("amount"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Verdict on every page: its id, host, path, rule (null if none fits) and verdict.

    Seeds are the hosts with more than half of their pages allowed, or blocked, by rules. Pages without a
    URL, and hosts that nothing is known of, are allowed. Repeated rows are judged each; a null text has no links.
    """
    host, path = host_and_path(F.col(url_column).cast("string"))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"), F.col(html_column).cast("string").alias("html"))
    judged = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_verdict = {kind: F.count_if(F.col("found.verdict") == verdict) / F.count(F.lit(1)) for kind, verdict in (("trust", "allow"), ("distrust", "block"))}
    hosts = judged.where("host != ''").groupBy("host").agg(*[share.alias(kind) for kind, share in by_verdict.items()])
    seeds = hosts.select("host", F.when(F.col("trust") > 0.5, "trust").when(F.col("distrust") > 0.5, "distrust").alias("kind"), F.lit(1.0).alias("amount"))
    amounts = spread(seeds.where("kind is not null"), host_links(rows)).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0)).alias(kind) for kind in by_verdict])
    blocked = stored(amounts.where("distrust > trust").select("host", F.lit(True).alias("blocked")))
    pages_of = judged.select(id_column, "host", "path", "found")
    if blocked.count() <= MOST_BROADCAST:
        known = pages_of.join(F.broadcast(blocked), "host", "left")
    else:  # a host can hold a third of all pages: deal its pages out, and give every part the host's row
        salted = blocked.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        known = pages_of.withColumn("salt", F.pmod(F.xxhash64(id_column, "path"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"], "left")
    return known.select(id_column, "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as allowed or blocked, by RULES and by what its host links to and from."""
    return judge_pages(read_table(spark, data_dir, "pages"), RULES)
