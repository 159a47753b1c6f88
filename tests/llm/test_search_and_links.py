"""Lexical search, URL verdicts and the prefix trie against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestar.llm import lexical_search, url_trust
from lodestar.llm.prefix_trie import conversation_trie
from lodestar.llm.scans import join_unique, places
from tests.compare import assert_same_rows
from tests.conftest import duck_for

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def ranked(docs, queries, k):
    """Every document scored for every query by the formula."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            norm = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding[t] + 1)))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) & set(c))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def invented(seed, n):
    """Texts made up of few words, so that many documents tie."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.choice([0, 1, 3, 20, 90]))) for _ in range(n)]


def test_shard_search_skips_blocks_and_loses_nothing(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    docs, queries = list(enumerate(invented(1, 900))), invented(2, 60)
    hashes = [np.unique(np.concatenate([h for _, h, _ in lexical_search.text_terms(pa.array([q]))] or [np.zeros(0, np.uint64)])) for q in queries]
    vocabulary = np.unique(np.concatenate(hashes))
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs]), pa.array([t for _, t in docs])], ["id", "text"])
    (row,) = (r for b in lexical_search.build_shards(vocabulary)([batch]) for r in b.to_pylist())
    holding = np.zeros(len(vocabulary), np.int64)
    holding[row["terms"]] = row["sizes"]
    weights = np.floor(1000 * np.log((2 * row["docs"] + 2) / (2 * holding + 1))).astype(np.int64)
    opened, got = [], []
    for item, found in enumerate(hashes):
        shard = lexical_search.Shard(row, weights, row["docs"], row["tokens"])
        ids, scores = shard.search(np.searchsorted(vocabulary, found).tolist(), 5)
        got += [(item, rank, i, s) for rank, (i, s) in enumerate(zip(ids.tolist(), scores.tolist()), 1)]
        opened.append(len(shard.decoded) < sum(end - first for first, end, _, _ in (shard.lists[t] for t in np.searchsorted(vocabulary, found).tolist() if t in shard.lists)))
    assert got == ranked(docs, list(enumerate(queries)), 5)
    assert sum(opened) > 10


def test_search_with_odd_rows(spark):
    docs = [(i, t) for i, t in enumerate(invented(3, 200) + ["", None, "ÄB äb 日本", "x" * 100_000 + " w1", "w5 W5 w-5"])]
    queries = [(1, "w1 W2, w40"), (2, "äb 日本"), (3, None), (4, ""), (5, "nowhere"), (6, "w5 5"), (None, "w1"), (7, " ".join(invented(4, 5)))]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id bigint, text string, item_id string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = lexical_search.search_documents(df, asked, 7)
    assert_same_rows(got.collect(), ranked(docs, [q for q in queries if q[0]], 7))
    assert lexical_search.search_documents(df.limit(0), asked).count() == lexical_search.search_documents(df, asked.limit(0)).count() == 0


def test_search_matches_sql_statement(spark, sf001):
    assert_same_rows(lexical_search.ranked_documents(spark, sf001).collect(), duck_for(sf001).execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())


def rule_by_hand(url, rules=url_trust.RULES):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    fits = [of + start for _, of, start in rules if (host == of or host.endswith("." + of)) and path.startswith(start)]
    return host, path, max(fits, key=len, default=None)


def test_rules_on_urls(spark, sf001):
    urls = [None, "", "no scheme", "http://", "http://A.NET/es/1?x=/fr/", "https://net/fr/", "x://www.Example.com/en/2", "x://wwwexample.com/en/", "x://b.www.example.com/en/",
            "x://example.com", "x://example.com?/en/", "http://a.net#/es/", "a://b.net/es", "http://Ünet.org/a\nb", "http://x.com://y.net/es/"]
    known = [r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls + known)], "page_id bigint, url string, html string, rule string")
    got = {r.page_id: r for r in url_trust.judge_pages(pages, url_trust.RULES).collect()}
    verdicts = {of + start: verdict for verdict, of, start in url_trust.RULES}
    for i, url in enumerate(urls + known):
        host, path, rule = rule_by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert rule is None or got[i].verdict == verdicts[rule]
    assert got[0].verdict == "allow" and url_trust.judge_pages(pages.limit(0), url_trust.RULES).count() == 0


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_hosts_are_judged_by_their_links(spark, monkeypatch, most_broadcast):
    """Pages made up for the test: `farm` links to a blocked host, `shop` is linked to by a trusted one."""
    monkeypatch.setattr(url_trust, "MOST_BROADCAST", most_broadcast)
    links = {"good.com": ["shop.org", "good.com"], "farm.org": ["bad.net", "bad.net"], "ring.org": ["farm.org"], "shop.org": ["bad.net", "good.com"], "alone.org": [], "bad.net": ["good.com"]}
    rules = [("allow", "good.com", "/"), ("block", "bad.net", "/x")]
    rows = [(f"http://{host}/{path}", " ".join(f'<a class=b HREF="//{to.upper()}/1">' for to in links[host])) for host in links for path in ("x1", "x2", "y")]
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    got = {r.url: r.verdict for r in pages.join(url_trust.judge_pages(pages, rules), "page_id").collect()}
    assert {u for u, v in got.items() if v == "block"} == {f"http://{h}/{p}" for h in ("farm.org", "ring.org", "bad.net") for p in ("x1", "x2", "y")}

    hosts = sorted(links)
    step = np.zeros((2, len(hosts), len(hosts)))
    for host, targets in links.items():
        for to in set(targets) - {host}:
            step[0, hosts.index(host), hosts.index(to)] = step[1, hosts.index(to), hosts.index(host)] = 1
    step = url_trust.DAMPING * step / np.maximum(step.sum(2, keepdims=True), 1)
    start = np.array([[h == "good.com" for h in hosts], [h == "bad.net" for h in hosts]], float)
    exact = [np.linalg.solve(np.eye(len(hosts)) - step[i].T, start[i]) for i in (0, 1)]
    seeds = spark.createDataFrame([("trust", "good.com", 1.0), ("distrust", "bad.net", 1.0)], "kind string, host string, amount double")
    host_pages = pages.withColumn("host", url_trust.host_and_path(F.col("url"))[0])
    for r in url_trust.spread(seeds, url_trust.host_links(host_pages)).collect():
        assert abs(r.amount - exact[r.kind == "distrust"][hosts.index(r.host)]) < 0.01


def trie(convs):
    """All nodes of the prefix trie of {conv_id: [(role, text), ...]}, built one by one."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        own = sums.setdefault(node, [0, 0, 0])
        own[1] = own[1] or 1
        if node:
            own[2] += (len(members[node]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", node[-1][1]))
            above = sums.setdefault(node[:-1], [0, 0, 0])
            above[0], above[1], above[2] = above[0] + 1, above[1] + own[1], above[2] + own[2]
    return [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *sums[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(n)).encode()).hexdigest()) for n, m in members.items()]


def test_trie_of_wide_deep_and_empty_conversations(spark):
    """Turns made up for the test: shared starts, copies, one very long conversation, some without turns."""
    rng = random.Random(5)
    convs = {c: [("user", rng.choice(["hi", "hi there", ""])), *[("bot", f"{rng.choice('ab')} x\ty") for _ in range(rng.randrange(6))]] for c in range(0, 900, 3)}
    convs |= {1: [], 4: [], 10_000_000_000: [("user", "hi")] * 3000, 7: [("user", "hi")] * 2500, 8: [("", "")]}
    rows = [(c, i, role or None, text or None) for c, turns in convs.items() for i, (role, text) in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, place bigint, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    assert_same_rows(conversation_trie(turns, ids).collect(), trie(convs))
    assert conversation_trie(turns.limit(0), ids.limit(0)).count() == 0


def test_places_and_joins_with_a_heavy_key(spark):
    rows = spark.range(9000).select(F.when(F.col("id") % 3 != 0, 1).otherwise(F.col("id")).alias("k"), (9000 - F.col("id")).alias("x")).repartition(6)
    got = places(rows, "k", ["x"]).where("k = 1").orderBy("x").collect()
    assert [r.place for r in got] == list(range(1, len(got) + 1)) and len(got) > 5999
    names = rows.select("k").distinct().where("k != 3").withColumn("name", F.concat(F.lit("n"), "k"))
    assert_same_rows(join_unique(rows, names, ["k"]).select("k", "x", "name").collect(), rows.join(names, "k").select("k", "x", "name").collect())
