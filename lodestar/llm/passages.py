"""Passages of 50 or more words that documents have in common with earlier ones, small changes included.

Each text is sampled by k-mers of words: the smallest hash of every window, so that two texts
with 23 equal words in a row share a seed. A seed is matched with its first occurrence in the
corpus and the one before. Where it has still more, and these two don't explain the words around it,
every run of 23 words there is looked up in the whole corpus, so that an equal run is found whichever
earlier document has it. The matches of two documents are chained in
order by a Fenwick tree that charges for gaps, chains are aligned word by word and extended to
both sides over changes of a few words, and aligned parts that touch are one passage, even if they come from several
earlier documents.

A text with many copies, or one that repeats itself, is in many chains. The words around each
chain's end in the earlier text are sent to the document once, and a chain that can't reach beyond
what is already aligned is left out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.textarrays import LOWER, mix, span_hashes, text_chunks, word_spans
from lodestar.sources.tables import read_table

K = 8
WINDOW = 16
LEAST_WORDS = 50
LEAST_PART = 16
"""Words of an aligned part, before parts are joined."""
MOST_GAP = 40
"""Words between two seeds of a chain."""
GAP_COST = 0.01
"""Charge for each word between two seeds, in either text. So low that a single seed reaches all others within `MOST_GAP`."""
MOST_CHANGED = 3
"""Neighbouring words that may differ between two runs of equal ones."""
RUN = K + WINDOW - 1
"""Equal words in a row that have a seed for certain."""
MARGIN = 2 * (K + WINDOW)
"""Words read on both sides of a chain: the rest of a run of equal words, a change, and a run too short for a seed."""
IDENTITY = 0.7
"""Share of equal words between two seeds from which the gap belongs to the passage."""
MOST_BROADCAST_LISTS = 500_000
MOST_BROADCAST_SPANS = 2_000_000
"""Lists of spans are sent to all executors up to these numbers of lists and of spans in them, else joined by a shuffle."""
BITS_PER_RUN = 32
MOST_BITS = 1 << 29
"""Bits of the filter of wanted runs that is sent to all executors: so many for each run, 64 MB at most. It only saves rows: runs are compared by their whole hashes."""


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), starts, ends, first


def seeds(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in it of the smallest k-mer of every window of each text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < K + WINDOW:
        return np.zeros(0, np.uint64), row[:0], row[:0]
    h = np.zeros(len(words) - K + 1, dtype=np.uint64)
    for k in range(K):
        h = mix(h + np.uint64(k + 1)) + words[k : k + len(h)]
    h = mix(h) >> np.uint64(1)
    h[row[: len(h)] != row[K - 1 :]] = np.iinfo(np.uint64).max
    low, reach = h, 1
    while reach < WINDOW:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    high = np.concatenate([np.zeros(WINDOW - 1, np.uint64), low, np.zeros(WINDOW - 1, np.uint64)])
    reach = 1
    while reach < WINDOW:
        high = np.maximum(high[:-reach], high[reach:])
        reach *= 2
    at = np.flatnonzero((high == h) & (h != np.iinfo(np.uint64).max))
    return h[at], row[at], at - first[row[at]]


def run_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the `RUN` words from each word on, of two halves that overlap."""
    h, length = words.astype(np.uint64), 1
    while length < RUN:
        step = min(length, RUN - length)
        h = mix(mix(h[:-step]) + h[step:])
        length += step
    return h


def chains(x: list[int], y: list[int]) -> list[list[int]]:
    """Chains of matches (x in one text, y in the other) that rise in both; the best one first, each match in one chain.

    A chain's score is its matches less a charge for the words between them. The charge splits
    into a part of each end, so the best predecessor is a prefix maximum in a Fenwick tree over y.
    If that one is too far away, the best of the near ones is looked for among the last few words.
    """
    rank = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    most = K + MOST_GAP
    for place, i in enumerate(order):
        best, r = (-np.inf, -1), rank[y[i]] - 1
        while r:
            best = max(best, tree[r])
            r &= r - 1
        if best[1] >= 0 and (x[i] - x[best[1]] > most or y[i] - y[best[1]] > most):
            best, k = (-np.inf, -1), place - 1
            while k >= 0 and x[i] - x[j := order[k]] <= most:
                if x[j] < x[i] and 0 < y[i] - y[j] <= most:
                    best = max(best, (score[j] + GAP_COST * (x[j] + y[j]), j))
                k -= 1
        before[i] = best[1]
        reached = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = 1 + (reached if before[i] >= 0 else 0)
        entry, r = (score[i] + GAP_COST * (x[i] + y[i]), i), rank[y[i]]
        while r <= len(rank):
            tree[r] = max(tree[r], entry)
            r += r & -r
    used, out = [False] * len(x), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


CHANGES = sorted(((p, q) for p in range(MOST_CHANGED + 1) for q in range(MOST_CHANGED + 1) if p or q), key=lambda c: (max(c), abs(c[0] - c[1])))


def reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far both texts agree from their starts on, over changes of a few words that `K` equal ones follow."""
    i = j = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        n = int(differ[0]) if len(differ) else n
        i, j = i + n, j + n
        next_a, next_b = ([t[k + c : k + c + K].tobytes() for c in range(MOST_CHANGED + 1)] for t, k in ((a, i), (b, j)))
        over = next(((p, q) for p, q in CHANGES if next_a[p] == next_b[q] and i + p + K <= len(a) and j + q + K <= len(b)), None)
        if over is None:
            return i, j
        i, j = i + over[0], j + over[1]


def align(a: np.ndarray, b: np.ndarray, at: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Parts of `a` that align with `b` along a chain of seeds, extended as far as they agree."""
    parts: list[list[int]] = []
    end_b = 0
    for x, y in at:
        if parts and (x < parts[-1][1] or y < end_b):
            continue
        same = 0
        if parts:
            between, other = a[parts[-1][1] : x], b[end_b:y]
            same = int((between == other).sum()) if len(between) == len(other) else sum(
                m.size for m in SequenceMatcher(None, between.tolist(), other.tolist(), autojunk=False).get_matching_blocks())
        if not parts or same < IDENTITY * max(len(between), len(other)):
            parts.append([x - reach(a[:x][::-1], b[:y][::-1])[0], x])
        more_a, more_b = reach(a[x:], b[y:])
        parts[-1][1], end_b = x + more_a, y + more_b
    return [(s, e) for s, e in parts if e - s >= LEAST_PART]


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a range to sorted spans and join those that touch, with at most one word between them."""
    i, j = bisect_left(spans, start - 1, key=lambda s: s[1]), bisect_right(spans, end + 1, key=lambda s: s[0])
    spans[i:j] = [(min([start, *(s for s, _ in spans[i:j])]), max([end, *(e for _, e in spans[i:j])]))]


def within(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    i = bisect_left(spans, end, key=lambda s: s[1])
    return i < len(spans) and spans[i][0] <= start


def _rows(df: DataFrame, schema: str, work: Callable[[dict], Iterator[tuple]], kinds: list[pa.DataType]) -> DataFrame:
    """Rows of `schema` that `work` makes of each row."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                columns = list(zip(*(r for row in batch.slice(part, 500).to_pylist() for r in work(row)))) or [()] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return df.mapInArrow(run, schema)


def _sendable(lists: DataFrame, spans: str) -> DataFrame:
    """A stored table of lists, marked for broadcast if it is small."""
    n, inside = lists.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(spans)), F.lit(0))).first()
    return F.broadcast(lists) if n <= MOST_BROADCAST_LISTS and inside <= MOST_BROADCAST_SPANS else lists


def _aligned_parts(linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Parts (`id`, `s`, `e`, `source`) in which a document's text aligns with an earlier one along a chain.

    Rows without `source` are runs of words with their hash `run`, which are to be looked up: those of the spans
    without source in `linked`, except where parts cover them or all that may be covered is too short for a passage.
    """
    place = ["source", "source_s", "source_e"]
    wanted = stored(linked.where("source is not null").groupBy(F.col("source").alias("id")).agg(F.collect_set(F.struct("source_s", "source_e")).alias("spans")))

    def words_of(text: str) -> np.ndarray:
        raw = text.encode()
        return _words(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]))[0].astype(np.uint32)

    def cut(row: dict) -> Iterator[tuple]:
        words = words_of(row["text"])
        for span in row["spans"]:
            yield row["id"], span["source_s"], span["source_e"], words[span["source_s"] : span["source_e"]].tobytes()

    slices = stored(_rows(texts.join(_sendable(wanted, "spans"), "id"), "source long, source_s long, source_e long, words binary", cut, [pa.int64()] * 3 + [pa.binary()]))
    others = linked.select("id", *place).distinct().join(slices, place).groupBy("id").agg(F.collect_list(F.struct(*place, "words")).alias("others"))
    own = linked.groupBy("id").agg(F.collect_list(F.struct("s", "e", *place, "x", "y")).alias("chains"))

    def aligned(row: dict) -> Iterator[tuple]:
        words, spans, others = words_of(row["text"]), [], {}
        for o in row["others"]:
            others.setdefault((o["source"], o["source_s"], o["source_e"]), []).append(np.frombuffer(o["words"], dtype=np.uint32))
        for c in sorted((c for c in row["chains"] if c["source"] is not None), key=lambda c: (c["s"] - c["e"], c["source"], c["s"], c["source_s"])):
            if within(spans, c["s"], min(c["e"], len(words))):
                continue
            for other in others[c["source"], c["source_s"], c["source_e"]]:
                for s, e in align(words[c["s"] : c["e"]], other, list(zip(c["x"], c["y"]))):
                    add_span(spans, c["s"] + s, c["s"] + e)
                    yield row["id"], c["s"] + s, c["s"] + e, c["source"], None
        crowded = [(c["s"], min(c["e"], len(words))) for c in row["chains"] if c["source"] is None]
        crowded = [(s, e) for s, e in crowded if not within(spans, s, e)]
        if crowded:
            hashes, reached = run_hashes(words).view(np.int64), list(spans)
            for s, e in crowded:
                add_span(reached, s, e)
            long = [(s, e) for s, e in reached if e - s >= LEAST_WORDS]
            for s, e in crowded:
                if within(long, s, e):
                    yield from ((row["id"], at, at + RUN, None, int(hashes[at])) for at in range(s, e - RUN + 1) if not within(spans, at, at + RUN))

    return _rows(texts.join(own.join(others, "id"), "id"), "id long, s long, e long, source long, run long", aligned, [pa.int64()] * 5)


def run_filter(runs: DataFrame) -> tuple[np.ndarray, int]:
    """A Bloom filter of the hashes `run`, in words of 64 bits, and its number of bits; each hash sets the bits that its two halves point to.

    It grows with the number of runs, so that the share of others that pass stays the same.
    """
    hashes = runs.select("run").distinct()
    bits = min(BITS_PER_RUN * hashes.count(), MOST_BITS)
    halves = F.array(F.col("run").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("run", 32))
    bit = hashes.select(F.explode(halves).alias("half")).select(F.shiftright(F.col("half") * bits, 32).alias("bit"))
    word = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")).toArrow()
    words = np.zeros(bits // 64 + 1, dtype=np.uint64)
    words[word["word"].to_numpy()] = word["set"].to_numpy().view(np.uint64)
    return words, bits


def may_hold(words: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Which hashes pass a filter: all that it was made of, and about one in 250 others."""
    found = np.ones(len(hashes), dtype=bool)
    for half in (hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)):
        bit = half * np.uint64(bits) >> np.uint64(32)
        found &= words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) > 0
    return found


def places_of_runs(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """`run` and `source` (a document that has it) for every hash `run`, and for a few others; documents next to each other give one row for a run."""
    sent = runs.sparkSession.sparkContext.broadcast(run_filter(runs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in text_chunks(batch.column(1)):
                words, _, _, begins = _words(data, offsets)
                row = np.repeat(np.arange(end - first), np.diff(begins))
                hashes = run_hashes(words.astype(np.uint32))
                at = np.flatnonzero(may_hold(*sent.value, hashes) & (row[: len(hashes)] == row[RUN - 1 :]))
                found, source = hashes[at], ids[first:end][row[at]]
                order = np.lexsort((source, found))
                found, source = found[order], source[order]
                new = np.append(True, found[1:] != found[:-1])[: len(found)]
                yield pa.record_batch([pa.array(found[new].view(np.int64)), pa.array(source[new])], ["run", "source"])

    return texts.mapInArrow(search, "run long, source long")


def _earlier_runs(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """The runs (`id`, `s`, `e`, `run`) that an earlier document has, with the first such document as `source`."""
    if runs.isEmpty():
        return runs.select("id", "s", "e", F.col("id").alias("source"))
    firsts = places_of_runs(runs, texts).groupBy("run").agg(F.min("source").alias("source"))
    return runs.join(firsts, "run").where("source < id").select("id", "s", "e", "source")


def _joined(parts: DataFrame) -> DataFrame:
    """Aligned parts that touch, as one row with `start`, `length` and the `sources` of all."""
    def joined(row: dict) -> Iterator[tuple]:
        start, end, sources = None, -2, set()
        for p in [*row["parts"], {"s": 1 << 60, "e": 1 << 60, "source": None}]:
            if p["s"] > end + 1:
                if start is not None:
                    yield row["id"], start, end - start, sorted(sources)
                start, end, sources = p["s"], p["e"], set()
            end = max(end, p["e"])
            sources.add(p["source"])

    parts = parts.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("s", "e", "source"))).alias("parts"))
    return _rows(parts, "id long, start long, length long, sources array<long>", joined, [pa.int64()] * 3 + [pa.list_(pa.int64())])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per passage that an earlier document has: `doc_id`, `start` and `length` in words, `sources` (earlier documents that together have it).

    Documents are ordered by their integer ids. A passage has 50 words or more; case and white
    space don't matter. Repeats within one document don't count. Null and short texts have no
    passages; rows without id are left out; of rows that repeat an id with different texts,
    each is searched. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                words, _, _, begins = _words(data, offsets)
                h, row, at = seeds(words, begins)
                ids = batch.column(0).to_numpy()[first:end][row]
                yield pa.record_batch([pa.array(h.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32))], ["seed", "id", "at"])

    order, place = Window.partitionBy("seed").orderBy("id", "at"), F.struct("id", "at")
    found = (texts.mapInArrow(sample, "seed long, id long, at int")
             .withColumns({"head": F.first(place).over(order), "before": F.lag(place).over(order), "more": F.row_number().over(order) > 3})
             .where("before is not null"))
    matches = found.select("id", "at", "more", F.explode(F.array_distinct(F.array("head", "before"))).alias("e")).where("id != e.id")
    matches = matches.groupBy("id").agg(F.collect_list(F.struct("e.id", "at", F.col("e.at").alias("other"), "more")).alias("matches"))

    def chained(row: dict) -> Iterator[tuple]:
        by_source: dict[int, list[tuple[int, int]]] = {}
        for m in row["matches"]:
            by_source.setdefault(m["id"], []).append((m["at"], m["other"]))
        for source, pairs in by_source.items():
            x, y = [p[0] for p in pairs], [p[1] for p in pairs]
            for chain in chains(x, y):
                a, b = max(0, x[chain[0]] - MARGIN), max(0, y[chain[0]] - MARGIN)
                yield (row["id"], a, x[chain[-1]] + K + MARGIN, source, b, y[chain[-1]] + K + MARGIN, [x[i] - a for i in chain], [y[i] - b for i in chain])
        crowded: list[tuple[int, int]] = []
        for at in sorted({m["at"] for m in row["matches"] if m["more"]}):
            add_span(crowded, max(0, at - WINDOW + 1), at + RUN)
        yield from ((row["id"], s, e, *[None] * 5) for s, e in crowded)

    schema = "id long, s long, e long, source long, source_s long, source_e long, x array<long>, y array<long>"
    linked = stored(_rows(matches, schema, chained, [pa.int64()] * 6 + [pa.list_(pa.int64())] * 2))
    found = stored(_aligned_parts(linked, texts))
    runs = found.where("source is null").drop("source")
    return _joined(found.where("source is not null").drop("run").unionByName(_earlier_runs(runs, texts))).where(F.col("length") >= LEAST_WORDS).withColumnRenamed("id", id_column)


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the given passages (`start` and `length` in words); all columns stay."""
    lists = stored(passages.groupBy(F.col(id_column).alias("__id")).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("__spans")))

    @F.pandas_udf("string")
    def without(texts, spans):
        out = []
        for text, own in zip(texts, spans):
            if text is not None and own is not None:
                raw = text.encode()
                starts, ends, _ = word_spans(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]))
                kept, at = [], 0
                for span in own:
                    kept.append(raw[at : starts[span["start"]]])
                    at = ends[span["start"] + span["length"] - 1]
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        return type(texts)(out, dtype=object)

    joined = docs.join(_sendable(lists, "__spans"), F.col(id_column) == F.col("__id"), "left")
    return joined.select(*[without(c, "__spans").alias(c) if c == text_column else F.col(c) for c in docs.columns])


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 or more words that a document has in common with an earlier one."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
