"""Remove lines that repeat earlier lines of the corpus, word for word or nearly so.

Lines are sets of lower-cased words; two match at a Jaccard similarity of 0.75 or more. Each
distinct line orders its words from rare to common. Two matching lines that share a rare word
have it among the first words of both, so each of those is a join key. If they share none, all
rare words are among the few that differ, and somewhere in a short prefix of the others both have the
same two neighbours: such pairs are keys too. So no key is on many lines unless they are alike.

A line needs only one earlier match to go. Lines with the same key are sorted, and each is compared with
the ones before it; lengths, places of the key and parities of the words rule most pairs out:
each word that only one of two lines has changes one bit of the parities. A line with many possible
matches is first checked against the nearest; only lines that these don't settle meet the rest
of their groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.textarrays import mix, span_hashes, text_chunks, word_spans
from lodestar.sources.tables import read_table

SIMILARITY = 0.75
"""At least 0.5, so that the words of a matching line differ in less than the half."""

WORD_BUCKETS = 1 << 24
"""Entries of the table of common words, one byte each, that is sent to all executors."""

RARE_SHARE = 200_000
LEAST_RARE = 64
MOST_RARE = 4_096
"""A word is rare up to one in `RARE_SHARE` of all words, within these numbers of occurrences."""

MOST_COMPARED = 4_096
MOST_MATCHES = 4
"""Lines before it with the same key that a line is compared with at once, and possible matches that are checked first."""

SORTED_ROWS = 100_000
"""Rows of sorted keys that are compared at a time."""

MOST_BROADCAST_ROWS = 1_000_000
MOST_BROADCAST_LINES = 4_000_000
"""The lists of lines to remove are sent to all executors up to this size (about 50 MB), else joined by a shuffle."""

HASH_BITS, RANK_BITS = 40, 4

HAS_WORD = r"[^\x20\x09-\x0D]"
RARE_WHITE = r"[\x09-\x0D]"


def _words(line: Column) -> Column:
    """The lower-cased words of a line. Only blanks split, which needs no regular expression; other white space becomes a blank first."""
    blanks = F.when(line.rlike(RARE_WHITE), F.regexp_replace(line, RARE_WHITE, " ")).otherwise(line)
    return F.array_remove(F.split(F.lower(blanks), " "), "")


def word_ranks(texts: DataFrame) -> np.ndarray:
    """For each bucket of word hashes 0 if its words are rare, else 1 to 15 by the logarithm of their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                starts, ends, _ = word_spans(data, offsets)
                words, n = np.unique(span_hashes(data, starts, ends) & np.uint64((1 << HASH_BITS) - 1), return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = stored(texts.select(F.lower("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > LEAST_RARE))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rare = min(max(total // RARE_SHARE, LEAST_RARE), MOST_RARE)
    rank = F.least(F.lit(15), 1 + F.floor(F.log2(F.col("n") / rare))).cast("int")
    buckets = counts.where(F.col("n") > rare).groupBy((F.col("word") % WORD_BUCKETS).cast("int").alias("bucket")).agg(F.max(rank).alias("rank")).toArrow()
    ranks = np.zeros(WORD_BUCKETS, dtype=np.uint8)
    ranks[buckets["bucket"].to_numpy()] = buckets["rank"].to_numpy()
    return ranks


def ordered_words(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of every line as numbers that sort from rare to common, and the line of each."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends) & np.uint64((1 << HASH_BITS) - 1)
    words |= ranks[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)].astype(np.uint64) << np.uint64(HASH_BITS)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
    words = np.sort(words | row << np.uint64(HASH_BITS + RANK_BITS))
    words = words[np.append(True, words[1:] != words[:-1])[: len(words)]]
    return words & np.uint64((1 << HASH_BITS + RANK_BITS) - 1), (words >> np.uint64(HASH_BITS + RANK_BITS)).astype(np.int64)


def line_keys(words: np.ndarray, row: np.ndarray, rows: int) -> dict[str, np.ndarray]:
    """`key`, its line as `row`, `n` (words), `at` (place of the key), `sure` (words before it that a match by this key lacks) and 128 parity bits.

    With r rare words that the other line lacks, at most d of the others are in only one of
    the two. Their merged order can't alternate for more than 2 d + 1 words; the next two are
    neighbours that both lines have.
    """
    n = np.bincount(row, minlength=rows)
    first = np.cumsum(n) - n
    at, common = np.arange(len(row)) - first[row], words >> np.uint64(HASH_BITS) > 0
    rare = n - np.bincount(row[common], minlength=rows)
    lacking = np.floor(n * (1 - SIMILARITY) + 1e-9).astype(np.int64)
    others = np.floor((n - rare) * (1 / SIMILARITY - 1) + 1e-9).astype(np.int64) - rare
    single = np.flatnonzero((~common & (at <= lacking[row])) | (n[row] == 1))
    paired = common & (rare <= lacking)[row] & (at - rare[row] <= 2 * others[row]) & (at + 1 < n[row])
    paired = np.flatnonzero(paired & (others >= 0)[row])
    keys = np.concatenate([mix(words[single]), mix(mix(words[paired]) + words[paired + 1])])
    places = np.concatenate([single, paired])
    bits = np.uint64(1) << (words & np.uint64(63))
    half = (words & np.uint64(64)) > 0
    has = np.flatnonzero(n)
    parities = np.zeros((2, rows), dtype=np.uint64)
    if len(has):
        parities[:, has] = [np.bitwise_xor.reduceat(np.where(half == side, bits, np.uint64(0)), first[has]) for side in (False, True)]
    of = row[places]
    return {"key": keys.view(np.int64), "row": of, "n": n[of], "at": at[places], "sure": np.concatenate([at[single], rare[row[paired]]]),
            "p0": parities[0, of].view(np.int64), "p1": parities[1, of].view(np.int64)}


KEY_NUMBERS = {"key": pa.int64(), "n": pa.int32(), "at": pa.int32(), "sure": pa.int32(), "p0": pa.int64(), "p1": pa.int64()}


def _keyed(lines: DataFrame, ranks: np.ndarray) -> DataFrame:
    """`doc`, `line` and the numbers of each key of the lines."""
    sent = lines.sparkSession.sparkContext.broadcast(ranks)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(2), 1_000_000):  # fewer lines than 2^20, as none is empty
                found = line_keys(*ordered_words(data, offsets, sent.value), end - first)
                place = pa.array(found["row"] + first)
                yield pa.record_batch([batch.column(0).take(place), batch.column(1).take(place), *(pa.array(found[c]).cast(t) for c, t in KEY_NUMBERS.items())],
                                      ["doc", "line", *KEY_NUMBERS])

    kind = lines.schema["doc"].dataType.simpleString()
    return lines.select("doc", "line", F.lower("text")).mapInArrow(keys, f"doc {kind}, line int, key long, n int, at int, sure int, p0 long, p1 long")


def possible_matches(rows: dict[str, np.ndarray], new: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (later, earlier) of sorted rows with one key that may match, from row `new` on, and the rows that have more of them.

    `place` numbers the rows of each key. The nearest `MOST_MATCHES` of a row are returned.
    """
    later, earlier, found = [], [], np.zeros(len(place), dtype=np.int32)
    n, at, sure = rows["n"], rows["at"], rows["sure"]
    between, after, parities = at - sure, n - at, [rows[p].view(np.uint64) for p in ("p0", "p1")]
    i = np.arange(new, len(place))
    for back in range(1, MOST_COMPARED + 1):
        i = i[(place[i] >= back) & (found[i] <= MOST_MATCHES)]
        if not len(i):
            break
        j = i - back
        most = (n[i] + n[j]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9
        near = sure[i] + sure[j] + np.abs(between[i] - between[j]) + np.abs(after[i] - after[j]) <= most
        a, b, most = i[near], j[near], most[near]
        near = sum(np.bitwise_count(p[a] ^ p[b]).astype(np.int32) for p in parities) <= most
        a, b = a[near], b[near]
        found[a] += 1
        kept = found[a] <= MOST_MATCHES
        later.append(a[kept])
        earlier.append(b[kept])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *later]), np.concatenate([none, *earlier]), found > MOST_MATCHES


def _compared(keyed: DataFrame) -> DataFrame:
    """Possible matches (`doc`, `line`, `e_doc`, `e_line`), and with `e_line` null all rows of the keys that have more than these.

    Of those rows, `more` marks the lines that have more themselves; the others are compared with all before them.
    """
    names = ["doc", "line", *KEY_NUMBERS]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told, start, waiting, size = None, False, 0, [], 0

        def work() -> Iterator[pa.RecordBatch]:
            nonlocal held, told, start
            new = held.num_rows if held else 0
            table = pa.Table.from_batches([*(held.to_batches() if held else []), *waiting]).combine_chunks()
            rows = {c: table[c].to_numpy() for c in KEY_NUMBERS}
            change = np.append(True, rows["key"][1:] != rows["key"][:-1])
            group, first = np.cumsum(change) - 1, np.flatnonzero(change)
            place = np.arange(len(group)) - first[group] + np.where(group == 0, start, 0)
            later, earlier, more = possible_matches(rows, new, place)
            more |= place > MOST_COMPARED
            many = np.bincount(group, more) > 0
            many[0] |= told
            listed = many[group]
            listed[:new] &= not told
            listed = np.flatnonzero(listed)
            pairs, whole = table.select(["doc", "line"]), table.take(pa.array(listed))
            for part in (pa.table([*pairs.take(pa.array(later)).columns, *pairs.take(pa.array(earlier)).columns, *(pa.nulls(len(later), t) for t in KEY_NUMBERS.values()),
                                   pa.nulls(len(later), pa.bool_())], names=[*names[:2], "e_doc", "e_line", *KEY_NUMBERS, "more"]),
                         pa.table([whole["doc"], whole["line"], pa.nulls(len(listed), whole["doc"].type), pa.nulls(len(listed), pa.int32()), *(whole[c] for c in KEY_NUMBERS),
                                   pa.array(more[listed])], names=[*names[:2], "e_doc", "e_line", *KEY_NUMBERS, "more"])):
                yield from part.to_batches(max_chunksize=50_000)
            keep = max(first[-1], len(group) - MOST_COMPARED) if many[-1] else first[-1]
            told, start, held = bool(many[-1]), int(place[keep]), table.slice(keep)

        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= SORTED_ROWS:
                yield from work()
                waiting, size = [], 0
        if size:
            yield from work()

    kind = keyed.schema["doc"].dataType.simpleString()
    return keyed.repartition("key").sortWithinPartitions("key", "doc", "line").select(names).mapInArrow(
        compare, f"doc {kind}, line int, e_doc {kind}, e_line int, key long, n int, at int, sure int, p0 long, p1 long, more boolean")


def _at_lines(text: Column, at: Column, pick: Callable[[Column, Column], Column]) -> Column:
    """`pick(lines, i)` for every i in `at`. The outer transform splits the text once; in the inner one the split would run for each line."""
    return F.get(F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(at, lambda i: pick(lines, i))), 0)


def _line_lists(places: DataFrame) -> DataFrame:
    """`__doc` and the sorted set `__lines` of its places (`doc`, `line`); marked for broadcast if it is small."""
    lists = stored(places.groupBy(F.col("doc").alias("__doc")).agg(F.sort_array(F.collect_set("line")).alias("__lines")))
    docs, lines = lists.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("__lines")), F.lit(0))).first()
    return F.broadcast(lists) if docs <= MOST_BROADCAST_ROWS and lines <= MOST_BROADCAST_LINES else lists


def _pick_lines(texts: DataFrame, lists: DataFrame, listed: bool) -> DataFrame:
    """`doc`, `line` and `text` of the lines with words that a list names, or of those that none names."""
    every = F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1)
    at = F.col("__lines") if listed else F.when(F.col("__lines").isNull(), every).otherwise(F.array_except(every, "__lines"))
    rows = texts.where("text is not null").join(lists, F.col("doc").eqNullSafe(F.col("__doc")), "inner" if listed else "left")
    rows = rows.select("doc", F.explode(_at_lines(F.col("text"), at, lambda lines, i: F.struct(i.alias("line"), F.get(lines, i).alias("text")))).alias("at"))
    return rows.select("doc", "at.line", "at.text").where(F.col("text").rlike(HAS_WORD))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct later lines (`doc`, `line`) of the pairs that match their earlier line."""
    pairs = stored(pairs.distinct())
    places = pairs.select(F.col("doc"), F.col("line")).unionByName(pairs.select(F.col("e_doc").alias("doc"), F.col("e_line").alias("line")))
    words = _pick_lines(texts, _line_lists(places), True).select("doc", "line", F.array_distinct(_words(F.col("text"))).alias("words")).dropDuplicates(["doc", "line"])
    earlier = words.select(F.col("doc").alias("e_doc"), F.col("line").alias("e_line"), F.col("words").alias("e_words"))
    both = F.size(F.array_intersect("words", "e_words"))
    return (pairs.join(words, ["doc", "line"]).join(earlier, ["e_doc", "e_line"])
            .where(both >= SIMILARITY * (F.size("words") + F.size("e_words") - both) - 1e-9).select("doc", "line").distinct())


def near_repeats(lines: DataFrame, texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """`doc` and `line` of the lines that nearly repeat an earlier one of `lines`, which are distinct."""
    compared = stored(_compared(_keyed(lines, ranks)))
    settled = stored(_verified(compared.where("e_line is not null").select("doc", "line", "e_doc", "e_line"), texts))
    groups = compared.where("e_line is null").drop("e_doc", "e_line")
    rest = groups.where("more").join(settled, ["doc", "line"], "left_anti")
    earlier = groups.select("key", *[F.col(c).alias(f"e_{c}") for c in groups.columns if c not in ("key", "more")])

    def apart(of: Callable[[str], Column]) -> Column:
        return F.abs(of("") - of("e_"))

    most = (F.col("n") + F.col("e_n")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9
    differ = F.col("sure") + F.col("e_sure") + apart(lambda e: F.col(f"{e}at") - F.col(f"{e}sure")) + apart(lambda e: F.col(f"{e}n") - F.col(f"{e}at"))
    parities = F.bit_count(F.col("p0").bitwiseXOR(F.col("e_p0"))) + F.bit_count(F.col("p1").bitwiseXOR(F.col("e_p1")))
    rest = rest.join(earlier, "key").where((F.struct("e_doc", "e_line") < F.struct("doc", "line")) & (differ <= most) & (parities <= most))
    return settled.unionByName(_verified(rest.select("doc", "line", "e_doc", "e_line"), texts))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines that match an earlier line, in the order of document id and line; all columns stay.

    Lines end at a line feed. Lines without words stay. A document may lose all its lines; its
    text is then empty. A null text stays null. A document without id (null) comes before all
    others. Rows that repeat a document id count as one document: lines at the same place are
    not compared with each other. Ids must be of an orderable type.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(HAS_WORD))
    hashed = lines.select(F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"), "doc", "line")
    firsts = stored(hashed.groupBy("h1", "h2").agg(F.min(F.struct("doc", "line")).alias("first")))
    copies = stored(hashed.join(firsts, ["h1", "h2"]).where(F.struct("doc", "line") != F.col("first")).select("doc", "line"))
    near = near_repeats(_pick_lines(texts, _line_lists(copies), False), texts, word_ranks(texts))
    gone = _line_lists(copies.unionByName(near))
    whole = F.col(text_column).cast("string")
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(whole, "\n")) - 1), F.col("__lines"))
    text = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(F.array_join(_at_lines(whole, kept, F.get), "\n"))
    joined = docs.join(gone, F.col(id_column).eqNullSafe(F.col("__doc")), "left")
    return joined.select(*[text.alias(c) if c == text_column else F.col(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document or line already has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
