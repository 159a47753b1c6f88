"""Pack token sequences of documents into training windows together with lexically close documents.

Every document is tokenised whole and ends with a separator id. Full windows are cut from
its start; the tails that remain are dealt into shards of like documents. Each shard builds
an inverted index with BM25 weights over token ids; a seed tail asks it for its nearest
unused neighbours, which greedily fill the seed's window. The last neighbour is cut where
the window ends and its rest seeds the next one, so only a shard's last window has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.piece_cache import MadeOnce, PieceCache
from lodestar.llm.storage import stored
from lodestar.llm.textarrays import mix, text_chunks
from lodestar.sources.tables import read_table

WINDOW = 2048
SEPARATOR = 1
SHARD_TAILS = 2048
QUERY_TERMS = 24
"""Terms with which a seed asks the index: its rarest ones, as the others hardly change the ranking."""
K1, B = 1.2, 0.75


def _pieces(tokenizer_json: str) -> PieceCache:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    return PieceCache(encode)


class Bm25Index:
    """Inverted index over the token ids of one shard's tails."""

    def __init__(self, tails: list[np.ndarray]):
        n = len(tails)
        lengths = np.fromiter(map(len, tails), dtype=np.int64, count=n)
        keys, counts = np.unique((np.concatenate(tails).astype(np.int64) << 32) | np.repeat(np.arange(n), lengths), return_counts=True)
        terms, self.docs = keys >> 32, (keys & 0xFFFFFFFF).astype(np.int64)
        self.terms, self.first, found_in = np.unique(terms, return_index=True, return_counts=True)
        self.last = self.first + found_in
        self.idf = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weight = counts * (K1 + 1) / (counts + norm[self.docs])
        self.weight = (weight * np.repeat(self.idf, found_in)).astype(np.float32)
        self.n = n

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every tail for the rarest terms of a query that others share."""
        at = np.searchsorted(self.terms, np.unique(query))
        at = at[self.last[at] - self.first[at] > 1]
        if len(at) > QUERY_TERMS:
            at = at[np.argpartition(-self.idf[at], QUERY_TERMS)[:QUERY_TERMS]]
        out = np.zeros(self.n, dtype=np.float32)
        for a, b in zip(self.first[at].tolist(), self.last[at].tolist()):
            out[self.docs[a:b]] += self.weight[a:b]
        return out


def fill_windows(tails: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows over one shard as lists of (tail, start in it, length)."""
    index = Bm25Index(tails)
    free = np.ones(len(tails), dtype=bool)
    rest: tuple[int, int] | None = None
    following = 0
    while True:
        if rest is None:
            while following < len(tails) and not free[following]:
                following += 1
            if following == len(tails):
                return
            rest = following, 0
            free[following] = False
        seed, start = rest
        pieces = [(seed, start, len(tails[seed]) - start)]
        room, rest = window - pieces[0][2], None
        if room:
            scores = np.where(free, index.scores(tails[seed]), -1)
            close = np.argpartition(-scores, 32)[:32] if len(scores) > 32 else np.arange(len(scores))
            for ranked in (close, None):
                ranked = np.argsort(-scores, kind="stable") if ranked is None else ranked[np.lexsort((ranked, -scores[ranked]))]
                for i in ranked.tolist():
                    if not room or not free[i]:
                        break
                    free[i] = False
                    scores[i] = -1
                    size = min(room, len(tails[i]))
                    pieces.append((i, 0, size))
                    room -= size
                    if size < len(tails[i]):
                        rest = i, size
                if not room:
                    break
        yield pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, separator: int = SEPARATOR,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its token ids.

    Columns: the document id, `start` (its document's ids before it), `length`, `ids`
    (little-endian unsigned 32-bit numbers), `doc_tokens` (ids of the whole document with
    its separator), `sequence_id` and `offset` in the sequence. Every id of every document
    lies in exactly one piece; sequences hold at most `window` ids.

    A null or empty text is a document of the separator alone. Repeated rows are packed
    once each. Null document ids are carried along. Columns other than the two named ones
    are not read. An empty table gives an empty result.
    """
    content = Path(tokenizer_file).read_text()
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(MadeOnce(_pieces, content))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value.get()
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                ids, starts = pieces.text_ids(data, offsets)
                at, begins, totals, topics, parts = [], [], [], [], []
                for i, (a, b) in enumerate(zip(starts.tolist(), starts.tolist()[1:])):
                    own = np.append(ids[a:b], np.uint32(separator))
                    for start in range(0, len(own), window):
                        part = own[start : start + window]
                        at.append(first + i)
                        begins.append(start)
                        totals.append(len(own))
                        topics.append(None if len(part) == window else int(mix(part.astype(np.uint64)).min() >> np.uint64(1)))
                        parts.append((part.astype(np.uint16) if narrow else part).tobytes())
                yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(begins, pa.int64()), pa.array(totals, pa.int64()),
                                       pa.array(topics, pa.int64()), pa.array(parts, pa.binary())], ["id", "start", "doc_tokens", "topic", "ids"])

    from tokenizers import Tokenizer

    narrow = max(Tokenizer.from_str(content).get_vocab_size(), separator + 1) <= 1 << 16
    width = np.uint16 if narrow else np.uint32
    parts = stored(rows.mapInArrow(tokenise, f"id {kind}, start long, doc_tokens long, topic long, ids binary"))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, dtype=width).astype("<u4").tobytes() for x in batch.column(3).to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(ids, pa.binary()), batch.column(4)], [*batch.schema.names[:3], "ids", "sequence_id"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not shard:
            return
        tails = [np.frombuffer(x, dtype=width) for x in shard["ids"].to_pylist()]
        begins, sequence = shard["start"].to_numpy(), TaskContext.get().partitionId() << 33
        done: list[tuple[int, int, int, int, int]] = []

        def rows_done() -> pa.RecordBatch:
            tail, start, length, number, offset = map(np.array, zip(*done))
            ids = [tails[i][a : a + n].astype("<u4").tobytes() for i, a, n, _, _ in done]
            own = shard.take(pa.array(tail))
            columns = [own["id"], own["doc_tokens"], begins[tail] + start, length, ids, number, offset]
            return pa.table(columns, ["id", "doc_tokens", "start", "length", "ids", "sequence_id", "offset"]).combine_chunks().to_batches()[0]

        for window_pieces in fill_windows(tails, window):
            offset = 0
            for i, start, length in window_pieces:
                done.append((i, start, length, 2 * sequence + 1, offset))
                offset += length
            sequence += 1
            if len(done) > 2000:
                yield rows_done()
                done.clear()
        if done:
            yield rows_done()

    full = (parts.where(F.col("topic").isNull())
            .select("id", "start", "doc_tokens", "ids", (2 * F.monotonically_increasing_id()).alias("sequence_id"))
            .mapInArrow(widen, f"id {kind}, start long, doc_tokens long, ids binary, sequence_id long")
            .select("id", "doc_tokens", "start", F.lit(window).cast("long").alias("length"), "ids", "sequence_id", F.lit(0).cast("long").alias("offset")))
    tails = parts.where(F.col("topic").isNotNull())
    shards = -(-tails.count() // SHARD_TAILS) or 1
    packed = (tails.repartitionByRange(shards, "topic", "id", "start").sortWithinPartitions("topic", "id", "start")
              .mapInArrow(pack, f"id {kind}, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"))
    return (full.unionByName(packed)
            .select(F.col("id").alias(id_column), "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), file)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
