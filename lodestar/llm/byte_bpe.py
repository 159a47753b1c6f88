"""Byte-level BPE encoding and decoding of whole texts with a published rank file.

Pieces are found by array operations (`pretokens`), each distinct piece is merged once
per Python process, and texts are put together from cached ids. Decoding gathers the
bytes of the ids by their offsets in one buffer.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.piece_cache import MadeOnce, PieceCache
from lodestar.llm.textarrays import gather_spans, text_chunks
from lodestar.sources.tables import read_table

LONG_PIECE = 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines `base64 rank` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair of lowest rank is merged first, the leftmost of equals."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    never = len(ranks)
    costs = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
    while costs and (lowest := min(costs)) < never:
        i = costs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del costs[i]
        if i:
            costs[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
        if i < len(costs):
            costs[i] = ranks.get(parts[i] + parts[i + 1], never)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long pieces, with a heap of pairs: n log n instead of n squared."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it is merged away
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (j := before[i]) >= 0 and (r := ranks.get(piece[j:stop])) is not None:
            heapq.heappush(heap, (r, j, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class ByteBpe:
    """Encoder and decoder of one rank file; lives as long as its Python process."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.pieces = PieceCache(lambda pieces: [merge_piece(p, ranks) for p in pieces])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.pieces.text_ids(data, offsets)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather_spans(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the token `ids` and the bytes `decoded` from them.

    Any text round-trips: `decoded` equals its UTF-8 bytes. Null and empty texts have no
    ids. Repeated rows and null document ids pass through unchanged; other columns are
    not read. The driver reads the rank file (under 1 MB) and sends it with the task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(MadeOnce(ByteBpe, Path(rank_file).read_bytes()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = sent.value.get()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                ids, starts = codec.encode(data, offsets)
                decoded = [codec.decode(ids[a:b]) for a, b in zip(starts, starts[1:])]
                yield pa.record_batch([batch.column(0).slice(first, end - first),
                                       pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids.astype(np.int32))),
                                       pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_column)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
