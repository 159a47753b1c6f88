"""Per-process caches of what belongs to a distinct piece of text: its token ids, its score."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from lodestar.llm.pretokens import piece_spans
from lodestar.llm.textarrays import gather_spans, span_hashes

MOST_PIECES = 1_000_000
"""Distinct pieces remembered by one Python process before it starts afresh (about 150 MB)."""

SLOTS = 1 << 20


class MadeOnce:
    """`make(*inputs)`, which every process makes for itself when it first needs it.

    Sent as a broadcast variable, it lasts as long as the process runs tasks of that job. Workers that go on to other jobs drop it,
    with all it remembers.
    """

    def __init__(self, make: Callable, *inputs):
        self.make, self.inputs, self.made = make, inputs, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"made": None}

    def get(self):
        if self.made is None:
            self.made = self.make(*self.inputs)
        return self.made


class SpanNumbers:
    """Numbers the distinct spans seen so far; `_learn` is told the bytes of each new one, in order."""

    most = MOST_PIECES

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[int, int] = {}
        self.slots = np.zeros(SLOTS, dtype=np.int32)
        self.hashes = np.zeros(1, dtype=np.uint64)

    def _learn(self, pieces: list[bytes]) -> None:
        raise NotImplementedError

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of every span: one look into a slot by its hash; only the misses are searched and learnt."""
        if len(self.hashes) > self.most:
            self._clear()
        hashes = span_hashes(data, starts, ends)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        numbers = self.slots[slot]
        missed = np.flatnonzero(self.hashes[numbers] != hashes)
        if len(missed):
            distinct, first, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            known = np.fromiter((self.numbers.get(h, 0) for h in distinct.tolist()), dtype=np.int32, count=len(distinct))
            new = np.flatnonzero(known == 0)
            if len(new):
                raw, which = data.tobytes(), missed[first[new]]
                known[new] = np.arange(len(self.hashes), len(self.hashes) + len(new))
                self.numbers.update(zip(distinct[new].tolist(), known[new].tolist()))
                self.hashes = np.append(self.hashes, distinct[new])
                self._learn([raw[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist())])
            numbers[missed] = known[inverse]
            self.slots[slot[missed]] = numbers[missed]
        return numbers


class PieceCache(SpanNumbers):
    """Encodes each distinct piece once per process with `encode`, then only gathers ids."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], dtype: type = np.uint32):
        self.encode, self.dtype = encode, dtype
        super().__init__()

    def _clear(self) -> None:
        super()._clear()
        self.starts = np.zeros(1, dtype=np.int64)
        self.lengths = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.dtype)

    def _learn(self, pieces: list[bytes]) -> None:
        found = self.encode(pieces)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype=self.dtype, count=int(lengths.sum()))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def text_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a UTF-8 buffer one after another, and where each text's ids begin."""
        starts, ends, rows = piece_spans(data, offsets)
        numbers = self.of(data, starts, ends)
        lengths = self.lengths[numbers]
        text_starts = np.append(0, np.cumsum(lengths))[rows]
        return gather_spans(self.ids, self.starts[numbers], lengths), text_starts
