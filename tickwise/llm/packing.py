"""Pack token sequences of documents into windows by multiway differencing.

Documents are packed in groups of ``GROUP`` windows, in the order in which a
task reads them, so that nothing is shuffled. Karmarkar-Karp differencing
spreads a group over its windows: every piece starts as a partition of its
own, and the two partitions with the greatest imbalance are merged again and
again, the fullest windows of one with the emptiest of the other. The windows
then hold nearly equal numbers of tokens. A group has as many windows as its
tokens need; what a window holds beyond its capacity is cut off and fills the
windows with room.

Only the last group of a task can leave windows partly empty, and these lack
less than one window of tokens together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickwise.llm.tokens import byte_tokenizer

GROUP = 256


def difference(sizes: list[int], windows: int) -> list[int]:
    """The window, from 0, of every piece, so that the windows' sums are nearly equal."""
    sums = [np.array([size] + [0] * (windows - 1)) for size in sizes]
    merged: list[tuple[int, int, np.ndarray]] = []
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = sums[one] + sums[other][::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order] - joined[order[-1]]
        heapq.heappush(heap, (-int(joined[0]), len(sums)))
        sums.append(joined)
        merged.append((one, other, order))
        sums[one] = sums[other] = None
    # From the last merge back: where the windows of each partition ended up.
    place = {heap[0][1]: np.arange(windows)} if heap else {}
    for i in range(len(merged) - 1, -1, -1):
        one, other, order = merged[i]
        slots = np.empty(windows, np.int64)
        slots[order] = place.pop(len(sizes) + i)
        place[one], place[other] = slots, slots[::-1]
    return [int(place[i][0]) for i in range(len(sizes))]


def pack_pieces(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Spread pieces over windows: ``(piece, start, length, window, offset)`` of every part of a piece.

    There are as many windows as all pieces fill, the last one rounded up.
    """
    windows = -(-sum(sizes) // capacity)
    held: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    for piece, window in enumerate(difference(sizes, windows) if windows else []):
        held[window].append((piece, 0, sizes[piece]))
    room, surplus = [capacity - sum(length for _, _, length in parts) for parts in held], []
    for w in range(windows):
        while room[w] < 0:
            piece, start, length = held[w].pop()
            kept = max(0, length + room[w])
            if kept:
                held[w].append((piece, start, kept))
            surplus.append((piece, start + kept, length - kept))
            room[w] += length - kept
    for w in range(windows):
        while room[w] and surplus:
            piece, start, length = surplus.pop()
            taken = min(length, room[w])
            held[w].append((piece, start, taken))
            if taken < length:
                surplus.append((piece, start + taken, length - taken))
            room[w] -= taken
    packed = []
    for w, parts in enumerate(held):
        offset = 0
        for piece, start, length in parts:
            packed.append((piece, start, length, w, offset))
            offset += length
    return packed


class _Packer:
    """Collects documents of one task until they fill a group of windows."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.pieces: list[tuple[int | None, np.ndarray, int, int]] = []  # id, all tokens, start, length
        self.size = 0

    def add(self, doc: int | None, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        start, full = 0, len(tokens) // self.capacity
        if full:  # whole windows of one document need no packing
            yield self._batch([(doc, tokens, i * self.capacity, self.capacity, self.next + i, 0) for i in range(full)])
            start, self.next = full * self.capacity, self.next + full
        while start < len(tokens):
            length = min(len(tokens) - start, GROUP * self.capacity - self.size)
            self.pieces.append((doc, tokens, start, length))
            start, self.size = start + length, self.size + length
            if self.size == GROUP * self.capacity:
                yield self.flush()

    def flush(self) -> pa.RecordBatch:
        parts = pack_pieces([length for *_, length in self.pieces], self.capacity)
        rows = [(*self.pieces[i][:2], self.pieces[i][2] + start, length, self.next + window, offset) for i, start, length, window, offset in parts]
        self.next += -(-self.size // self.capacity)
        self.pieces, self.size = [], 0
        return self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        doc, tokens, start, length, window, offset = zip(*rows, strict=True) if rows else [()] * 6
        ids = [t[s : s + n].tobytes() for t, s, n in zip(tokens, start, length, strict=True)]
        numbers = [pa.array(c, pa.int64()) for c in (start, length, map(len, tokens), window, offset)]
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(ids, pa.binary()), *numbers],
                                          ["doc_id", "ids", "start", "length", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, byte_model: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Every document's tokens in pieces, each with its place in a sequence of at most ``capacity`` tokens.

    A document's tokens are the ids of its text (null: empty) by the
    vocabulary ``byte_model`` and the id ``end``, ``doc_tokens`` in all. A
    piece has ``length`` tokens from ``start`` on, as little-endian 32-bit
    numbers in ``ids``, which stand from ``offset`` on in ``sequence_id``.
    Rows that repeat a ``doc_id``, or have none, are packed as documents of
    their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_tokenizer(byte_model).encode, _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").cast(pa.int64()).to_pylist(), batch.column("text"), strict=True):
                yield from packer.add(doc, np.array([*encode(text.as_py() or ""), end], "<u4"))
        yield packer.flush()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, start long, length long, doc_tokens long, sequence_id long, offset long")
