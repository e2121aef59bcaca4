"""Remove every string of ``length`` bytes that occurred before, anywhere in the corpus.

Suffixes are grouped by their first ``length`` bytes in two hashed passes
instead of being sorted, as only equality matters, and a group with one member
leaves as soon as it is alone. Suffixes travel in runs instead of one by one: each suffix names an
anchor, the least of the hashed ``GRAM``-byte strings in its first ``length``
bytes, and neighbours with the same anchor form a run. Equal suffixes name
equal anchors at equal distances, so

1. the first pass groups runs by anchor, and those alone in their group hold
   no repeat. A run whose whole text came before is a repeat throughout;
2. in groups with different texts, the second pass compares the suffixes of
   each text's first run by all ``length`` bytes.

A run covers some 35 bytes, and whatever repeats within one slice of text is
settled there, so the rows of any one group grow with the number of slices,
not with the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import TextSlice, mix, text_slices
from tickwise.session import materialize

GRAM = 32
_SLICE = 1 << 21
_RUNS = "anchor long, content long, doc_id long, first int, last int, gone boolean"


def _anchored_runs(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first and last start (in the slice) of every run."""
    size, gram = len(part.data), min(GRAM, length)
    if size < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.arange(size - gram + 1)
    grams = part.hashes(at, at + gram)
    least, span, width = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - gram + 1, 1
    while width < span:  # minimum over ever wider windows; equal hashes fall to the left one
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.repeat(part.offsets[1:], np.diff(part.offsets))[: len(least)] - length >= np.arange(len(least)))
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1).astype(bool) | (np.diff(starts, prepend=-2) != 1))
    first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts, anchor[new]
    content = mix(part.hashes(first, last + length) + (anchor - first + 1).astype(np.uint64))
    return grams[anchor], content, first, last


def _repeats(keys: list[np.ndarray], doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which entries have an equal one with a smaller document or an earlier start."""
    if not len(doc):
        return np.zeros(0, bool)
    order = np.lexsort((at, doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.empty(len(order), bool)
    out[order] = (doc[order] != doc[leader]) | (at[order] != at[leader])
    return out


def _joined(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans sorted by document and start, with those that touch made one."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)][: len(doc)])
    return doc[new], first[new], last[np.append(new[1:], len(doc)) - 1] if len(new) else last


def _rows(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """Runs for the next grouping; spans settled here get a group of their own."""
    doc_gone, first_gone, last_gone = _joined(doc[gone], first[gone], last[gone])
    own = mix(mix(doc_gone.astype(np.uint64)) + first_gone.astype(np.uint64))
    values = [np.concatenate([a[~gone], b]) for a, b in ((anchor, own), (content, own), (doc, doc_gone), (first, first_gone), (last, last_gone))]
    flags = np.arange(len(values[0])) >= (~gone).sum()
    return pa.RecordBatch.from_arrays([*(pa.array(v.view(np.int64)) for v in values[:3]), *(pa.array(v.astype(np.int32)) for v in values[3:]), pa.array(flags)],
                                      ["anchor", "content", "doc_id", "first", "last", "gone"])


def _corpus_runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            for part in text_slices(batch.column("text"), limit=_SLICE):
                anchor, content, first, last = _anchored_runs(part, length)
                row = np.searchsorted(part.offsets, first, "right") - 1
                doc, offset = ids[part.first : part.last][row], part.offsets[row]
                yield _rows(anchor, content, doc, first - offset, last - offset, _repeats([anchor, content], doc, first - offset))

    return docs.select("doc_id", "text").mapInArrow(run, _RUNS)


def _whole_suffixes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The suffixes of the given runs, each a run of its own whose anchor and content are all its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").cast(pa.int64()).to_numpy(), batch.column("runs")
            for part in text_slices(batch.column("text"), limit=_SLICE):
                own = runs.slice(part.first, part.last - part.first)
                row, flat = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()), own.flatten()
                first, last = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                size = last - first + 1
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                row = np.repeat(row, size)
                inside = at + part.offsets[row]
                real = inside + length <= part.offsets[row + 1]  # rows that repeat an id may have shorter texts
                row, at, inside = row[real], at[real], inside[real]
                word, doc = part.hashes(inside, inside + length), ids[part.first : part.last][row]
                yield _rows(word, word, doc, at, at, _repeats([word], doc, at))

    spans = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return docs.select("doc_id", "text").join(spans, "doc_id").mapInArrow(run, _RUNS)


def _settle(runs: DataFrame, name: str) -> DataFrame:
    """Mark runs whose content came before as ``gone``; the others go on if their anchor has several contents."""
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "first")
    placed = (runs.repartition("anchor").withColumn("gone", F.col("gone") | (F.rank().over(same) > 1))
              .withColumn("lead", (F.row_number().over(same) == 1).cast("int"))
              .withColumn("contents", F.sum("lead").over(Window.partitionBy("anchor"))))
    return materialize(placed.where("gone or contents > 1").select("doc_id", "first", "last", "gone"), name)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and end of each removed run) and ``kept`` (the bytes left) of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller id or earlier in the same one.
    Overlapping strings count, and all are judged on the texts as given. A null
    text is empty. Rows that repeat a ``doc_id`` count as one occurrence.
    """
    settled = _settle(_corpus_runs(docs.where(F.col("doc_id").isNotNull()), length), "runs")
    suffixes = _settle(_whole_suffixes(docs, settled.where("not gone"), length), "suffixes")
    gone = settled.where("gone").unionByName(suffixes.where("gone")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_cut(text.as_py() or b"", runs.as_py() or [], length) for text, runs in
                       zip(batch.column("text").cast(pa.large_binary()), batch.column("runs"), strict=True)]
            columns = list(zip(*results, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.list_(pa.int32()))), pa.array(columns[2], pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    joined = docs.select("doc_id", "text").join(gone, "doc_id", "left").select("doc_id", "text", "runs")
    cut = joined.mapInArrow(run, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "spans", "kept")


def _cut(text: bytes, runs: list[dict], length: int) -> tuple[int, list[tuple[int, int]], bytes]:
    """Size of the text, the covered spans, and the text without them."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["first"], min(r["last"] + length, len(text))) for r in runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        elif start < end:
            spans.append((start, end))
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return len(text), spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
