"""Align the tokens that two tokenizers make of the same text.

Places where a token of both tokenizers ends cut a text into groups: the
smallest stretches that both spell with whole tokens. They are found by divide
and conquer. In a range of ends, bisection looks for a shared one near the
middle; the parts on both sides go on alone, and a range without a shared end
lies inside one group.

Two tokens are linked where their bytes overlap. How many documents hold a
pair of ids linked tells how regular the link is, such as for carrying
embeddings from one vocabulary to the other. Documents are aligned in parts of
about ``PART_BYTES`` of text. Only a part's distinct pairs are counted through
a shuffle, so even the most common pair sends one row for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tokens import byte_tokenizer, piece_tokenizer, token_sizes
from tickwise.session import materialize

PART_BYTES = 1 << 21
_LINKS = "part long, used binary, times binary, pairs array<long>, holders array<long>"


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mark the values of ``a`` that are in ``b`` too, searched in the ranges ``low`` to ``high`` (exclusive) of ``a``.

    Both arrays ascend, and every range is followed by a shared value. All
    ranges of one depth take their steps together.
    """
    found = np.zeros(len(a), bool)
    while len(low):
        middle = (low + high) // 2
        right = _seek(a, b, middle, high, 1)
        bare = right == high
        left = np.full(len(low), -1)
        left[bare] = _seek(a, b, middle[bare] - 1, low[bare] - 1, -1)
        found[right[~bare]] = found[left[left >= low]] = True
        low, high = np.column_stack([low, right + 1]).ravel(), np.column_stack([np.where(bare, left, middle), high]).ravel()
        some = low < high
        low, high = low[some], high[some]
    return found


def _seek(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray, step: int) -> np.ndarray:
    """The nearest shared value from each ``start`` on, as its place in ``a``; ``stop`` where none comes before it."""
    at, side = start.copy(), "left" if step > 0 else "right"
    open_ = np.flatnonzero((stop - at) * step > 0)
    at[(stop - at) * step <= 0] = stop[(stop - at) * step <= 0]
    while len(open_):
        own = a[at[open_]]
        other = np.searchsorted(b, own, side) - (step < 0)
        other = np.where(other < 0, -1, b[other])
        missed = other != own
        open_, other = open_[missed], other[missed]
        at[open_] = np.searchsorted(a, other, side) - (step < 0)
        past = (stop[open_] - at[open_]) * step <= 0
        at[open_[past]] = stop[open_[past]]
        open_ = open_[~past]
    return at


class _Side:
    """One tokenizer's tokens of several texts in a row: ids, byte ends, and the number of tokens up to each text's end."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray):
        self.counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.bounds[-1])
        self.ends = np.cumsum(sizes[self.ids])


@lru_cache(maxsize=2)
def _decimals(size: int) -> np.ndarray:
    """The digits of 0 to ``size`` (exclusive), with zero bytes before them and a comma behind."""
    numbers, powers = np.arange(size)[:, None], 10 ** np.arange(len(str(size)) - 1, -1, -1)
    digits = np.where((numbers >= powers) | (powers == 1), numbers // powers % 10 + ord("0"), 0)
    return np.hstack([digits, np.full((size, 1), ord(","))]).astype(np.uint8)


def _group_texts(a: _Side, b: _Side, a_cut: np.ndarray, b_cut: np.ndarray) -> pa.Array:
    """Groups of every text as ``a1,a2|b1;a3|b2,b3``: ids of both sides in order."""
    a_last, b_last = np.flatnonzero(a_cut), np.flatnonzero(b_cut)
    at_a = np.arange(len(a_cut)) + np.concatenate([[0], b_last + 1])[np.cumsum(a_cut) - a_cut]
    at_b = np.arange(len(b_cut)) + (a_last + 1)[np.cumsum(b_cut) - b_cut] if len(b_cut) else np.zeros(0, np.int64)
    ids = np.zeros(len(a_cut) + len(b_cut), np.int64)
    ids[at_a], ids[at_b] = a.ids, b.ids
    letters = _decimals(1 << int(ids.max(initial=0)).bit_length())[ids]
    letters[at_a[a_last], -1], letters[at_b[b_last], -1] = ord("|"), ord(";")
    shown = letters > 0
    ends = a.bounds[1:] + b.bounds[1:]
    shown[ends[a.counts > 0] - 1, -1] = False
    sizes = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(letters[shown])])


def _align(a: _Side, b: _Side, width: int) -> dict[str, pa.Array | np.ndarray]:
    """Groups and links of several texts; ``width`` is the size of the second vocabulary."""
    cut = shared_ends(a.ends, b.ends, a.bounds[:-1][a.counts > 0], a.bounds[1:][a.counts > 0] - 1)
    cut[a.bounds[1:][a.counts > 0] - 1] = True
    b_cut = np.zeros(len(b.ends), bool)
    b_cut[np.searchsorted(b.ends, a.ends[cut])] = True
    # Every stretch between neighbouring ends of either side is the overlap of one pair of tokens.
    inner = np.concatenate([a.ends, b.ends[~b_cut]])
    inner.sort(kind="stable")
    at = np.searchsorted(a.ends, inner)
    pairs, code = np.unique(a.ids[at] * width + b.ids[np.searchsorted(b.ends, inner)], return_inverse=True)
    text = np.searchsorted(a.bounds, at, "right") - 1
    held, times = np.unique(text * max(len(pairs), 1) + code, return_counts=True)
    text, code = np.divmod(held, max(len(pairs), 1))
    texts = len(a.counts)
    rows = np.searchsorted(text, np.arange(texts + 1))
    groups = np.diff(np.concatenate([[0], np.cumsum(cut)])[a.bounds])
    return {
        "n_groups": groups, "n_links": a.counts + b.counts - groups, "groups": _group_texts(a, b, cut, b_cut),
        "used": _binaries(code, rows), "times": _binaries(times, rows),
        "pairs": _on_first(pairs, texts), "holders": _on_first(np.bincount(code, minlength=len(pairs)), texts)}


def _binaries(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    """``values[rows[i]:rows[i + 1]]`` of every row ``i`` as the bytes of 32-bit integers."""
    return pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer((rows * 4).astype(np.int32)), pa.py_buffer(values.astype("<i4"))])


def _on_first(values: np.ndarray, rows: int) -> pa.Array:
    """A column whose first row lists all values and whose other rows list none."""
    return pa.ListArray.from_arrays(pa.array([0, *[len(values)] * rows], pa.int32()), pa.array(values, pa.int64()))


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups`` of every row.

    A space is put before each text. ``byte_model`` (a byte-level vocabulary)
    gives the tokens called a, ``piece_model`` (a sentencepiece model, which
    adds the space itself) those called b; strings of special tokens are plain
    text. ``groups`` is the alignment as ASCII bytes, such as
    ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that either
    tokenizer changes, has no tokens. Rows that repeat an id count as
    documents of their own. Further columns hold links for ``rate_links``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_tokenizer(byte_model), piece_tokenizer(piece_model)
        sizes, part = (token_sizes(one), token_sizes(two)), TaskContext.get().partitionId() << 32
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "part", "used", "times", "pairs", "holders"]

        def tokens(text: str) -> tuple[list[int], list[int]]:
            a, b, whole = one.encode(" " + text, special=False), two.encode(text), (" " + text).encode()
            same = all(b"".join(map(t.token_bytes.__getitem__, ids)) == whole for t, ids in ((one, a), (two, b)))
            return (a, b) if same else ([], [])

        for batch in batches:
            ids, column, first = batch.column("doc_id"), batch.column("text"), 0
            while first < len(column):
                found, size, last = [], 0, first
                while last < len(column) and (size < PART_BYTES):
                    text = column[last].as_py()
                    found.append(tokens(text) if text else ([], []))
                    size, last = size + len(text or ""), last + 1
                a, b = (_Side([f[k] for f in found], sizes[k]) for k in (0, 1))
                columns = {"doc_id": ids[first:last], "n_a": a.counts, "n_b": b.counts, "part": np.full(last - first, part)} | _align(a, b, len(two.token_bytes))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in map(columns.__getitem__, names)], names)
                part, first = part + 1, last

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups binary, {_LINKS}")


def rate_links(aligned: DataFrame, width: int) -> DataFrame:
    """Rows of ``align_tokens`` with ``n_best`` and ``count_sum`` in place of its link columns.

    The count of a pair of ids is the number of documents that hold it linked.
    ``count_sum`` adds up the counts of a document's links, and ``n_best``
    says how many of them have the highest count of any link of their first
    id. ``width`` is the size of the second vocabulary.
    """
    stored = materialize(aligned, "alignment")
    listed = stored.where(F.size("pairs") > 0).select("part", F.posexplode(F.arrays_zip("pairs", "holders")).alias("code", "p")).select(
        "part", "code", F.col("p.pairs").alias("pair"), "p.holders")
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    # One first id has at most as many pairs as the second vocabulary has ids.
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    rated = counts.select("pair", "count", (F.col("count") == most).alias("best"))
    support = listed.join(rated, "pair").select(F.col("part").alias("of"), "code", "count", "best")
    kept = stored.drop("pairs", "holders")
    plain = [c for c in kept.columns if c not in ("part", "used", "times")]

    def rate(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), bool)
        code = known["code"].to_numpy()
        count[code], best[code] = known["count"].to_numpy(), known["best"].to_numpy()
        found = np.zeros((2, len(rows)), np.int64)
        for i, (used, times) in enumerate(zip(rows["used"], rows["times"], strict=True)):
            codes, n = (np.frombuffer(c.as_py(), "<i4") for c in (used, times))
            found[:, i] = n @ best[codes], n @ count[codes]
        return rows.select(plain).append_column("n_best", pa.array(found[0])).append_column("count_sum", pa.array(found[1]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in plain)
    return kept.groupBy("part").cogroup(support.groupBy("of")).applyInArrow(rate, f"{schema}, n_best long, count_sum long")
