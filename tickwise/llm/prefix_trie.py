"""Prefix trie of conversations: what they share from their first turns on.

Every distinct sequence of opening turns is a node. Conversations become paths
of chained digests, in which equal blocks mean equal turns up to there, and
are sorted by path. Neighbours in this order share the longest openings. Their
common lengths are edges, and union-find takes the deepest edges first: where
components meet, the trie branches.

Each task builds the forest of one sorted range. Only nodes on the paths of its
first and last conversation can go on in a neighbouring range, so everything
else is final and is contracted into those two paths. The contracted forests
are merged the same way, ``FAN`` ranges at a time, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import discard, materialize

FAN = 128
WORD = r"[^\x20\x09-\x0D]+"
_SIZE = 16
_NONE = np.iinfo(np.int64).max
_NODE = ["key", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_FOREST = ("part long, key binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, path binary, words binary, open binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a digest for each opening) and ``words`` (of each turn's text) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests"):
                blocks = [b""]
                for one in digests.as_py():
                    blocks.append(md5(blocks[-1] + one).digest())
                paths.append(b"".join(blocks))
            words = [np.array(w.as_py(), np.int64).tobytes() for w in batch.column("words")]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.binary())], ["conv_id", "path", "words"])

    return listed.select(F.col("conv_id").cast("long"), F.col("t.digest").alias("digests"), F.col("t.words").alias("words")).mapInArrow(
        run, "conv_id long, path binary, words binary")


def _shared(a: bytes, b: bytes) -> int:
    """How many opening blocks two paths share; a block is equal only if all before it are."""
    low, high = 0, min(len(a), len(b)) // _SIZE
    while low < high:
        middle = (low + high + 1) // 2
        end = middle * _SIZE
        low, high = (middle, high) if a[end - _SIZE : end] == b[end - _SIZE : end] else (low, middle - 1)
    return low


def _add(a: list[int], b: list[int]) -> list[int]:
    """Sum of two tallies: conversations, smallest id, children, leaves below and tokens saved below."""
    return [a[0] + b[0], min(a[1], b[1]), a[2] + b[2], a[3] + b[3], a[4] + b[4]]


class _Forest:
    """The trie of sorted paths, each with tallies for some of its depths.

    ``nodes`` are final. Unless the paths are the ``whole`` table, those of the
    first and last path stay open, and ``edges`` has both paths with the
    tallies of everything final below them.
    """

    def __init__(self, paths: list[bytes], words: list[np.ndarray], tallies: list[dict[int, list[int]]], whole: bool):
        self.paths, self.words, self.whole, self.last = paths, words, whole, len(paths) - 1
        self.waiting = tallies
        self.depth = [len(p) // _SIZE for p in paths]
        self.tally = [t.pop(d, [0, _NONE, 0, 0, 0]) for t, d in zip(tallies, self.depth, strict=True)]
        self.first, self.end = list(range(len(paths))), list(range(len(paths)))
        self.nodes: list[tuple] = []
        self.spines: tuple[dict, dict] = ({}, {})
        above, shared = list(range(len(paths))), np.array([_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)], np.int64)
        for i in np.argsort(-shared, kind="stable").tolist():
            one, other = _find(above, i), _find(above, i + 1)
            self._raise(one, shared[i])
            self._raise(other, shared[i])
            above[other] = one
            self.end[one] = self.end[other]
            self.tally[one] = _add(self.tally[one], self.tally[other])
            if len(self.waiting[other]) > len(self.waiting[one]):
                self.waiting[one], self.waiting[other] = self.waiting[other], self.waiting[one]
            for d, t in self.waiting[other].items():
                self.waiting[one][d] = _add(self.waiting[one][d], t) if d in self.waiting[one] else t
        self._raise(_find(above, 0), -1)

    def _raise(self, c: int, depth: int) -> None:
        """Finish the nodes of component ``c`` that lie deeper than ``depth``."""
        side = 0 if self.first[c] == 0 else 1 if self.end[c] == self.last else None
        path, words, waiting = self.paths[self.first[c]], self.words[self.first[c]], self.waiting[c]
        at, tally = self.depth[c], self.tally[c]
        while at > depth:
            if side is None or self.whole:
                n, least, children, leaves, saved = tally
                leaves, saved = leaves or 1, saved + (n - 1) * int(words[at - 1]) if at else saved
                key = path[max(at - 1, 0) * _SIZE : at * _SIZE]
                parent = path[max(at - 2, 0) * _SIZE : (at - 1) * _SIZE] if at else None
                self.nodes.append((key, parent, least, at, n, children, leaves, saved))
                tally = [n, least, 1, leaves, saved]
            else:
                self.spines[side][at] = tally
                tally = [0, _NONE, 0, 0, 0]
            at -= 1
            if at in waiting:
                tally = _add(tally, waiting.pop(at))
        self.depth[c], self.tally[c] = at, tally

    def batch(self, part: int) -> pa.RecordBatch:
        """Final nodes and, unless whole, the contracted paths."""
        edges = [] if self.whole else [(0, self.spines[0]), (self.last, self.spines[1])][: 1 + (self.last > 0)]
        columns = [[*c, *[None] * len(edges)] for c in zip(*self.nodes, strict=True)] or [[None] * len(edges)] * len(_NODE)
        blank = [None] * len(self.nodes)
        kept = [np.array([t.get(d, [0, _NONE, 0, 0, 0]) for d in range(len(self.paths[i]) // _SIZE + 1)], np.int64).tobytes() for i, t in edges]
        schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in _FOREST.split(", ")])
        data = [[part] * (len(blank) + len(edges)), *columns, [*blank, *(self.paths[i] for i, _ in edges)], [*blank, *(self.words[i].tobytes() for i, _ in edges)], [*blank, *kept]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(data, schema, strict=True)], schema=schema)


def _find(above: list[int], i: int) -> int:
    while above[i] != i:
        above[i] = above[above[i]]
        i = above[i]
    return i


def _merge(whole: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that merges the contracted forests of neighbouring ranges."""
    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("path")
        paths, words = rows["path"].to_pylist(), [np.frombuffer(w.as_py(), np.int64) for w in rows["words"]]
        tallies = [{d: t for d, t in enumerate(np.frombuffer(o.as_py(), np.int64).reshape(-1, 5).tolist()) if t != [0, _NONE, 0, 0, 0]} for o in rows["open"]]
        return pa.Table.from_batches([_Forest(paths, words, tallies, whole).batch(rows["part"][0].as_py() // FAN)])

    return merge


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``paths`` (see ``conversation_paths``).

    ``conv_id`` is the smallest conversation that starts with the opening and
    ``depth`` its number of turns, from the root with none. ``parent_conv_id``
    is the ``conv_id`` of the opening one turn shorter. ``n_convs`` counts
    conversations, ``n_children`` longer openings by one turn, ``n_leaves``
    openings below (or the node itself) that nothing continues.
    ``saved_tokens`` are the words that need not be read again if every
    shared turn below is processed once. ``key`` identifies the opening, as
    the last block of its path. An empty table has no nodes.
    """
    distinct = materialize(paths.groupBy("path", "words").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")), "paths")
    ranged = distinct.repartitionByRange("path").sortWithinPartitions("path")

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "least")), strict=True)]
        if rows:
            sequences, words, n, least = zip(*rows, strict=True)
            tallies = [{len(p) // _SIZE: [k, first, 0, 0, 0]} for p, k, first in zip(sequences, n, least, strict=True)]
            yield _Forest(list(sequences), [np.frombuffer(w, np.int64) for w in words], tallies, False).batch(TaskContext.get().partitionId())

    level = materialize(ranged.mapInArrow(start, _FOREST), "forest")
    done, ranges = [level], (level.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        last = ranges <= FAN
        open_ = level.where("path is not null")
        level = materialize(open_.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(_merge(last), _FOREST), "forest")
        done.append(level)
        if last:
            break
        ranges = -(-ranges // FAN)
    nodes = done[0].where("path is null").select(*_NODE)
    for part in done[1:]:
        nodes = nodes.unionByName(part.where("path is null").select(*_NODE))
    above = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    discard(distinct)
    return nodes.join(above, "parent", "left").select("key", "conv_id", "depth", "parent_conv_id", *_NODE[4:])


def ending_digests(paths: DataFrame, chunk: int = 1 << 14) -> DataFrame:
    """``key`` of every opening at which conversations end, and ``ends_sha256`` of their ids, ascending and comma-joined.

    A digest reads its input in order. Ids are sorted and joined in chunks
    first; one task then passes an opening's chunks through the digest, one at
    a time.
    """
    ends = paths.select(F.expr(f"substring(path, -{_SIZE}, {_SIZE})").alias("key"), "conv_id", F.floor(F.col("conv_id") / chunk).alias("chunk"))
    joined = ends.groupBy("key", "chunk").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, sha256()
        for batch in batches:
            keys, found = [], []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                if own != key and key is not None:
                    keys.append(key)
                    found.append(digest.hexdigest())
                digest = sha256() if own != key else digest
                digest.update((("," if own == key else "") + ids.as_py()).encode())
                key = own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    return joined.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")
