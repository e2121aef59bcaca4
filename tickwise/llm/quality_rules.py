"""Quality rules: text statistics, and an isolation forest that judges them together.

Fixed rules reject texts that are too short or mostly repeat themselves. The
statistics behind such rules also go into an isolation forest: random splits
separate an unusual document after few steps, so a short mean path marks an
anomaly. Labelled documents only set the path length at which to reject.
The forest is a few small arrays, so all documents are judged in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import SPACES, mix, per_text, text_slices
from tickwise.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEW_LINE = np.arange(256) == 10
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DEPTH = 8


def rule_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a null text counts as empty.

    Words are runs without ASCII white space. ``word_chars`` counts their code
    points, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words``
    words inside any three-word window that the text holds more than once.
    """
    out = np.zeros((len(texts), len(STATISTICS)), np.int64)
    for part in text_slices(texts):
        size = part.last - part.first
        starts, ends, row = part.spans(SPACES)
        visible = np.concatenate([[0], np.cumsum(~SPACES[part.data])])
        line_starts, line_ends, line_row = part.spans(_NEW_LINE)
        full = visible[line_ends] > visible[line_starts]
        line_starts, line_ends, line_row = line_starts[full], line_ends[full], line_row[full]
        _, distinct = np.unique(_keys(part.hashes(line_starts, line_ends), line_row), return_index=True)
        n_lines = np.bincount(line_row, minlength=size)
        word, repeated = part.hashes(starts, ends), np.zeros(len(row), bool)
        if len(row) > 2:
            at = np.flatnonzero(row[:-2] == row[2:])
            windows = _keys(mix(mix(word[at] + np.uint64(1)) + word[at + 1]) + word[at + 2], row[at])
            order = np.argsort(windows)
            same = windows[order][1:] == windows[order][:-1]
            twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
            for k in range(3):
                repeated[twice + k] = True
        out[part.first : part.last] = np.column_stack([
            np.bincount(row, minlength=size), per_text(~SPACES[part.data] & ~_CONTINUES[part.data], part.offsets),
            per_text(_SYMBOLS[part.data], part.offsets), n_lines - np.bincount(line_row[distinct], minlength=size),
            np.bincount(row[repeated], minlength=size), n_lines, per_text(_UPPER[part.data], part.offsets)])
    return out


def _keys(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one text."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def rule_features(statistics: np.ndarray) -> np.ndarray:
    """Scale-free features of each text: length and shares of what the statistics count."""
    words, chars, symbols, dup_lines, repeats, lines, upper = statistics.T.astype(float)
    n = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), chars / n, symbols / n, dup_lines / np.maximum(lines, 1), repeats / n, upper / np.maximum(chars, 1)])


def fails_base(statistics: np.ndarray, least_words: int = 50) -> np.ndarray:
    """Whether each text has fewer than ``least_words`` words, or more than half of them in repeated windows."""
    return (statistics[:, 0] < least_words) | (2 * statistics[:, 4] > statistics[:, 0])


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays over heap-ordered nodes; a leaf passes rows on to its left, which adds no length."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    shortest: float = 0.0

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] >= split[node])
            total += length[node]
        return total / max(1, len(self.feature))


def _usual_length(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` values."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 0) -> IsolationForest:
    """Isolation trees of at most ``DEPTH`` splits, each over ``rows`` random rows."""
    rng, nodes = np.random.default_rng(seed), 2 ** (DEPTH + 1) - 1
    feature, split, length = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    for t in range(trees if len(x) else 0):
        members = {0: x[rng.choice(len(x), min(rows, len(x)), replace=False)]}
        for node in range(nodes):
            own, depth = members.pop(node, None), int(np.log2(node + 1))
            if own is None:  # below a leaf
                length[t, node] = length[t, (node - 1) // 2]
                continue
            length[t, node] = depth + _usual_length(len(own))
            varied = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 and depth < DEPTH else ()
            if len(varied):
                f = rng.choice(varied)
                feature[t, node], split[t, node] = f, rng.uniform(own[:, f].min(), own[:, f].max())
                right = own[:, f] >= split[t, node]
                members |= {2 * node + 1: own[~right], 2 * node + 2: own[right]}
    return IsolationForest(feature, split, length)


def labelled_statistics(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id``, the statistics and the ``quality`` label (0 or 1) of every labelled document, stored once.

    Statistics are joined to labels, so that no text moves.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).where(learn if learn is not None else F.lit(True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, rule_statistics(batch.column("text")).T)], ["doc_id", *STATISTICS])

    measured = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in STATISTICS))
    return materialize(measured.join(usable.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("long").alias("quality")), "doc_id"), "labelled")


def statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    """The ``STATISTICS`` columns of a batch as one array."""
    return np.column_stack([batch.column(n).to_numpy() for n in STATISTICS])


def _tree_rows(labelled: DataFrame, trees: int = 100, rows: int = 256) -> np.ndarray:
    """Statistics of random documents among all of ``labelled``, enough to give each tree its own ``rows``."""
    share = 1.2 * trees * rows / max(1, labelled.count())
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    table = [tuple(r) for r in drawn.select(*STATISTICS).collect()]
    return np.array(sorted(table), np.int64).reshape(-1, len(STATISTICS))


def _best_limit(lengths: DataFrame, price: float) -> float:
    """The path length that parts low-quality rows from good ones best, over all rows of ``length`` and ``quality``.

    Running counts start from those of whole ranges of lengths, so no task sorts all rows.
    """
    span = F.floor(F.col("length") * 1000)
    counts = materialize(lengths.groupBy("length").agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")).withColumn("span", span), "lengths")
    spans = counts.groupBy("span").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).orderBy("span").collect()
    bad, good = sum(r.bad for r in spans), sum(r.good for r in spans)
    if not bad or not good:
        return 0.0
    before, starts = (0, 0), []
    for r in spans:
        starts.append((r.span, *before))
        before = before[0] + r.bad, before[1] + r.good
    order = Window.partitionBy("span").orderBy("length")
    worth = (F.col("bad0") + F.sum("bad").over(order)) / bad - price * (F.col("good0") + F.sum("good").over(order)) / good
    offsets = lengths.sparkSession.createDataFrame(starts, "span long, bad0 long, good0 long")
    best = counts.join(F.broadcast(offsets), "span").select("length", worth.alias("worth")).orderBy(F.col("worth").desc(), "length").first()
    if best.worth <= 0:
        return 0.0
    following = counts.where(F.col("length") > best.length).agg(F.min("length")).first()[0]
    return (best.length + (best.length if following is None else following)) / 2


def fit_rules(docs: DataFrame, labels: DataFrame, learn: Column | None = None, price: float = 10.0, least_words: int = 50) -> IsolationForest:
    """Grow the forest on labelled documents and set the length below which a document is rejected.

    Each tree isolates its own few random rows, as the method asks, drawn from
    all labelled documents. The limit is set on all of them: it catches the
    largest share of low-quality rows, with each share of good rows lost
    counting ``price`` times. Only rows that pass the base rules count, as the
    forest decides about no others. Without such rows of both labels the forest
    rejects nothing.
    """
    labelled = labelled_statistics(docs, labels, learn)
    forest = grow_forest(rule_features(_tree_rows(labelled)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = statistics_of(batch)
            judged = ~fails_base(statistics, least_words)
            yield pa.RecordBatch.from_arrays([pa.array(forest.path_lengths(rule_features(statistics[judged]))), pa.array(batch.column("quality").to_numpy()[judged])], ["length", "quality"])

    limit = _best_limit(labelled.mapInArrow(run, "length double, quality long"), price)
    return IsolationForest(forest.feature, forest.split, forest.length, float(limit))


def judge_documents(docs: DataFrame, forest: IsolationForest, least_words: int = 50) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``path_length`` and ``kept`` of every document.

    ``base_failed``: fewer than ``least_words`` words, or more than half of them
    in repeated windows. Such texts are rejected whatever the forest finds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = rule_statistics(batch.column("text"))
            lengths = forest.path_lengths(rule_features(statistics))
            failed = fails_base(statistics, least_words)
            values = [*statistics.T, failed, lengths, ~failed & (lengths >= forest.shortest)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, values)],
                                             ["doc_id", *STATISTICS, "base_failed", "path_length", "kept"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in STATISTICS)}, base_failed boolean, path_length double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
