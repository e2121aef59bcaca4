"""Katz backoff language model, counted and looked up in shuffled parts.

A token's probability comes from the longest n-gram of it that was seen in
training. Good-Turing discounts take some mass from counts up to ``RARE``;
each context passes that mass on to its unseen words in proportion to their
lower-order probability, with a weight that makes every distribution sum to
exactly one. Unknown words share the mass that single words leave over.

Nearly every pair of words is a row of its own, so n-grams travel and are
stored in packed columns: each distinct one of a block of texts once, with
short codes for frequent words. All n-grams that end in the same two words
meet in one part of the model, which answers a block with their counts. The
sums of contexts are a plain table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import SPACES, TextSlice, mix, text_slices
from tickwise.session import materialize

RARE = 5
FREQUENT = 1 << 20  # words with a short code, and contexts whose sums every task holds
BLOCK_TOKENS = 1 << 20
PART_TOKENS = 1 << 21
_START, _END = mix(np.array([1, 2], np.uint64))
_PACKED = "part int, codes binary, others binary, n binary"


@dataclass(frozen=True)
class Lexicon:
    """Frequent words by their code, most frequent first after the start mark; all other words share the code behind the last."""

    words: np.ndarray
    n: np.ndarray
    order: np.ndarray

    def encode(self, stream: np.ndarray) -> np.ndarray:
        at = _find(self.words[self.order], stream)
        return np.where(at < 0, len(self.words), self.order[at]).astype(np.uint32)


@dataclass(frozen=True)
class KatzModel:
    """``grams[k]`` has ``gram``, ``n`` and ``p`` of every n-gram of k + 1 words; ``backoff[k]`` has ``context`` and ``weight``.

    Texts are scored from what these tables are read from: packed ``counts``
    by part, ``discounts`` by order, and the sums of ``contexts``, of which
    ``shared`` holds the frequent ones.
    """

    grams: list[DataFrame]
    backoff: list[DataFrame | None]
    unknown: float
    tokens: int
    words: int
    counts: DataFrame
    parts: int
    discounts: list[np.ndarray]
    lexicon: Broadcast
    contexts: DataFrame
    shared: Broadcast


def _stream(part: TextSlice, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice, each text with ``order - 1`` start marks before and an end behind it, and the texts' lengths in it."""
    starts, ends, row = part.spans(SPACES)
    size = np.bincount(row, minlength=part.last - part.first) + order
    first = np.cumsum(size) - size
    stream = np.full(size.sum(), _START)
    stream[first[row] + order - 1 + np.arange(len(row)) - np.searchsorted(row, row)] = part.hashes(starts, ends)
    stream[first + size - 1] = _END
    return stream, size


def _places(size: np.ndarray, order: int) -> np.ndarray:
    """Where a stream has tokens, not start marks."""
    real = np.ones(size.sum(), bool)
    for k in range(order - 1):
        real[np.cumsum(size) - size + k] = False
    return np.flatnonzero(real)


def _gram(words: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Hash of the n-grams whose first words are in the first array, and so on."""
    h = words[0]
    for w in words[1:]:
        h = mix(h * np.uint64(3) + w)
    return h


def _sorted_places(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit hashes in sorted order.

    Numbers sort many times faster than their places, so each place is put
    into the low bits of its hash. Only if different hashes then look alike are
    they sorted in full.
    """
    low = np.uint64(len(keys).bit_length())
    by = np.sort((keys >> low << low) + np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << low) - np.uint64(1))
    by = by.astype(np.int64)
    ordered = keys[by]
    change = ordered[1:] ^ ordered[:-1]
    return np.argsort(keys, kind="stable") if np.any((change != 0) & (change >> low == 0)) else by


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct keys in order: one place and the number of places; and for every place the number of its key."""
    by = _sorted_places(keys)
    ordered = keys[by]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    of = np.empty(len(keys), np.int64)
    of[by] = np.cumsum(new) - 1
    return by[first], np.diff(first, append=len(keys)), of


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in sorted ``values``, -1 where absent."""
    if not len(values):
        return np.full(len(wanted), -1)
    some, _, of = _group(wanted)
    keys = wanted[some]
    at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
    return np.where(values[at] == keys, at, -1)[of]


def _token_grams(docs: DataFrame, order: int) -> DataFrame:
    """How often (``n``) each document holds each n-gram: ``g1`` to ``g<order>`` hash its last words.

    A text's tokens are its words and one end. The words before the first are
    a start mark, which no text predicts.
    """
    names = [f"g{k}" for k in range(1, order + 1)]
    contexts = [f"c{k}" for k in range(2, order + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            for part in text_slices(batch.column("text"), lower=True):
                stream, size = _stream(part, order)
                at, doc = _places(size, order), np.repeat(np.arange(len(size)), size)
                words = [stream[at - k] for k in range(order - 1, -1, -1)]
                some, n, _ = _group(mix(_gram(words) + mix(doc[at].astype(np.uint64))))
                words = [w[some] for w in words]
                columns = [_gram(words[-k:]) for k in range(1, order + 1)] + [_gram(words[-k:-1]) for k in range(2, order + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[part.first : part.last][doc[at[some]]]), pa.array(n.astype(np.int32)), *(pa.array(c.view(np.int64)) for c in columns)],
                                                 ["doc_id", "n", *names, *contexts])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, " + ", ".join(f"{c} long" for c in names + contexts))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all second ones, and so on, behind their size."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    length = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], length, "zstd"), np.uint8).reshape(size, length // size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack_words(words: np.ndarray, codes: np.ndarray, lexicon: Lexicon) -> tuple[bytes, bytes]:
    return _pack(codes), _pack(words[codes == len(lexicon.words)])


def _unpack_words(codes: bytes, others: bytes, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    codes = _unpack(codes, np.uint32)
    words = np.append(lexicon.words, np.uint64(0))[codes]
    words[codes == len(lexicon.words)] = _unpack(others, np.uint64)
    return words, codes


def _blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, stream lengths and streams of many whole texts at a time."""
    held, tokens = [], 0
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
        for part in text_slices(batch.column("text"), lower=True):
            stream, size = _stream(part, order)
            held.append((ids[part.first : part.last], size, stream))
            tokens += len(stream)
            if tokens >= BLOCK_TOKENS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, tokens = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


@dataclass(frozen=True)
class _Distinct:
    """The distinct n-grams of a block, by part: words, codes, counts, and for every token the number of its n-gram."""

    words: np.ndarray
    codes: np.ndarray
    n: np.ndarray
    token: np.ndarray
    part: np.ndarray

    @classmethod
    def of(cls, stream: np.ndarray, codes: np.ndarray, size: np.ndarray, order: int, parts: int, lexicon: Lexicon) -> _Distinct:
        at = _places(size, order)
        some, n, token = _group(_gram([stream[at - k] for k in range(order - 1, -1, -1)]))
        at = at[some]
        last = codes[at].astype(np.uint64)
        # Frequent words are spread by the word before them. Any other word has all its n-grams, and so its own count, in one part.
        part = np.where(last < len(lexicon.words), mix(_gram([stream[at - k] for k in range(min(order, 2) - 1, -1, -1)])), stream[at]) % np.uint64(parts)
        # N-grams with the same last word compress well side by side.
        low = len(at).bit_length()
        high = min(21, 64 - low - parts.bit_length())
        by = np.sort((((part << np.uint64(high)) + (last >> np.uint64(21 - high))) << np.uint64(low)) + np.arange(len(at), dtype=np.uint64))
        by = (by & np.uint64((1 << low) - 1)).astype(np.int64)
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        at = at[by] - np.arange(order - 1, -1, -1)[:, None]
        return cls(stream[at], codes[at], n[by], place[token], part[by].astype(np.int64))

    def packed(self, lexicon: Lexicon) -> Iterator[tuple]:
        """Part, codes, other words and counts for each part."""
        cuts = np.flatnonzero(np.diff(self.part, prepend=-1, append=-1)) if len(self.part) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(self.part[a]), *_pack_words(self.words[:, a:b], self.codes[:, a:b], lexicon), _pack(self.n[a:b].astype(np.uint32))


def _rows(table: pa.Table | pa.RecordBatch, order: int, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Words, codes and counts of all packed rows side by side, and the size of each row."""
    words, codes, n = [np.zeros((order, 0), np.uint64)], [np.zeros((order, 0), np.uint32)], [np.zeros(0, np.uint32)]
    for c, others, count in zip(*(table.column(name).to_pylist() for name in ("codes", "others", "n"))):
        w, c = _unpack_words(c, others, lexicon)
        words.append(w.reshape(order, -1))
        codes.append(c.reshape(order, -1))
        n.append(_unpack(count, np.uint32))
    return np.concatenate(words, 1), np.concatenate(codes, 1), np.concatenate(n), [len(x) for x in n[1:]]


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and for every place the sum of ``n`` over its key."""
    some, _, of = _group(keys)
    return some, np.bincount(of, n, len(some)).astype(np.int64)[of]


def _discounts(seen: dict[int, int]) -> np.ndarray:
    """Good-Turing factors by count, from how many n-grams have each; where these give none between 0 and 1, half a count is taken off."""
    left = (RARE + 1) * seen.get(RARE + 1, 0) / (seen.get(1) or 1)
    factors = np.ones(RARE + 2)
    for r in range(1, RARE + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * seen.get(r, 0)) if seen.get(r) else 0.0
        factor = (turing - left) / (1 - left) if left != 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def _kept(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return factors[np.minimum(n, RARE + 1)] * n


def _frequent(sizes: dict[int, int]) -> int:
    """The smallest count that still leaves at most ``FREQUENT`` rows, from how many rows have each count."""
    least, rows = max(sizes, default=0) + 1, 0
    for n in sorted(sizes, reverse=True):
        rows += sizes[n]
        if rows > FREQUENT:
            break
        least = n
    return least


def _count_grams(docs: DataFrame, order: int, parts: int, shared: Broadcast) -> DataFrame:
    """Packed distinct n-grams of each part, and in ``few`` how many of 2 to ``order`` words occur once, twice and so on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for _, size, stream in _blocks(batches, order):
            rows = list(_Distinct.of(stream, lexicon.encode(stream), size, order, parts, lexicon).packed(lexicon))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["part", "codes", "others", "n"])

    def merge(table: pa.Table) -> pa.Table:
        lexicon = shared.value
        words, codes, n, _ = _rows(table, order, lexicon)
        some, n = _totals(_gram(words), n)
        some = some[np.argsort((codes[-1, some].astype(np.uint64) << np.uint64(21)) + codes[-2:, some][0])]
        words, codes, n = words.take(some, 1), codes.take(some, 1), n[some]
        few = []
        for k in range(2, order + 1):
            one, total = _totals(_gram(words[-k:]), n)
            few += np.bincount(np.minimum(total[one], RARE + 2), minlength=RARE + 3)[1 : RARE + 2].tolist()
        packed = *_pack_words(words, codes, lexicon), _pack(n.astype(np.uint32))
        return pa.table({"part": table.column("part")[:1], "codes": [packed[0]], "others": [packed[1]], "n": [packed[2]], "few": pa.array([few], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(cut, _PACKED).groupBy("part").applyInArrow(merge, _PACKED + ", few array<long>")


def _level(counts: DataFrame, k: int, order: int, discounts: list[np.ndarray], tokens: int, shared: Broadcast) -> DataFrame:
    """Every n-gram of ``k`` words with its context, its count, what the discount leaves of it and of the n-gram without its first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                words, codes, n, _ = _rows(batch.slice(row, 1), order, lexicon)
                if k == 2:
                    below, other = np.append(lexicon.n, 0)[codes[-1]], codes[-1] == len(lexicon.words)
                    below[other] = _totals(words[-1, other], n[other])[1]
                else:
                    below = _totals(_gram(words[1 - k :]), n)[1]
                some, total = _totals(_gram(words[-k:]), n)
                words, total = words.take(some, 1), total[some]
                shorter = _gram(words[1 - k : -1]) if k > 2 else np.zeros(len(some), np.uint64)
                hashes = [pa.array(c.view(np.int64)) for c in (_gram(words[-k:]), _gram(words[-k:-1]), shorter)]
                below = _kept(below[some], discounts[k - 2]) / (tokens + 1.0 if k == 2 else 1.0)
                yield pa.RecordBatch.from_arrays([*hashes, pa.array(total), pa.array(_kept(total, discounts[k - 1])), pa.array(below)],
                                                 ["gram", "context", "shorter", "n", "kept", "below"])

    return counts.select("codes", "others", "n").mapInArrow(run, "gram long, context long, shorter long, n long, kept double, below double")


def fit_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count all n-grams of ``docs`` up to ``order`` words and store the normalised model."""
    sc = docs.sparkSession.sparkContext
    words = materialize(_token_grams(docs, 1).groupBy(F.col("g1").alias("gram")).agg(F.sum("n").alias("n")), "words")
    sizes = {r["n"]: r["m"] for r in words.groupBy("n").agg(F.count(F.lit(1)).alias("m")).collect()}
    tokens, distinct = sum(n * m for n, m in sizes.items()), sum(sizes.values())
    discounts = [_discounts(sizes)]
    # One count is kept back, so that unknown words have mass whatever the counts are.
    unknown = 1 - sum(m * float(_kept(np.int64(n), discounts[0])) for n, m in sizes.items()) / (tokens + 1.0)

    top = words.where(F.col("n") >= _frequent(sizes)).toArrow()
    n, known = top.column("n").to_numpy(), top.column("gram").to_numpy().view(np.uint64)
    by = np.lexsort((known, -n))
    known = np.append(_START, known[by])
    lexicon = sc.broadcast(Lexicon(known, np.append(0, n[by]), np.argsort(known)))

    parts = 1 + tokens // PART_TOKENS
    counts = materialize(_count_grams(docs, order, parts, lexicon), "grams")
    few = dict(counts.select(F.posexplode("few")).groupBy("pos").agg(F.sum("col")).collect())
    factor = F.element_at(F.array(*map(F.lit, discounts[0].tolist())), F.least("n", F.lit(RARE + 1)).cast("int") + 1)
    grams = [words.withColumn("p", factor * F.col("n") / F.lit(tokens + 1.0))]
    backoff: list[DataFrame | None] = [None]
    contexts = docs.sparkSession.createDataFrame([], "context long, total long, weight double")
    sums = None
    for k in range(2, order + 1):
        discounts.append(_discounts({r: few.get((k - 2) * (RARE + 1) + r - 1, 0) for r in range(1, RARE + 2)}))
        level = _level(counts, k, order, discounts, tokens, lexicon)
        # A context with frequent words only has no discounted mass; one count more makes room for the rest.
        total = level.groupBy("context").agg(F.first("shorter").alias("shorter"), F.sum("n").alias("total"), F.sum("kept").alias("kept"), F.sum("below").alias("below"), F.min("n").alias("least"))
        total = total.withColumn("total", F.col("total") + (F.col("least") > RARE).cast("int"))
        if k > 2:
            total = total.join(sums.select(F.col("context").alias("shorter"), F.col("total").alias("scale")), "shorter").withColumn("below", F.col("below") / F.col("scale"))
        sums = materialize(total.select("context", "total", ((1 - F.col("kept") / F.col("total")) / (1 - F.col("below"))).alias("weight")), "contexts")
        backoff.append(sums.select("context", "weight"))
        grams.append(level.join(sums, "context").select("gram", "n", (F.col("kept") / F.col("total")).alias("p")))
        contexts = sums if k == 2 else contexts.union(sums)

    least = _frequent({r["total"]: r["m"] for r in contexts.groupBy("total").agg(F.count(F.lit(1)).alias("m")).collect()})
    top = contexts.where(F.col("total") >= least).toArrow()
    keys = top.column("context").to_numpy().view(np.uint64)
    by = np.argsort(keys)
    shared = sc.broadcast((keys[by], -np.log10(top.column("total").to_numpy()[by]), np.log10(top.column("weight").to_numpy()[by])))
    return KatzModel(grams, backoff, unknown, tokens, distinct, counts, parts, discounts, lexicon, contexts.where(F.col("total") < least), shared)


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    ``score`` is the log10 probability of the whole text, ``base_score`` that of
    its single words with a tenth of a count added to each, and ``n_known``
    counts tokens seen in training. A null text is an empty one. Rows that
    repeat a ``doc_id`` are scored together, as one row.
    """
    order, parts, discounts, unknown, tokens = len(model.grams), model.parts, model.discounts, model.unknown, model.tokens
    base_total = tokens + 0.1 * (model.words + 1)
    held, shared = model.lexicon, model.shared

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, first = held.value, TaskContext.get().partitionId() << 32
        for i, (ids, size, stream) in enumerate(_blocks(batches, order)):
            packed = _pack(ids), _pack(size), *_pack_words(stream, lexicon.encode(stream), lexicon)
            yield pa.RecordBatch.from_arrays([pa.array([first + i]), *(pa.array([p], pa.binary()) for p in packed)], ["block", "ids", "size", "codes", "others"])

    def distinct(codes: bytes, others: bytes, size: bytes) -> _Distinct:
        return _Distinct.of(*_unpack_words(codes, others, held.value), _unpack(size, np.int64), order, parts, held.value)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = list(distinct(row["codes"], row["others"], row["size"]).packed(held.value))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(rows)), *columns], ["block", "part", "codes", "others", "n"])

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        words, have, n, _ = _rows(known, order, held.value)
        wanted, codes, _, sizes = _rows(asked, order, held.value)
        found = np.zeros(wanted.shape, np.uint32)
        n = np.append(n, np.zeros(wanted.shape[1], n.dtype))
        for k in range(2, order + 1):
            found[k - 1] = _totals(np.append(_gram(words[-k:]), _gram(wanted[-k:])), n)[1][words.shape[1] :]
        other = np.append(have[-1], codes[-1]) == len(held.value.words)  # the lexicon counts its own words
        single = np.zeros(len(n), np.uint32)
        single[other] = _totals(np.append(words[-1], wanted[-1])[other], n[other])[1]
        found[0] = single[words.shape[1] :]
        ends = np.cumsum(sizes)
        return pa.table({"block": asked.column("block"), "part": asked.column("part"),
                         "found": pa.array([_pack(found[:, b - s : b]) for s, b in zip(sizes, ends)], pa.binary())})

    def rate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        lexicon, (contexts, totals, weights) = held.value, shared.value
        row = texts.to_pylist()[0]
        ids, size = _unpack(row["ids"], np.int64), _unpack(row["size"], np.int64)
        grams = distinct(row["codes"], row["others"], row["size"])
        found = np.zeros(grams.words.shape, np.int64)
        for part, counts in zip(answers.column("part").to_pylist(), answers.column("found").to_pylist()):
            a, b = np.searchsorted(grams.part, [part, part + 1])
            found[:, a:b] = _unpack(counts, np.uint32).reshape(order, -1)
        seen = found[0] + np.append(lexicon.n, 0)[grams.codes[-1]]
        score, left = np.zeros(len(seen)), np.ones(len(seen), bool)
        doc = np.repeat(np.arange(len(size)), size - order + 1)
        others = []
        for k in range(order, 1, -1):
            here = left & (found[k - 1] > 0)
            score[here] += np.log10(_kept(found[k - 1][here], discounts[k - 1]))
            context = _gram(grams.words[-k:-1])
            at = _find(contexts, context)
            score += np.where(at < 0, 0, np.where(here, np.append(totals, 0)[at], np.where(left, np.append(weights, 0)[at], 0)))
            some = np.flatnonzero((left & (at < 0))[grams.token])
            others.append((doc[some], context[grams.token[some]].view(np.int64), here[grams.token[some]]))
            left &= ~here
        single = np.where(seen > 0, _kept(seen, discounts[0]) / (tokens + 1.0), unknown)
        score[left] += np.log10(single[left])
        base = np.log10((seen + 0.1) / base_total)
        sums = [np.bincount(doc, v[grams.token], len(size)) for v in (seen > 0, base, score)]
        rare = [np.concatenate(c) for c in zip(*others)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0, bool)]
        none = np.zeros(len(rare[0]))
        return pa.table({
            "doc_id": np.append(ids, ids[rare[0]]), "rare": np.repeat([False, True], [len(ids), len(none)]), "context": np.append(ids, rare[1]), "longest": np.append(np.zeros(len(ids), bool), rare[2]),
            "n_tokens": np.append(size - order + 1, none.astype(np.int64)), "n_known": np.append(sums[0], none).astype(np.int64), "base_score": np.append(sums[1], none), "score": np.append(sums[2], none)})

    packed = "codes binary, others binary"
    texts = materialize(docs.select("doc_id", "text").mapInArrow(encode, f"block long, ids binary, size binary, {packed}"), "texts")
    asked = texts.select("block", "size", "codes", "others").mapInArrow(ask, f"block long, {_PACKED}")
    answers = model.counts.drop("few").groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, "block long, part int, found binary")
    rows = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        rate, "doc_id long, rare boolean, context long, longest boolean, n_tokens long, n_known long, base_score double, score double")
    # Contexts that no task holds are looked up here; one never seen in training leaves the probability as it is.
    rows = rows.join(model.contexts.withColumn("rare", F.lit(True)), ["rare", "context"], "left")
    more = F.when(F.col("longest"), -F.log10("total")).otherwise(F.log10("weight"))
    return rows.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"),
                                      F.sum(F.col("score") + F.coalesce(more, F.lit(0.0))).alias("score"))
