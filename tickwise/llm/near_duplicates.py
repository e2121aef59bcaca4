"""Groups of near-duplicate documents by SimHash and covering anchors.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes. Two documents link if their fingerprints differ in at most
``MAX_BITS`` bits. Links are found through anchors: the words of a perfect
Hamming code over 63 bits, with the last bit free. Every 64-bit word lies
within one bit of an anchor, so the midpoint of a linked pair does, and both
fingerprints lie within two bits of that anchor. Each distinct fingerprint is
therefore copied to the 33 anchors (or 2, for an anchor itself) within two
bits, and fingerprints meet there.

Distinct fingerprints around one anchor number 2,081 at most, so no group
grows with the data. Inside a group, two fingerprints link exactly if they
share a bit in which they differ from the anchor, or if both differ from it in
at most one bit; one link to the smallest member of each such set keeps the
groups connected without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import LOWER
from tickwise.operators.components import component_labels
from tickwise.session import materialize

MAX_BITS = 2
_LOWER = LOWER.tobytes()


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of one text: words split at ASCII white space, A-Z lower-cased."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, 65536):
        spans = zip(starts[at : min(at + 65536, n)], ends[shingle - 1 :][at:] or [len(joined)], strict=False)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a long) of every row; null text: zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((simhash(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fp`` values within two bits of each other."""
    parity = [f"shiftleft(bit_count(fp & {_signed(sum(1 << (p - 1) for p in range(1, 64) if p >> b & 1))}L) & 1, {b})" for b in range(6)]
    flip = "if({0} = 0, 0L, shiftleft(1L, {0} - 1))"
    # Flipping positions i and j (0: none) reaches a code word exactly if i xor j is the syndrome.
    near = (
        distinct.select("fp", F.expr(" + ".join(parity)).cast("int").alias("syndrome"))
        .select("fp", "syndrome", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("i"))
        .select("fp", F.expr("if(i < 64, i, syndrome)").alias("a"),
                F.expr("case when i < 64 then i ^ syndrome when i = 64 then 64 else 0 end").alias("b"), "i", "syndrome")
        .where("(i < 64 and a < b) or i = 64 or (i = 65 and syndrome = 0)")
        .select("fp", "a", "b", F.expr(f"fp ^ {flip.format('a')} ^ {flip.format('b')}").alias("anchor"))
    )
    met = near.groupBy("anchor").agg(F.collect_list(F.struct("fp", "a", "b")).alias("members")).where(F.size("members") > 1)
    shared = F.expr("""case when a > 0 and b > 0 then array(a, b)
                            when a > 0 or b > 0 then array(0, a + b)
                            else sequence(0, 64) end""")
    sets = (met.select("anchor", F.explode("members").alias("m")).select("anchor", "m.*")
            .select("anchor", "fp", F.explode(shared).alias("bit"))
            .groupBy("anchor", "bit").agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1))
    return sets.select(F.array_min("members").alias("src"), F.explode("members").alias("dst")).where("src != dst").distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links, the
    document itself included. Rows without words share the zero fingerprint and
    link like any others; a repeated row gets the same answer each time.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labels = component_labels(fingerprint_links(firsts.select("fp")))
    whole = firsts.join(labels.withColumnRenamed("id", "fp"), "fp", "left").select("fp", "first", F.coalesce("label", "fp").alias("label"))
    smallest = whole.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(whole.select("fp", "label").join(smallest, "label").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Rows that repeat a ``doc_id`` stay or go together; rows without an id stay.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
