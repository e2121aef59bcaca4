"""Rule statistics against plain counting, and the forest's verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm.quality_rules import STATISTICS, _best_limit, fit_rules, grow_forest, judge_documents, labelled_statistics

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(lines), len(re.findall("[A-Z]", text)))


def test_statistics_match_plain_counts(spark, corpus, texts):
    """With made-up lines that repeat, symbols and letters of two or more bytes."""
    more = [(10_000, "a b c\na b c\n\n \n\x0b\na b c d # <x>\n"), (10_001, "ü ü ü ü"), (10_002, "漢字 😀 &&"), (10_003, "x\r\nx\r\nx")]
    docs = corpus.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    rows = judge_documents(docs, fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))).collect()
    want = {i: plain_statistics(t) for i, t in [*((r[0], r[1]) for r in texts), *more]}
    assert {r.doc_id: tuple(r[n] for n in STATISTICS) for r in rows} == want
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)  # without labels the forest rejects nothing


def test_outliers_have_short_paths():
    rng = np.random.default_rng(0)
    x = np.vstack([rng.normal(size=(2000, 3)), [[9, 0, 0], [0, -9, 9]]])
    lengths = grow_forest(x).path_lengths(x)
    assert lengths[-2:].max() < 0.7 * np.median(lengths)


def test_held_out_junk_is_rejected(spark):
    """Made-up prose, and junk made of shouting or symbols."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 150))]
        junk = i % 10 == 0
        rows.append((i, " ".join(f"{w.upper()}!!" if junk and i % 20 else f"{w}#%$" if junk else w for w in words), int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    forest = fit_rules(table, table.select("doc_id", "quality"), learn=table["doc_id"] % 3 != 0)
    held = judge_documents(table, forest).join(table, "doc_id").where("doc_id % 3 = 0").collect()
    assert sum(r.kept for r in held if r.quality) / sum(r.quality for r in held) > 0.97
    assert sum(not r.kept for r in held if not r.quality) / sum(1 - r.quality for r in held) > 0.9


def test_short_texts_do_not_set_the_limit(spark):
    """Made-up prose and shouting, among many good texts that are too short for the base rules."""
    rng = random.Random(4)
    rows = []
    for i in range(2000):
        junk, short = i % 20 == 0, i % 20 in (1, 2)
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(1, 4) if short else rng.randint(60, 150))]
        rows.append((i, " ".join(f"{w.upper()}#" if junk or short else w for w in words), int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    judged = judge_documents(table, fit_rules(table, table.select("doc_id", "quality"))).join(table, "doc_id").where("not base_failed").collect()
    assert sum(not r.kept for r in judged if not r.quality) > 90
    assert sum(r.kept for r in judged if r.quality) / sum(r.quality for r in judged) > 0.97


def test_no_rows(spark, no_rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_documents(no_rows, fit_rules(no_rows, labels)).count() == 0


def test_every_labelled_document_counts(spark):
    """Made-up statistics of more rows than any fixed sample would hold."""
    rows = spark.range(20_000).select((F.col("id") / 1000.0).alias("length"), (F.col("id") >= 500).cast("long").alias("quality"))
    assert _best_limit(rows, 10.0) == (0.499 + 0.5) / 2
    docs = spark.range(9_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    assert labelled_statistics(docs, docs.select("doc_id", F.lit(1).alias("quality"))).count() == 9_000
