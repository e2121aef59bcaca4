"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import re

import pytest

from tickwise.llm.decontamination import contamination, drop_contaminated

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple:
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        phrase = words(item)
        size = min(13, len(phrase))
        for k in range(len(phrase) - size + 1) if phrase else ():
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == phrase[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    """Made-up items: passages of the corpus, near misses, short and empty items."""
    long = [r[1] for r in texts if r[1] and 40 < len(words(r[1])) < 300]
    items = [(1, " ".join(words(long[0])[5:30])), (2, "Éa éa"), (3, "one two"), (4, None), (5, " .. "), (6, "ab " * 20),
             (10, " ".join([*words(long[1])[:12], "zz", *words(long[1])[13:25]])), (10, long[2]), (11, "the " * 14),
             (12, " ".join(words(long[3])[10:23]).upper()), (13, " ".join(words(long[4])[-13:])), (14, " ".join(words(long[5])[:13]) + " other")]
    return items, spark.createDataFrame(items, "item_id long, text string")


def test_findings_match_a_full_search(corpus, texts, benchmark):
    items, table = benchmark
    got = {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(corpus, table).collect()}
    assert got == {r[0]: plain(r[1], items) for r in texts}
    kept = drop_contaminated(corpus, table)
    assert kept.columns == corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, v in got.items() if not v[3])


def test_near_items_lack_a_whole_window(spark):
    """One changed word in the middle of 20 leaves no window of 13, but the rest stands in place."""
    item = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join([*item[:10], "other", *item[11:]])), (2, "w1 w0")], "doc_id long, text string")
    got = {r.row.doc_id: (r.n_hit, r.near_items) for r in contamination(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert got == {1: (0, ["7"]), 2: (0, [])}


def test_near_items_survive_an_inserted_word(spark):
    item = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join([*item[:5], "more", *item[5:]])), (2, " ".join([item[0], *"abcdefgh", item[5], *"ijklmnop", item[11]]))], "doc_id long, text string")
    got = {r.row.doc_id: (r.n_hit, r.near_items) for r in contamination(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert got == {1: (0, ["7"]), 2: (0, [])}


def test_letters_whose_case_depends_on_their_neighbours(spark):
    """Capital sigma has two small forms; which one follows from the letters around it."""
    text = ":".join(f"{a}ΟΔΟΣ" for a in "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞ")
    docs = spark.createDataFrame([(1, text), (2, "Straße İstanbul ŉ ſ K")], "doc_id long, text string")
    items = spark.createDataFrame([(7, text), (8, "Straße İstanbul ŉ ſ K")], "item_id long, text string")
    assert {r.row.doc_id: r.n_hit for r in contamination(docs, items).collect()} == {1: 14, 2: 5}


def test_empty_tables_and_rows_without_id(spark, no_rows, corpus, benchmark):
    assert contamination(no_rows, benchmark[1]).count() == 0
    none = contamination(corpus, benchmark[1].limit(0)).where("contaminated or n_hit > 0").count()
    assert none == 0
    nameless = spark.createDataFrame([(None, "one two")], "doc_id long, text string")
    assert not contamination(nameless, benchmark[1]).first().contaminated
