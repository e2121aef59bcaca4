"""Source mixes: targets by plain resharing, words taken and reruns."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tickwise.llm import mixing


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else weight[s] * left / total for s in order}
        above = {s for s in order if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("group", [4, 512])
def test_every_source_meets_its_target(corpus, texts, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    rows = mixing.mixing_plan(corpus).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in texts}
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(texts)
    total, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in texts:
        total[r[3]] += size[r[0]]
        largest[r[3]] = max(largest[r[3]], size[r[0]])
    want = plain_targets(total)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == total[r.source]
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source]
    again = mixing.mixing_plan(corpus.repartition(3)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_every_size_is_taken_at_the_same_rate(spark, monkeypatch):
    """Source b may take 0.8 of its words: short and long documents alike are taken that often."""
    monkeypatch.setattr(mixing, "GROUP", 16)
    docs = spark.createDataFrame([(i, "w " * (i // 2 % 5 + 1), "ab"[i % 2]) for i in range(8000)], "doc_id long, text string, source string")
    taken = defaultdict(list)
    for r in mixing.mixing_plan(docs, share=1.4).where("source = 'b'").collect():
        taken[r.size].append(r.copies)
    assert sorted(taken) == [1, 2, 3, 4, 5]
    assert all(abs(sum(c) / len(c) - 0.8) < 0.06 for c in taken.values())


def test_mix_repeats_rows(corpus):
    copies = {r.doc_id: r.copies for r in mixing.mixing_plan(corpus).collect() if r.copies}
    mixed = mixing.mix_sources(corpus)
    assert mixed.columns == corpus.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def test_no_rows(no_rows):
    assert mixing.mixing_plan(no_rows).count() == 0
    assert mixing.mix_sources(no_rows).count() == 0


def test_repeated_ids_take_what_was_planned(spark):
    """Rows that share an id, or lack one, with equal and different texts."""
    rows = [(None if i % 3 == 0 else i % 40, "w " * (i % 4), "ab"[i % 2] if i % 5 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {tuple(r)[:3]: r.copies for r in mixing.mixing_plan(docs).groupBy("doc_id", "source", "size").agg({"copies": "sum"}).toDF("doc_id", "source", "size", "copies").collect() if r.copies}
    taken = defaultdict(int)
    for r in mixing.mix_sources(docs).collect():
        taken[r.doc_id, r.source, len(r.text.split())] += 1
    assert taken == planned
