"""Repeated strings against a set of all strings seen so far."""

from __future__ import annotations

import random

import pytest

from tickwise.llm.repeated_strings import remove_repeats


def plain(texts: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(piece)
        n_spans = sum(g and not before for g, before in zip(gone, b"\0" + bytes(gone), strict=False))
        out[doc_id] = sum(gone), n_spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


def found(docs, length: int) -> dict[int, tuple[int, int, bytes]]:
    return {r.doc_id: (r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs, length).collect()}


def test_corpus(corpus, texts):
    assert found(corpus, 100) == plain([(r[0], r[1]) for r in texts], 100)


@pytest.mark.parametrize("length", [20, 40, 100])
def test_small_alphabet_and_overlaps(spark, length):
    """Made-up texts of few letters, with passages that overlap, touch text ends and repeat inside a text."""
    rng = random.Random(length)
    base = "".join(rng.choices("abé", k=600))
    rows = []
    for i in range(60):
        a, b = sorted(rng.sample(range(600), 2))
        rows.append((i * 7 % 61, "".join(rng.choices("ab", k=rng.randint(0, 30))) + base[a:b] * rng.randint(1, 2) + "".join(rng.choices("ab", k=rng.randint(0, 30)))))
    rows += [(100, "a" * 500), (101, "ab" * 200), (102, "a" * length), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(docs, length) == plain(rows, length)


def test_odd_tables(spark, no_rows):
    assert remove_repeats(no_rows).count() == 0
    twice = spark.createDataFrame([(1, "x" * 50 + "y" * 70)] * 2 + [(2, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(twice).collect()) == [0, 0, 0]
