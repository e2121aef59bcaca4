"""Shards: even row counts, gapless slots, equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tickwise.llm.sharding import add_shards, shard_documents


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_rows_are_even_and_slots_gapless(corpus, texts, shards):
    rows = shard_documents(corpus, shards).collect()
    assert sorted(r.doc_id for r in rows) == [r[0] for r in texts]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    text = {r[0]: r[1] for r in texts}
    for r in rows:
        raw = None if text[r.doc_id] is None else text[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (8 + len(raw or b""), None if raw is None else zlib.crc32(raw))


def test_copies_end_up_together(spark):
    """200 texts with five copies each and 1,000 without: most copies share a shard, and a huge group is split evenly."""
    rows = [(5 * g + i, f"text {g}") for g in range(200) for i in range(5)] + [(1000 + i, f"alone {i}") for i in range(1000)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    places = defaultdict(Counter)
    for r in got:
        if r.doc_id < 1000:
            places[r.doc_id // 5][r.shard] += 1
    together = sum(max(c.values()) for c in places.values())
    assert together >= 900
    hot = shard_documents(spark.createDataFrame([(i, "one text" if i % 3 else f"t{i}") for i in range(900)], "doc_id long, text string"), 8).collect()
    assert sorted(Counter(r.shard for r in hot).values()) == [112] * 4 + [113] * 4


def test_copies_change_places_when_no_row_is_free(spark):
    """Every text has ten copies; then one has a third of all rows and takes the room that others leave in four shards."""
    def main_shards(sizes):
        rows = [(len(sizes) * i + g, f"text {g}") for g, n in enumerate(sizes) for i in range(n)]
        places = defaultdict(Counter)
        for r in shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect():
            places[r.doc_id % len(sizes)][r.shard] += 1
        return places

    places = main_shards([10] * 600)
    assert sum(max(c.values()) for c in places.values()) >= 0.9 * 6000
    hot = main_shards([1200, *[2] * 600, *[1] * 1200])
    assert sum(n for _, n in hot[0].most_common(4)) >= 0.6 * 1200


def test_odd_tables(no_rows, corpus):
    assert shard_documents(no_rows).count() == 0
    rows = shard_documents(corpus.limit(3).unionByName(corpus.limit(3)), 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [1, 1, 2, 2]


def test_rows_keep_their_columns(corpus, texts):
    """Repeated rows get a place each, and the old shard column gives way."""
    twice = add_shards(corpus.unionByName(corpus), 7).collect()
    assert twice[0].asDict().keys() == {*corpus.columns, "slot"}
    assert sorted((r.doc_id, r.text or "") for r in twice) == sorted((r[0], r[1] or "") for r in texts * 2)
    assert len({(r.shard, r.slot) for r in twice}) == 2 * len(texts)
