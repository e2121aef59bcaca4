"""The trie against one built from plain prefixes, also when every range holds few conversations."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tickwise.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, part int"


def plain_trie(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [out[c] for c in children[node]]
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words,
                     sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if node in ends else None)
    return out


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple]]:
    """Made-up chat turns: shared openings, copies, one inside the other, one without turns and a long one."""
    rng = random.Random(4)
    said = [("user", "hi there"), ("user", ""), ("assistant", "a b  c"), ("", "x")]
    talks = {i: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 5, 9]))] for i in range(3, 400)}
    talks |= {i: talks[3] for i in range(1000, 1200)}
    talks |= {5000: [], 5001: [said[0]] * 700, 5002: [said[0]] * 650 + [said[2]]}
    return talks


@pytest.mark.parametrize("fan", [2, 128])
def test_equals_plain_prefixes(spark, monkeypatch, talks, fan):
    monkeypatch.setattr(trie, "FAN", fan)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many small ranges
    try:
        rows = [(c, i, role or None, text or None, "clash", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
        random.Random(1).shuffle(rows)
        ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
        paths = trie.conversation_paths(spark.createDataFrame([*rows, (None, 1, "user", "no id", "", 1)], SCHEMA), ids).cache()
        nodes = trie.prefix_trie(paths).join(trie.ending_digests(paths, chunk=64), "key", "left")
        got = [tuple(r)[1:] for r in nodes.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=lambda r: r[:2]) == sorted(plain_trie(talks).values(), key=lambda r: r[:2])


def test_nothing_and_one_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.conversation_paths(none)).count() == 0
    one = spark.createDataFrame([(7, None, None, None, "", 1), (7, 0, "user", "two words", "", 1)], SCHEMA)
    rows = {r.depth: r for r in trie.prefix_trie(trie.conversation_paths(one)).collect()}
    assert [(rows[d].conv_id, rows[d].parent_conv_id, rows[d].n_convs, rows[d].n_leaves, rows[d].saved_tokens) for d in range(3)] == [
        (7, None, 1, 1, 0), (7, 7, 1, 1, 0), (7, 7, 1, 1, 0)]
