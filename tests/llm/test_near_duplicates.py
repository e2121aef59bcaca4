"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from tickwise.llm.near_duplicates import drop_near_duplicates, fingerprint_links, near_duplicate_groups
from tickwise.operators.components import component_labels


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable key for each key, linking values within two bits."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(corpus, texts):
    prints = {r[0]: plain_fingerprint(r[1]) for r in texts}
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in near_duplicate_groups(corpus).collect()}
    want = plain_components(prints)
    assert got == {k: (prints[k], want[k]) for k in prints}


def test_links_connect_crowded_fingerprints(spark):
    """Values in one tight ball, on chains two bits apart, at code words and with the top bit set."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {0, 1, 1 << 63, 3 << 62, centre, *(rng.getrandbits(64) for _ in range(40))}
    values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    chain = rng.getrandbits(64)
    for bit in range(0, 40, 2):
        chain ^= 3 << bit
        values.add(chain)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    assert all(((r.src ^ r.dst) % (1 << 64)).bit_count() <= 2 for r in links.collect())
    label = {v: v for v in signed} | {r.id: r.label for r in component_labels(links).collect()}
    want = plain_components({v: v % (1 << 64) for v in signed})
    assert label == want


def test_one_document_of_each_group_stays(corpus, texts):
    kept = drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    want = plain_components({r[0]: plain_fingerprint(r[1]) for r in texts})
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_no_rows(no_rows):
    assert near_duplicate_groups(no_rows).count() == 0
    assert drop_near_duplicates(no_rows).count() == 0


def test_repeated_rows_share_an_answer(corpus):
    twice = corpus.unionByName(corpus)
    assert near_duplicate_groups(twice).distinct().count() == corpus.count()
