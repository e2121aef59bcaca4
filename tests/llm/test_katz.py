"""The Katz model against plain counting, its normalisation and held-out gain."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickwise.llm import katz
from tickwise.llm.katz import _token_grams, fit_katz, score_texts


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


@pytest.fixture(scope="module")
def chain(spark):
    """Made-up texts of a Markov chain, in which the word before tells much about the next."""
    rng = random.Random(8)
    follow = {w: rng.choices(range(40), k=4) for w in range(60)}
    rows = []
    for i in range(300):
        words = [rng.randrange(40)]
        while len(words) < rng.randint(2, 40):
            words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.8 else rng.randrange(60))
        rows.append((i, " ".join(f"w{w}" for w in words)))
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()


@pytest.mark.parametrize("order", [2, 3])
def test_every_context_sums_to_one(spark, chain, order):
    """All continuations of a context, and an unknown word for the rest, as texts that differ in the last word."""
    rows, table = chain
    model = fit_katz(table, order)
    vocabulary = sorted({t for _, text in rows for t in tokens(text)} - {"</s>"})
    for context in ("w1", "w3 w7", "never seen", rows[0][1]):
        texts = [(0, context), *((i + 1, f"{context} {w}") for i, w in enumerate([*vocabulary, "unknown"]))]
        # Without the probability of its end, a text's probability over that of the context is the last word's.
        score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
        ends = score_end(spark, model, [t for _, t in texts])
        mass = sum(10 ** (score[i] - ends[t] - (score[0] - ends[context])) for i, t in texts[1:])
        assert mass + 10 ** ends[context] == pytest.approx(1, abs=1e-6)


def score_end(spark, model, texts: list[str]) -> dict[str, float]:
    """log10 probability of the end after each text, from the model's own tables."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = len(model.grams)
    end = _token_grams(spark.createDataFrame([(0, "")], "doc_id long, text string"), order).first().g1
    rows = [r.asDict() for r in _token_grams(docs, order).where(f"g1 = {end}").collect()]
    tables = [{r.gram: r.p for r in g.collect()} for g in model.grams]
    weights = [None] + [{r.context: r.weight for r in b.collect()} for b in model.backoff[1:]]
    out = {}
    for r in rows:
        p = tables[0].get(r["g1"], model.unknown)
        for k in range(2, order + 1):
            p = tables[k - 1].get(r[f"g{k}"], weights[k - 1].get(r[f"c{k}"], 1.0) * p)
        out[texts[r["doc_id"]]] = math.log10(p)
    return out


def test_counts_and_base_score(corpus, texts):
    train = corpus.where("doc_id % 2 = 0")
    model = fit_katz(train)
    seen = Counter(t for r in texts if r[0] % 2 == 0 for t in tokens(r[1]))
    assert (model.tokens, model.words) == (sum(seen.values()), len(seen))
    total = model.tokens + 0.1 * (len(seen) + 1)
    got = {r.doc_id: r for r in score_texts(corpus, model).collect()}
    assert len(got) == len(texts)
    for r in texts:
        own = tokens(r[1])
        assert (got[r[0]].n_tokens, got[r[0]].n_known) == (len(own), sum(seen[t] > 0 for t in own))
        assert got[r[0]].base_score == pytest.approx(sum(math.log10((seen[t] + 0.1) / total) for t in own))


def test_held_out_texts_gain_from_context(chain):
    _, table = chain
    rows = score_texts(table.where("doc_id % 5 = 0"), fit_katz(table.where("doc_id % 5 != 0"))).collect()
    assert sum(r.score for r in rows) > 0.85 * sum(r.base_score for r in rows)


def test_empty_training(no_rows, corpus):
    rows = score_texts(corpus, fit_katz(no_rows)).collect()
    assert len(rows) == corpus.count() and all(r.score == 0 and r.n_known == 0 for r in rows)
    assert score_texts(no_rows, fit_katz(corpus)).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_rare_words_and_contexts_score_as_frequent_ones(corpus, monkeypatch, order):
    """Words without a code, contexts that no task holds and a model of many parts change no probability."""
    train = corpus.where("doc_id % 2 = 0")
    want = {r.doc_id: r for r in score_texts(corpus, fit_katz(train, order)).collect()}
    monkeypatch.setattr(katz, "FREQUENT", 40)
    monkeypatch.setattr(katz, "PART_TOKENS", 1000)
    model = fit_katz(train, order)
    assert model.parts > 5 and model.contexts.count() > 40
    got = {r.doc_id: r for r in score_texts(corpus, model).collect()}
    assert got.keys() == want.keys()
    for i, r in want.items():
        assert (got[i].n_tokens, got[i].n_known) == (r.n_tokens, r.n_known)
        assert (got[i].base_score, got[i].score) == pytest.approx((r.base_score, r.score))


def test_stored_pairs_take_less_room_than_their_hashes(spark):
    """Made-up texts in which nearly every pair of words is new."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(500))) for i in range(400)]
    pairs = fit_katz(spark.createDataFrame(rows, "doc_id long, text string")).grams[1]
    assert sum(os.path.getsize(f.removeprefix("file:")) for f in pairs.inputFiles()) < 8 * pairs.count()


def test_hashes_that_look_alike_are_told_apart():
    keys = np.array([5, 4, 5, 1 << 60, 4, 5], np.uint64)
    some, n, of = katz._group(keys)
    assert keys[some].tolist() == [4, 5, 1 << 60] and n.tolist() == [2, 3, 1] and of.tolist() == [1, 0, 1, 2, 0, 1]
