"""Token alignment against a plain walk over token ends, and token helpers against the tokenizers' own files."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tickwise.llm.alignment import align_tokens, rate_links, shared_ends
from tickwise.llm.tokens import byte_tokenizer


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


# Made-up strings that tokenizers treat in special ways.
ODD = ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "<s> </s> <unk>", "x▁y", "▁", " ", "  two  spaces ", "\x00 nul", "😀😀 🇩🇪",
       "日本語の文章", "é ﬁ Å", "tab\tand\r\nline\u0085", "x" * 5000, "\n" * 12000 + "end", "1234567890" * 20, "�"]


def test_byte_ids_equal_the_other_library(models, texts):
    plain, special = tokenizers.Tokenizer.from_file(models[0]), tokenizers.Tokenizer.from_file(models[0])
    plain.encode_special_tokens = True
    ours = byte_tokenizer(models[0])
    for text in [*ODD, *(t[1] or "" for t in texts)]:
        assert ours.encode(text) == special.encode(text, add_special_tokens=False).ids
        assert ours.encode(text, special=False) == plain.encode(text, add_special_tokens=False).ids


def test_shared_ends_are_the_common_values():
    rng = np.random.default_rng(1)
    for _ in range(500):
        a, b = (np.append(np.unique(rng.integers(1, 200, rng.integers(1, 60))), 250) for _ in range(2))
        marked = a[shared_ends(a, b, np.array([0]), np.array([len(a) - 1]))]
        assert marked.tolist() == sorted(set(a.tolist()) & set(b.tolist()) - {250})


def plain_alignment(rows: list[tuple], models: tuple[str, str]) -> dict[int, tuple]:
    """Groups and links by walking over all tokens, byte by byte."""
    a_model, b_model = tokenizers.Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    a_model.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(chr(i) for i in range(256))}
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    letters = {chr(256 + hidden.index(b)) if b in hidden else chr(b): b for b in range(256)}

    def spans(ids, raw):
        at, out = 0, []
        for i, piece in zip(ids, raw, strict=True):
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out

    linked, found = {}, {}
    for key, text in rows:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "")
        a_raw = [bytes(letters[c] for c in t) for t in a.tokens]
        b_raw = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(a_raw) != whole or b"".join(b_raw) != whole:
            linked[key], found[key] = [], (0, 0, 0, "")
            continue
        a, b = spans(a.ids, a_raw), spans(b, b_raw)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, low = [], 0
        for high in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)))
            low = high
        linked[key] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found[key] = (len(a), len(b), len(groups), ";".join(groups))
    count = Counter(pair for links in linked.values() for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return {k: (*found[k][:3], len(linked[k]), found[k][3], sum(count[p] == most[p[0]] for p in linked[k]), sum(count[p] for p in linked[k])) for k in found}


def test_alignment_equals_a_plain_walk(spark, models, texts):
    rows = [(t[0], t[1]) for t in texts if len(t[1] or "") < 3000] + [(10_000 + i, t) for i, t in enumerate(ODD) if len(t) < 3000]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = rate_links(align_tokens(docs, *models), 32000).collect()
    assert len(got) == len(rows)
    want = plain_alignment(rows, models)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups.decode(), r.n_best, r.count_sum) == want[r.doc_id]


def test_query_and_empty_table(spark, models, no_rows, small_dir):
    from tickwise.llm.queries import token_alignment

    assert rate_links(align_tokens(no_rows, *models), 32000).count() == 0
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").where("length(text) < 2000").limit(20).collect()
    want = plain_alignment([tuple(r) for r in docs], models)
    got = {r.doc_id: r for r in token_alignment(spark, small_dir).collect()}
    for key, (n_a, n_b, n_groups, n_links, groups, *_) in want.items():
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[key][:2] == (key, n_a) and (got[key].n_b, got[key].n_groups, got[key].n_links, got[key].groups_sha256) == (n_b, n_groups, n_links, digest)
