"""Packing: every token once, full windows, balance of the differencing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from tickwise.llm.packing import difference, pack_documents, pack_pieces


@pytest.fixture(scope="module")
def model():
    return f"{os.environ.get('TOKENIZER_DIR') or pytest.skip('TOKENIZER_DIR is not set')}/byte_bpe_50k.json"


def test_differencing_balances_windows():
    assert sorted(np.bincount(difference([8, 7, 6, 5, 4], 2), weights=[8, 7, 6, 5, 4])) == [14, 16]  # the textbook case
    assert difference([], 3) == [] and difference([5], 1) == [0]
    rng = random.Random(3)
    sizes = [rng.randint(1, 2000) for _ in range(600)]
    sums = np.bincount(difference(sizes, 64), weights=sizes, minlength=64)
    assert sums.max() - sums.min() < 0.05 * sums.mean()


@pytest.mark.parametrize("sizes", [[], [1], [10], [10] * 7, [3, 3, 3, 3], [9, 9, 9, 1, 1, 1], [7, 6, 5, 4, 3, 2, 1], [1] * 25])
def test_pieces_fill_windows(sizes):
    packed = pack_pieces(sizes, 10)
    used, covered = defaultdict(list), defaultdict(list)
    for piece, start, length, window, offset in packed:
        assert length > 0
        used[window].append((offset, length))
        covered[piece].append((start, length))
    for runs, total in [*((covered[i], s) for i, s in enumerate(sizes)), *((r, None) for r in used.values())]:
        at = 0
        for start, length in sorted(runs):
            assert start == at
            at += length
        assert at == total if total is not None else at <= 10
    assert len(used) == -(-sum(sizes) // 10)


def test_documents_come_back_whole(corpus, texts, model, no_rows):
    plain = tokenizers.Tokenizer.from_file(model)
    want = {r[0]: np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in texts}
    rows = pack_documents(corpus, model, capacity=512).collect()
    parts, windows = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.doc_tokens * 4 == len(want[r.doc_id])
        parts[r.doc_id][r.start] = bytes(r.ids)
        windows[r.sequence_id].append((r.offset, r.length))
    assert {k: b"".join(v[s] for s in sorted(v)) for k, v in parts.items()} == want
    filled = []
    for runs in windows.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        filled.append(at)
    assert max(filled) <= 512
    assert 512 * len(filled) - sum(filled) < 512 * corpus.rdd.getNumPartitions()
    assert pack_documents(no_rows, model).count() == 0


def test_query_checksums(spark, model, small_dir):
    from tickwise.llm.queries import packed_sequences

    plain = tokenizers.Tokenizer.from_file(model)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 40").collect()}
    for r in packed_sequences(spark, small_dir).where("doc_id < 40").collect():
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
