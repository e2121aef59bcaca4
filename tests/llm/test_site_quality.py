"""Site posteriors: shrinkage, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest

from tickwise.llm.site_quality import fit_evidence, pages_as_documents, site_quality


@pytest.fixture(scope="module")
def sites(spark):
    """Made-up sites: host "bad" holds mostly shouting, "good" prose; "tiny" has two documents."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        host = "tiny" if i < 2 else ("good", "bad")[i % 2]
        junk = i >= 2 and rng.random() < (0.05, 0.8)[i % 2]
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 90))]
        rows.append((i, " ".join(w.upper() if junk else w for w in words), host, str(i % 3), int(not junk)))
    return spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int").cache()


def test_scores_follow_text_and_site(sites):
    weights = fit_evidence(sites, sites.select("doc_id", "quality"), learn=sites["doc_id"] % 4 != 0)
    rows = site_quality(sites, weights).join(sites.select("doc_id", "quality"), "doc_id").collect()
    held = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.kept == bool(r.quality) for r in held) / len(held) > 0.95
    site = {(r.host, r.path): r.site for r in rows}
    mean = sum(r.evidence for r in rows) / len(rows)
    assert site["bad", "0"] < mean < site["good", "0"]
    own = {r.doc_id: r.evidence for r in rows if r.host == "tiny"}
    assert abs(site["tiny", "0"] - mean) < abs(own[0] - mean)  # two documents say little about a site


def test_odd_rows(spark, corpus, no_rows):
    labels = spark.createDataFrame([(3, None), (6, 1)], "doc_id long, quality int")
    weights = fit_evidence(corpus, labels)
    rows = site_quality(corpus.unionByName(corpus), weights, "source", "lang").collect()
    assert len(rows) == 2 * corpus.count() and all(0 <= r.score <= 1 for r in rows)
    assert site_quality(no_rows, fit_evidence(no_rows, labels), "source", "lang").count() == 0


def test_pages_give_site_and_visible_text(spark):
    """Made-up pages; the last two have no usable URL or nothing to show."""
    html = "<html><head><title>t</title></head><body><script>var a='</p>';</script><nav>menu</nav><!-- ad --><p>One <b>bold</b>&nbsp;word</p><div class='x'>Two</div></body></html>"
    pages = spark.createDataFrame([(1, "https://WWW.Example.org/en/12?x=/a/b#top", html), (2, "http://example.org/12", "plain"), (3, "not a url", None)], "page_id long, url string, html string")
    got = {r.doc_id: (r.host, r.path, r.text and r.text.split()) for r in pages_as_documents(pages).collect()}
    assert got[1] == ("www.example.org", "/en", ["One", "bold", "word", "Two"])
    assert got[2] == ("example.org", "", ["plain"]) and got[3][0] is None and got[3][2] is None
