"""The whole corpus pipeline over made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, corpus, scratch):
    """Made-up labels and benchmark items; the last row's text is the only contaminated one."""
    base = corpus.select("doc_id", "text", "lang", "source", "n_chars")
    phrase = " ".join(f"q{i}" for i in range(30))
    docs = base.unionByName(spark.createDataFrame([(9999, phrase, "en", "src1", 1)], base.schema))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (6, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == [*base.columns, "shard", "slot"]
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    assert 9999 not in ids and 20 < len(ids) < docs.count()
