"""Toxicity: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwise.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores


def made_up(spark, n: int = 1200):
    """Made-up labelled texts; a toxic one holds "foul" words, and a mild pair only as neighbours."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 80))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Grub,", "blarg", "FOUL"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_held_out_accuracy(spark):
    table = made_up(spark)
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), learn=F.col("doc_id") % 4 != 1)
    scored = toxicity_scores(table, model).join(table, "doc_id").where("doc_id % 4 = 1").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) / len(scored) > 0.97
    assert (model.weights != 0).mean() < 0.05
    kept = drop_toxic(table, model)
    assert kept.columns == table.columns and kept.count() == toxicity_scores(table, model).where("score < 0.5").count()


def test_odd_rows_get_a_score(spark, corpus, no_rows):
    table = made_up(spark, 200)
    model = fit_toxicity(table, table.select("doc_id", "toxic"))
    rows = toxicity_scores(corpus, model).collect()
    assert len(rows) == corpus.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity_scores(no_rows, model).count() == 0 and drop_toxic(no_rows, model).count() == 0
    assert drop_toxic(corpus, model).schema == corpus.schema


def test_no_labels_leave_every_score_even(spark, corpus):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity_scores(corpus, fit_toxicity(corpus, labels)).collect()} == {0.5}
