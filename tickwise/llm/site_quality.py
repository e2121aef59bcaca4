"""Document quality from a classifier's evidence and what is known of the site.

A logistic regression on text statistics gives each document its own evidence.
The mean evidence of a site's documents, shrunk towards the mean of all, is the
site's posterior; the same step from host to path gives a section's posterior.
The shrinkage follows from the data: the less sites differ beyond chance, the
more documents a site needs to stand out (empirical Bayes). A document's score
adds its own log odds to how far its section's odds lie from the average.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.quality_rules import STATISTICS, labelled_statistics, rule_features, rule_statistics, statistics_of
from tickwise.session import materialize


def fit_evidence(docs: DataFrame, labels: DataFrame, learn: Column | None = None, ridge: float = 1.0) -> np.ndarray:
    """Logistic weights over standardised features: rows of mean, deviation and weight; the last column is the intercept.

    Every labelled document counts: each step of the fit sums over all of them.
    Without labels every document gets even odds.
    """
    labelled = labelled_statistics(docs, labels, learn)
    size = rule_features(np.zeros((0, len(STATISTICS)))).shape[1]

    def total(terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [terms(rule_features(statistics_of(b)), b.column("quality").to_numpy()) for b in batches if b.num_rows]
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums[0]))), pa.array(np.sum(sums, 0))], ["i", "x"])

        return np.array([r.x for r in labelled.mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()])

    sums = total(lambda x, _: np.append(x.sum(0), len(x)))
    n = sums[-1] if len(sums) else 0
    centre, spread = np.zeros(size), np.ones(size)
    w = np.zeros(size + 1)
    if n:
        centre = sums[:-1] / n
        spread = np.maximum(np.sqrt(total(lambda x, _: ((x - centre) ** 2).sum(0)) / n), 1e-9)
    penalty = np.diag([ridge] * size + [1e-6])

    def slopes(x: np.ndarray, quality: np.ndarray) -> np.ndarray:
        z = np.column_stack([_spread(x, centre, spread), np.ones(len(x))])
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        return np.concatenate([z.T @ (quality - p), (z.T * (p * (1 - p)) @ z).ravel()])

    for _ in range(30 if n else 0):  # Newton steps
        sums = total(slopes)
        step = np.linalg.solve(sums[size + 1 :].reshape(size + 1, -1) + penalty, sums[: size + 1] - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return np.vstack([np.append(centre, 0), np.append(spread, 1), w])


def _spread(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((x - centre) / spread, -5, 5)


def document_evidence(docs: DataFrame, weights: np.ndarray, host: str, path: str) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``evidence``: the probability of good quality from the text alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _spread(rule_features(rule_statistics(batch.column("text"))), *weights[:2, :-1])
            p = 1 / (1 + np.exp(-np.clip(x @ weights[2, :-1] + weights[2, -1], -7, 7)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(p)], ["doc_id", "host", "path", "evidence"])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
    return named.mapInArrow(run, "doc_id long, host string, path string, evidence double")


def visible_text(html: Column) -> Column:
    """What a page shows: no scripts, styles, comments, tags or entities, and a line for each block."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|head|nav)\b.*?</\1\s*>|<!--.*?-->", " ")
    lines = F.regexp_replace(shown, r"(?i)</?(p|div|br|li|h[1-6]|tr|article|section|table|ul|ol)\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(lines, "<[^>]*>", ""), "&#?[A-Za-z0-9]{1,9};", " ")


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``path`` (the first directory, if any) and ``text`` of web pages (``page_id``, ``url``, ``html``).

    Both are NULL for text that is no URL.
    """
    path = F.regexp_extract(F.try_parse_url("url", F.lit("PATH")), "^(/[^/]+)/", 1)
    return pages.select(F.col("page_id").alias("doc_id"), F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), path.alias("path"), visible_text(F.col("html")).alias("text"))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior counts for, by the method of moments over group means."""
    n, mean_column = F.col("n"), F.lit(mean)
    inside = F.sum(F.col("squares") - n * F.pow(F.col("total") / n, 2)) / F.greatest(F.sum(n - 1), F.lit(1))
    between = F.sum(n * F.pow(F.col("total") / n - mean_column, 2)) / F.sum(n)
    row = groups.agg(inside.alias("inside"), between.alias("between"), (F.count(F.lit(1)) / F.sum(n)).alias("per_row")).first()
    if row["inside"] is None:
        return 1.0
    beyond_chance = row["between"] - row["inside"] * row["per_row"]
    return float(np.clip(row["inside"] / beyond_chance, 1, 1e6)) if beyond_chance > 0 else 1e6


def site_quality(docs: DataFrame, weights: np.ndarray, host: str = "host", path: str = "path", threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``host``, ``path``, ``evidence``, ``site`` (its section's posterior), ``score`` and ``kept``.

    Rows without a host or path form sites of their own. Every document of the
    table counts for its site, repeated rows included.
    """
    marked = materialize(document_evidence(docs, weights, host, path), "evidence")
    sections = materialize(marked.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    mean = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    for_host, for_section = _strength(hosts, mean), _strength(sections, mean)
    known = hosts.select(F.col("host").alias("h"), ((F.col("total") + for_host * mean) / (F.col("n") + for_host)).alias("prior"))
    posterior = sections.join(known, F.col("host").eqNullSafe(F.col("h"))).select(
        F.col("host").alias("h"), F.col("path").alias("p"), ((F.col("total") + for_section * F.col("prior")) / (F.col("n") + for_section)).alias("site"))
    joined = marked.join(posterior, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("site")) - _log_odds(F.lit(mean))
    return joined.select("doc_id", "host", "path", "evidence", "site", (1 / (1 + F.exp(-odds))).alias("score")).withColumn("kept", F.col("score") >= threshold)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))
