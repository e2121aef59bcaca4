"""Find benchmark passages in documents with a positional inverted index.

A passage is a run of ``WINDOW`` words of a benchmark item (or a whole
shorter item). Every passage is looked up from its rarest words: the index
stores the positions of these words in all documents, and offset-adjusted
positions that agree on a document and a starting point are candidates.
Positions that agree within a few words are near matches.
Candidates are then compared word by word, so matches are exact phrases.
Frequent words never enter the index, unless a passage has no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import discard, materialize

WINDOW = 13
RAREST = 3
SLACK = 3
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _items(benchmark: DataFrame) -> DataFrame:
    """Benchmark items with their words; items without words match nothing."""
    return benchmark.select("item_id", _words(F.translate("text", _UPPER, _LOWER)).alias("item_words")).where(
        F.size("item_words") > 0).distinct().withColumn("item_key", F.xxhash64("item_id", "item_words"))


def _rarest_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """``word``, ``item_key`` and ``at`` (place in the item) of each window's rarest words.

    Words are looked up in upper case of all alphabets here, which can only
    add candidates. Unlike lower case, it does not depend on a letter's
    neighbours, so single words and whole texts agree.
    """
    terms = items.select("item_key", F.size("item_words").alias("n_item"), F.posexplode("item_words").alias("at", "word")).withColumn("word", F.upper("word"))
    vocabulary = materialize(terms.select("word").distinct(), "terms")
    counts = materialize(docs.select(F.explode(_words(F.upper("text"))).alias("word")).join(vocabulary, "word")
                         .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    ranked = (terms.join(counts, "word", "left").groupBy("item_key", "n_item")
              .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("terms")))
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_item") - WINDOW, F.lit(0))))
    windows = ranked.select("item_key", "terms", first.alias("first")).select(
        "item_key", F.slice("terms", F.col("first") + 1, F.lit(WINDOW)).alias("terms"))
    by_count = F.array_sort(F.transform("terms", lambda t: F.struct(t["n"].alias("n"), t["at"].alias("at"), t["word"].alias("word"))))
    picked = windows.select("item_key", F.explode(F.slice(by_count, 1, RAREST)).alias("t")).select("item_key", "t.at", "t.word").distinct()
    return materialize(picked, "rarest-words")


def build_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Postings ``(word, doc_id, position)`` of the given words in all documents, stored."""
    listed = docs.select("doc_id", F.posexplode(_words(F.upper("text"))).alias("position", "word"))
    return materialize(listed.join(words.select("word").distinct(), "word"), "postings")


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document that may hold a passage: ``doc_id`` and its ``found`` items.

    ``shift`` is where an item's rarest words put its start; it is NULL for an
    item whose rarest words are only near their places.
    """
    rare = _rarest_words(items, docs)
    postings = build_index(docs, rare)
    aligned = (postings.join(rare, "word").groupBy("doc_id", "item_key", (F.col("position") - F.col("at")).alias("shift"))
               .agg(F.collect_set("at").alias("ats")))
    # Shifts at most SLACK apart share one of two overlapping ranges of twice that width.
    ranges = F.array(F.floor(F.col("shift") / (2 * SLACK)) * 2, F.floor((F.col("shift") + SLACK) / (2 * SLACK)) * 2 + 1)
    near = (aligned.select("doc_id", "item_key", "ats", F.explode(ranges).alias("range")).groupBy("doc_id", "item_key", "range")
            .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats")))
    both = aligned.unionByName(near.select("doc_id", "item_key", F.lit(None).cast("int").alias("shift"), "ats"))
    enough = F.size("ats") >= F.least(F.size("item_words"), F.lit(RAREST))
    found = both.join(items, "item_key").where(enough).groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "item_words", "shift")).alias("found"))
    stored = materialize(found, "candidates")
    discard(postings, rare)
    return stored


def _phrase_starts(words: Column, c: Column) -> Column:
    """Document positions at which a whole window of candidate ``c`` occurs."""
    size = F.least(F.size(c["item_words"]), F.lit(WINDOW))
    low = F.greatest(F.lit(0), -c["shift"])
    high = F.least(F.size(c["item_words"]), F.size(words) - c["shift"]) - size
    same = F.filter(F.sequence(low, high), lambda k: F.slice(words, c["shift"] + k + 1, size) == F.slice(c["item_words"], k + 1, size))
    starts = F.when(c["shift"].isNotNull() & (high >= low), F.transform(same, lambda k: F.struct((c["shift"] + k).alias("at"), size.alias("size"))))
    return F.coalesce(starts, F.array().cast("array<struct<at:int,size:int>>"))


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """What each document shares with the benchmark: its ``row`` and the findings.

    ``n_words``; ``n_hit``, words inside any occurring window; ``items``, the
    ids (as text, sorted) of items with one; ``near_items``, ids of items without a
    whole window whose rarest words stand within ``SLACK`` words of their places; and
    ``contaminated``, true if a ``share`` of the words or more is hit. A null
    text has no words; a row without ``doc_id`` counts as clean.
    """
    found = _candidates(docs.where(F.col("doc_id").isNotNull()), _items(benchmark))
    d = docs.select(F.struct(*docs.columns).alias("row")).withColumn("doc_id", F.col("row.doc_id"))
    n_words = F.coalesce(F.regexp_count("row.text", F.lit(_WORD)), F.lit(0)).cast("long")
    # Texts always meet their candidates by id: candidates grow with the corpus, and so would a broadcast.
    joined = d.hint("merge").join(found, "doc_id", "left").select("row", "found", n_words.alias("n_words"))
    words = F.when(F.col("found").isNotNull(), _words(F.translate("row.text", _UPPER, _LOWER)))
    checked = joined.withColumn("w", words).withColumn("hits", F.transform(
        "found", lambda c: F.struct(c["item_id"].cast("string").alias("item_id"), _phrase_starts(F.col("w"), c).alias("starts"))))
    covered = F.flatten(F.transform(F.flatten(F.col("hits.starts")), lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1)))
    exact, near = (F.array_distinct(F.filter("hits", keep)["item_id"]) for keep in (lambda h: F.size(h["starts"]) > 0, lambda h: F.size(h["starts"]) == 0))
    none = F.array().cast("array<string>")
    return (checked.select("row", "n_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
                           F.coalesce(F.array_sort(F.array_compact(exact)), none).alias("items"),
                           F.coalesce(F.array_sort(F.array_except(near, exact)), none).alias("near_items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return contamination(docs, benchmark, share).where(~F.col("contaminated")).select("row.*")
