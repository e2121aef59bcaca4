"""Text-preparation queries over a folder of tables.

Each function takes a session and the folder, applies one operator to the
whole ``documents`` table and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.alignment import align_tokens, rate_links
from tickwise.llm.decontamination import contamination
from tickwise.llm.katz import fit_katz, score_texts
from tickwise.llm.mixing import mixing_plan
from tickwise.llm.near_duplicates import near_duplicate_groups
from tickwise.llm.packing import pack_documents
from tickwise.llm.quality_rules import fit_rules, judge_documents
from tickwise.llm.repeated_strings import remove_repeats
from tickwise.llm.sharding import shard_documents
from tickwise.llm.site_quality import fit_evidence, pages_as_documents, site_quality
from tickwise.llm.tokens import piece_tokenizer
from tickwise.llm.toxicity import fit_toxicity, toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out of the fit."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"), learn=_fold(5) != 0)
    return toxicity_scores(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 23 and a slot in it for every document; row counts differ by at most one."""
    return shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage of 13 words."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", F.size("near_items").alias("n_near_items"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    plan = mixing_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether rules and isolation forest keep it."""
    docs = _table(spark, folder, "documents")
    judged = judge_documents(docs, fit_rules(docs, _table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the section."""
    docs = _table(spark, folder, "documents")
    weights = fit_evidence(docs, _table(spark, folder, "labels"))
    return site_quality(docs, weights, "source", "lang").select("doc_id", "evidence", "site", "score", "kept")


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every web page, from its visible text and what its host and directory are like.

    The classifier learns from the labelled documents.
    """
    weights = fit_evidence(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    rated = site_quality(pages_as_documents(_table(spark, folder, "pages")), weights)
    return rated.withColumnRenamed("doc_id", "page_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Katz probability of every document; fold 0 of 10 is held out of the counts."""
    docs = _table(spark, folder, "documents")
    model = fit_katz(docs.where(_fold(10) != 0))
    return score_texts(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary in the folder ``tokenizers`` cut every document into common groups."""
    base = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = f"{base}/piece_bpe_32k.model"
    aligned = align_tokens(_table(spark, folder, "documents"), f"{base}/byte_bpe_50k.json", pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rated = rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), len(piece_tokenizer(pieces).token_bytes))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
