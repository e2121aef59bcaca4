"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard documents.

``STAGES`` lists the steps in order. Each takes the documents that its
predecessor kept and returns those to go on with; ``run`` writes every step's
result as Parquet and reads it again, so a failed run can be looked at or
taken up from any step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.decontamination import drop_contaminated
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_duplicates import drop_near_duplicates
from tickwise.llm.sharding import add_shards
from tickwise.llm.toxicity import drop_toxic, fit_toxicity
from tickwise.session import output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted to the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight in the mix asks."""
    return mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add an even shard and a slot in it to every row."""
    return add_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_overlap),
    ("source mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = output_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
