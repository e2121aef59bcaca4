"""Connected components of an edge list, as joins and aggregations.

Each round runs a large-star and a small-star step: every vertex hands its
larger, then its smaller neighbours over to the smallest vertex it knows.
Paths shorten geometrically, so even long chains need few rounds, and the
loop ends only when a round changes nothing. Edges stay distributed; only a
count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import discard, materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every vertex that is not the smallest of its component.

    ``edges`` has columns ``src`` and ``dst`` in any order, repeats and loops
    included. Vertices without a row are their component's smallest vertex.
    """
    stars = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "edges")
    state = _fingerprint(stars)
    while state[0]:
        after = materialize(_small_star(_large_star(stars)), "edges")
        discard(stars)
        stars, before, state = after, state, _fingerprint(after)
        if state == before:
            break
    return stars.select(F.col("u").alias("id"), F.col("v").alias("label"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex ``id`` with the smallest vertex of its component."""
    return vertices.select("id").distinct().join(component_labels(edges), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(mixed)).first())
