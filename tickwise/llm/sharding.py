"""Even shards that keep equal texts together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard given
by its id; then linked documents move towards the shard that holds most of
their neighbours, into free room or in exchange for others. Copies that start in one
shard move as one cell, so a round costs one row per text and shard however
many copies there are. At the end documents without links fill the gaps, and
documents beyond a shard's quota move on, so that shard sizes differ by at
most one row.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import discard, materialize

BUCKETS = 2048


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps) of every row.

    ``size`` is the text's UTF-8 bytes plus 8; rows without a text count as equal texts.
    """
    rows = materialize(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.xxhash64("text", F.lit(1)).alias("g"), F.xxhash64("text", F.lit(2)).alias("g2"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("origin")), "rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    cells = _propagate(rows, total / shards)
    placed = rows.join(cells.select("g", "g2", "origin", F.col("shard").alias("wanted")), ["g", "g2", "origin"], "left")
    placed = materialize(placed.select("doc_id", "size", "text_crc32", "wanted"), "placed")
    linked = _ranked(placed.where("wanted is not null"), "wanted").withColumn("fits", F.col("rank") < _lookup(quotas, F.col("wanted")))
    counts = {r["wanted"]: r["n"] for r in placed.groupBy("wanted").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row for each shard
    kept = [min(q, counts.get(s, 0)) for s, q in enumerate(quotas)]
    free = linked.where(~F.col("fits")).select("doc_id", "size", "text_crc32").unionByName(
        placed.where("wanted is null").select("doc_id", "size", "text_crc32")).withColumn("pool", F.lit(0))
    starts = [sum(q - k for q, k in zip(quotas[:s], kept[:s], strict=True)) for s in range(shards)]
    passed = [(F.col("rank") >= start).cast("int") for start in starts[1:]]
    filled = _ranked(free, "pool").withColumn("shard", reduce(add, passed, F.lit(0)))
    return linked.where("fits").select("doc_id", "size", "text_crc32", F.col("wanted").alias("shard"), F.col("rank").alias("slot")).unionByName(
        filled.select("doc_id", "size", "text_crc32", "shard",
                      (F.col("rank") - _lookup(starts, F.col("shard")) + _lookup(kept, F.col("shard"))).alias("slot")))


def add_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row with all its columns and its ``shard`` and ``slot``, which replace columns of that name.

    Rows that repeat a ``doc_id`` get a place each; those places are gathered
    by id, so an id should not repeat more often than fits in memory.
    """
    place = F.struct("text_crc32", "shard", "slot")
    places = shard_documents(docs, shards).groupBy(F.col("doc_id").alias("id")).agg(F.array_sort(F.collect_list(place)).alias("places"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy(F.crc32(F.encode("row.text", "UTF-8"))))
    joined = rows.alias("r").join(places.alias("p"), F.col("r.id").eqNullSafe(F.col("p.id"))).select("r.id", "row", "places")
    return joined.withColumn("place", F.col("places")[copy - 1]).select("row.*", "place.shard", "place.slot")


def _propagate(rows: DataFrame, capacity: float) -> DataFrame:
    """The shard of every cell: the copies of one text (``g``, ``g2``) that started in one shard (``origin``).

    A text's home is the shard with most of its copies, or as many shards as
    its copies fill. Cells outside want to go home. As many as there is room
    for may do so, and beyond that cells of two shards change places. Rounds
    end when everything is home, or when two in a row gain less than a
    thousandth.
    """
    text = ["g", "g2"]
    counted = rows.groupBy(*text, "origin").agg(F.count(F.lit(1)).alias("n"))
    copies = counted.groupBy(*text).agg(F.sum("n").alias("copies")).where("copies > 1")
    cells = materialize(counted.join(copies, text).withColumn("shard", F.col("origin")), "cells")
    most = Window.partitionBy(*text).orderBy(F.col("here").desc(), F.xxhash64("g", "shard"))  # a row for each shard
    step = home = idle = 0
    while idle < 2:
        places = cells.groupBy(*text, "shard").agg(F.sum("n").alias("here"), F.first("copies").alias("copies"))
        homes = (places.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= F.ceil(F.col("copies") / F.lit(capacity)))
                 .groupBy(*text).agg(F.array_sort(F.collect_list("shard")).alias("homes")))
        any_home = F.col("homes")[F.pmod(F.xxhash64("g", "origin", F.lit(step)), F.size("homes")).cast("int")]
        asked = materialize(cells.join(homes, text).withColumn(
            "wish", F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(any_home)).drop("homes"), "wishes")
        demand = materialize(asked.groupBy("shard", "wish").agg(F.sum("n").alias("n")), "demand")
        now = demand.agg(F.sum(F.when(F.col("shard") == F.col("wish"), F.col("n"))).alias("home"), F.sum("n").alias("all")).first()
        if now["home"] == now["all"]:
            discard(asked, demand)
            break
        idle = idle + 1 if now["home"] <= home * 1.001 else 0
        home, step = max(home, now["home"] or 0), step + 1
        draw = F.shiftrightunsigned(F.xxhash64("g", "origin", F.lit(step)), 11) / F.lit(float(1 << 53))
        moved = asked.join(F.broadcast(_admitted(demand, capacity)), ["shard", "wish"], "left").select(
            *text, "origin", "n", "copies", F.when(draw < F.col("admitted"), F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        after = materialize(moved, "cells")
        discard(cells, asked, demand)
        cells = after
    return cells


def _admitted(demand: DataFrame, capacity: float) -> DataFrame:
    """The share of rows in each ``shard`` that may move to their ``wish``; at most one row for each pair of shards."""
    moves = demand.where("shard != wish")
    loads = demand.groupBy(F.col("shard").alias("wish")).agg(F.sum("n").alias("load"))
    back = moves.select(F.col("shard").alias("wish"), F.col("wish").alias("shard"), F.col("n").alias("back"))
    swapped = moves.join(back, ["shard", "wish"], "left").join(loads, "wish", "left").withColumn("swap", F.least("n", F.coalesce("back", F.lit(0))))
    room = F.greatest(F.lit(capacity) - F.coalesce("load", F.lit(0)), F.lit(0.0))
    rest = F.col("n") - F.col("swap")
    share = F.least(F.lit(1.0), room / F.greatest(F.sum(rest).over(Window.partitionBy("wish")), F.lit(1)))
    return swapped.select("shard", "wish", ((F.col("swap") + rest * share) / F.col("n")).alias("admitted"))


def _lookup(values: list, index: Column) -> Column:
    """The value for an index, from a list as long as the number of shards."""
    return F.array(*[F.lit(v) for v in values])[index]


def _ranked(rows: DataFrame, key: str) -> DataFrame:
    """``rank`` from 0 without gaps inside every ``key``, in an order given by the id.

    Rows are numbered inside hash buckets and shifted by the sizes of the
    buckets before, so no task sorts a whole key. The table of offsets has
    ``BUCKETS`` rows for each key.
    """
    spread = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(BUCKETS)))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        key, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    return spread.withColumn("inside", inside).join(F.broadcast(offsets), [key, "bucket"]).withColumn(
        "rank", F.col("offset") + F.col("inside")).drop("inside", "offset", "bucket")
