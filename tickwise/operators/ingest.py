"""Landed provider responses to a tidy price series, with quarantine.

Alignment joins the three lists of one response on equal ``epoch_ms``: an
instant missing from any list yields nothing and repeated instants multiply,
exactly as an inner equi-join would. All points of all responses are
exploded once and grouped by ``(response_id, epoch_ms)``; each group holds
the few points of one instant, so it is small whatever the data size, and
the three lists are read in one pass instead of three scans and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import clean_symbol, ntz_from_millis
from tickwise.sources.payload import LISTS, classify, tagged_points

INGEST_COLUMNS = ["response_id", "timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume"]
QUARANTINE_COLUMNS = ["response_id", "coin_id", "vs_currency", "status_code", "requested_at", "reason"]


def quarantine(classified: DataFrame) -> DataFrame:
    """Responses that cannot be ingested, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def active_entries(tracked: DataFrame) -> DataFrame:
    """Active configured entries with their label symbol (trimmed, upper case)."""
    return tracked.where(F.col("active")).select("track_id", clean_symbol("symbol").alias("symbol"))


def _instants(usable: DataFrame, keep: list[str], pts: DataFrame | None = None) -> DataFrame:
    pts = tagged_points(usable, keep) if pts is None else pts
    vals = [F.collect_list(F.when(F.col("list") == i, F.struct("value"))).alias(f"_v{i}") for i in range(3)]
    return pts.groupBy(*keep, "ms").agg(*vals)


def align(usable: DataFrame, keep: list[str]) -> DataFrame:
    """Three-way alignment on exact instants, with join multiplicity."""
    inst = _instants(usable, keep)
    triples = F.flatten(F.transform(F.col("_v0"), lambda p: F.flatten(F.transform(F.col("_v1"), lambda c: F.transform(
        F.col("_v2"), lambda v: F.struct(p["value"].alias("price"), c["value"].alias("market_cap"),
                                         v["value"].alias("volume")))))))
    return inst.select(*keep, ntz_from_millis("ms").alias("timestamp"), F.inline(triples))


def tag_assets(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep responses made for an active configured entry and attach the
    entry's label symbol. The entry table is small; AQE broadcasts it once
    its size is measured."""
    return responses.join(active_entries(tracked), "track_id")


def union_assets(*frames: DataFrame) -> DataFrame:
    """Stack price series from separate feeds, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def market_chart_ingest(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Usable responses of active tracked entries as the price series.

    ``coin_id`` and ``vs_currency`` come from the response and ``symbol`` from
    the entry (may be NULL).
    """
    classified = classify(tag_assets(responses, tracked))
    usable = classified.where(F.col("reason").isNull())
    return align(usable, ["response_id", "coin_id", "symbol", "vs_currency"]).select(*INGEST_COLUMNS)


def unnest_pairs(responses: DataFrame) -> DataFrame:
    """One row per valid point of every usable response: its list, position,
    epoch_ms and value (NULL when unreadable)."""
    usable = classify(responses).where(F.col("reason").isNull())
    names = F.element_at(F.array(*[F.lit(n) for n in LISTS]), F.col("list") + 1)
    return tagged_points(usable, ["response_id"]).select(
        "response_id", names.alias("list"), F.col("pos").cast("int").alias("pos"), F.col("ms").alias("epoch_ms"), "value")


def align_series(responses: DataFrame) -> DataFrame:
    """Every usable response, tracked or not, aligned on exact instants."""
    usable = classify(responses).where(F.col("reason").isNull())
    return align(usable, ["response_id", "coin_id", "vs_currency"]).select(
        "response_id", "timestamp", "coin_id", "vs_currency", "price", "market_cap", "volume")


def response_quarantine(responses: DataFrame) -> DataFrame:
    return quarantine(classify(responses))


def payload_alignment_report(responses: DataFrame) -> DataFrame:
    """Per usable response: points per list, aligned rows, dropped and repeated
    instants, and whether every list was time-ordered.

    Order is checked on each list's valid points by position; a window over
    one response's list is bounded by that list's length.
    """
    usable = classify(responses).where(F.col("reason").isNull())
    pts = tagged_points(usable, ["response_id"])
    back = F.lag("ms").over(Window.partitionBy("response_id", "list").orderBy("pos"))
    order = pts.withColumn("_down", (F.col("ms") < back)).groupBy("response_id").agg(
        (~F.bool_or(F.coalesce("_down", F.lit(False)))).alias("ordered"))
    inst = _instants(usable, ["response_id"], pts)
    n = [F.size(f"_v{i}") for i in range(3)]
    per_instant = inst.select(
        "response_id", *[x.alias(f"_n{i}") for i, x in enumerate(n)],
        (n[0] * n[1] * n[2]).alias("_aligned"),
        ((n[0] == 0) | (n[1] == 0) | (n[2] == 0)).alias("_dropped"),
        sum(F.when(x > 1, x).otherwise(0) for x in n).alias("_repeated"),
    )
    counts = per_instant.groupBy("response_id").agg(
        F.sum("_n0").alias("n_prices"), F.sum("_n1").alias("n_market_caps"), F.sum("_n2").alias("n_volumes"),
        F.sum("_aligned").alias("n_aligned"), F.count(F.lit(1)).alias("n_instants"),
        F.count_if("_dropped").alias("n_dropped"), F.sum("_repeated").alias("n_repeated"),
    )
    ids = usable.select("response_id")
    zero = F.lit(0).cast("long")
    return ids.join(counts, "response_id", "left").join(order, "response_id", "left").select(
        "response_id", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in (
            "n_prices", "n_market_caps", "n_volumes", "n_aligned", "n_instants", "n_dropped", "n_repeated")],
        F.coalesce("ordered", F.lit(True)).alias("ordered"))


def payload_history_reconciliation(ingested: DataFrame, current: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Ingested prices that differ from the current history at the same instant
    by more than ``tolerance`` relative to the history price."""
    hist = current.select("coin_id", "vs_currency", "timestamp", F.col("price").alias("history_price"))
    rel = F.abs(F.col("response_price") - F.col("history_price")) / F.abs(F.col("history_price"))
    return (
        ingested.select("response_id", "coin_id", "vs_currency", "timestamp", F.col("price").alias("response_price"))
        .join(hist, ["coin_id", "vs_currency", "timestamp"])
        .where(F.col("response_price").isNotNull() & F.col("history_price").isNotNull() & (F.col("history_price") != 0))
        .withColumn("rel_diff", rel)
        .where(F.col("rel_diff") > tolerance)
        .select("response_id", "coin_id", "vs_currency", "timestamp", "response_price", "history_price", "rel_diff")
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Request and failure counts per requested series, and the latest outcome."""
    c = classify(responses).withColumn("_failed", F.col("reason").isNotNull())
    latest = F.struct("requested_at", "response_id")
    return c.groupBy("coin_id", "vs_currency").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("_failed").alias("n_failed"),
        F.max_by("status_code", latest).alias("last_status"),
        F.max_by("_failed", latest).alias("last_failed"),
    ).select("coin_id", "vs_currency", "n_requests", "n_failed",
             (F.col("n_failed") / F.col("n_requests")).alias("failure_rate"), "last_status", "last_failed")
