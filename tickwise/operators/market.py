"""Market-wide daily views across usd series: breadth, ranking, dominance,
a capitalisation-weighted index and the week's top movers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["coin_id", "vs_currency"]


def market_breadth(trend: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Per day, how many series with a 200-row average trade above it."""
    rows = trend.where((F.col("vs_currency") == vs_currency) & F.col("price").isNotNull() & F.col("ma_200").isNotNull())
    return (
        rows.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_series"), F.count_if(F.col("price") > F.col("ma_200")).alias("n_above"))
        .withColumn("pct_above", 100.0 * F.col("n_above") / F.col("n_series"))
    )


def _capped(bars: DataFrame, vs_currency: str) -> DataFrame:
    return bars.where((F.col("vs_currency") == vs_currency) & (F.col("market_cap") > 0))


def market_cap_top_k(bars: DataFrame, k: int = 10, vs_currency: str = "usd") -> DataFrame:
    """The ``k`` largest series by market cap on every day (ties by coin_id).

    Ranking is partitioned by day; Spark keeps only the top ``k`` of each day
    per task before the shuffle.
    """
    w = Window.partitionBy("day").orderBy(F.col("market_cap").desc(), F.col("coin_id").asc())
    return (
        _capped(bars, vs_currency)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "market_cap")
    )


def market_dominance(bars: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Each series' share of the day's total market cap, in percent."""
    capped = _capped(bars, vs_currency).select("day", "coin_id", "market_cap")
    totals = capped.groupBy("day").agg(F.sum("market_cap").alias("total_market_cap"))
    return capped.join(totals, "day").withColumn(
        "share_pct", 100.0 * F.col("market_cap") / F.col("total_market_cap"))


def cap_weighted_index(bars: DataFrame, base: float = 1000.0, vs_currency: str = "usd") -> DataFrame:
    """A daily-chained, capitalisation-weighted index.

    Constituents of day t are series with a positive cap and a positive
    close on day t-1 and a close on day t; the day's return is the
    cap-weighted mean of their close-to-close returns (0 without any). The
    index table has one row per calendar day, so chaining it is cheap.
    """
    usd = bars.where(F.col("vs_currency") == vs_currency).select("coin_id", "day", "close", "market_cap")
    prev = usd.select("coin_id", F.date_add("day", 1).alias("day"),
                      F.col("close").alias("prev_close"), F.col("market_cap").alias("prev_cap"))
    moves = (
        usd.where(F.col("close").isNotNull())
        .join(prev.where((F.col("prev_cap") > 0) & (F.col("prev_close") > 0)), ["coin_id", "day"])
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_constituents"),
            F.sum(F.col("prev_cap") * (F.col("close") / F.col("prev_close") - 1)).alias("_num"),
            F.sum("prev_cap").alias("_den"),
        )
    )
    span = usd.where(F.col("close").isNotNull()).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    chained = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(moves, "day", "left")
        .select(
            "day",
            F.coalesce("n_constituents", F.lit(0)).cast("long").alias("n_constituents"),
            F.coalesce(F.col("_num") / F.col("_den"), F.lit(0.0)).alias("index_return"),
        )
        .withColumn("index_level", base * F.product(1 + F.col("index_return")).over(chained))
    )


def top_movers(bars: DataFrame, day: dt.date | str | None = None, k: int = 10, vs_currency: str = "usd") -> DataFrame:
    """The ``k`` largest gainers and losers over the seven calendar days to ``day``.

    ``day`` defaults to the last day with any close. A series may appear on
    both sides when there are few candidates.
    """
    usd = bars.where((F.col("vs_currency") == vs_currency) & F.col("close").isNotNull())
    if day is None:
        target = usd.agg(F.max("day").alias("_d"))
    else:
        target = bars.sparkSession.range(1).select(F.lit(day).cast("date").alias("_d"))
    now = usd.join(target, usd["day"] == target["_d"]).select("coin_id", "symbol", "close", "_d")
    before = usd.where(F.col("close") > 0).select(
        "coin_id", F.date_add("day", 7).alias("_d"), F.col("close").alias("close_7d_ago"))
    cands = now.join(before, ["coin_id", "_d"]).withColumn(
        "change_pct", (F.col("close") / F.col("close_7d_ago") - 1) * 100)
    cols = ["side", F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "close", "close_7d_ago", "change_pct"]
    up = Window.orderBy(F.col("change_pct").desc(), F.col("coin_id").asc())
    down = Window.orderBy(F.col("change_pct").asc(), F.col("coin_id").asc())
    gainers = cands.withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= k).withColumn("side", F.lit("gainers"))
    losers = cands.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= k).withColumn("side", F.lit("losers"))
    return gainers.select(*cols).unionByName(losers.select(*cols))
