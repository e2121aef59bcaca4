"""Daily views of mixed-grain series: bars, dashboard series, daily returns.

All of them group by ``(series, UTC day)`` with algebraic aggregates
(``min_by``/``max_by``, min, max, count), which Spark combines map-side.
The resulting tables have one row per series and day, so their size is
bounded by the calendar, not by how finely a series is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_day

SERIES = ["coin_id", "vs_currency"]


def _when_present(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), F.col("timestamp"))


def daily_ohlc(current: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Open, high, low and close of non-NULL prices per series and UTC day.

    ``volume`` and ``market_cap`` are the day's latest non-NULL values (they
    are trailing 24-hour figures and are never summed); ``n_points`` counts
    the day's rows and ``symbol`` is that of its latest row. ``within`` names
    columns that follow from series and day; they are kept.
    """
    return (
        current.withColumn("day", utc_day("timestamp"))
        .groupBy(*SERIES, "day", *within)
        .agg(
            F.max_by("symbol", "timestamp").alias("symbol"),
            F.min_by("price", _when_present("price")).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", _when_present("price")).alias("close"),
            F.max_by("volume", _when_present("volume")).alias("volume"),
            F.max_by("market_cap", _when_present("market_cap")).alias("market_cap"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


def trend_series(ts: DataFrame) -> DataFrame:
    """Price and both moving averages of each day's latest row, per series."""
    last = F.max_by(F.struct("symbol", "price", "ma_50", "ma_200"), "timestamp")
    return (
        ts.withColumn("day", utc_day("timestamp"))
        .groupBy(*SERIES, "day")
        .agg(last.alias("_r"))
        .select(*SERIES, "day", "_r.symbol", "_r.price", "_r.ma_50", "_r.ma_200")
    )


def drawdown_series(ts: DataFrame) -> DataFrame:
    """Deepest drawdown per series and UTC day."""
    return (
        ts.withColumn("day", utc_day("timestamp"))
        .groupBy(*SERIES, "day")
        .agg(F.max_by("symbol", "timestamp").alias("symbol"), F.min("drawdown_pct").alias("drawdown_pct"))
    )


def volume_series(current: DataFrame) -> DataFrame:
    """The volume of each day's latest row (NULL if that row has none)."""
    last = F.max_by(F.struct("symbol", "volume"), "timestamp")
    return (
        current.withColumn("day", utc_day("timestamp"))
        .groupBy(*SERIES, "day")
        .agg(last.alias("_r"))
        .select(*SERIES, "day", "_r.symbol", "_r.volume")
    )


def daily_close_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns per series over its days with a close.

    NULL when the previous close is 0. The window runs over one row per
    series and day, so each partition is bounded by the calendar.
    """
    closes = bars.where(F.col("close").isNotNull()).select(*SERIES, "day", "close")
    w = Window.partitionBy(*SERIES).orderBy("day")
    prev = F.lag("close").over(w)
    return closes.withColumn("daily_return", F.when(prev != 0, F.col("close") / prev - 1))
