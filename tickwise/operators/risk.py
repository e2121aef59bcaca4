"""Per-series risk views: EWMA volatility, monthly returns, value at risk,
return histograms, volume spikes, drawdown episodes and moving-average
crossovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_day
from tickwise.operators.ranks import COUNT, RANK, group_median, group_ranks
from tickwise.operators.recursion import linear_recursion
from tickwise.operators.windows import DEFAULT_TARGET_ROWS, HALO, ROW, SeriesChunks, narrowed, running_sum

SERIES = ["coin_id", "vs_currency"]


def ewma_volatility(ts: DataFrame, lam: float = 0.94, periods: int = 365, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Exponentially weighted variance of returns: ``v1 = r1^2``,
    ``vk = lam * v(k-1) + (1 - lam) * rk^2``, over non-NULL returns in order."""
    rets = narrowed(ts.where(F.col("return").isNotNull()), *SERIES, "timestamp", "return")
    layout = SeriesChunks(rets, SERIES, "timestamp", target_rows)
    sq = F.col("return") * F.col("return")
    rows = layout.positioned().withColumn("_x", F.when(F.col(ROW) == 0, sq).otherwise((1 - lam) * sq))
    solved = linear_recursion(layout, rows, lam, "_x", "ewma_variance")
    return solved.select(
        *SERIES, "timestamp", "return", "ewma_variance",
        (F.sqrt(F.col("ewma_variance") * periods) * 100).alias("ewma_vol_annual_pct"),
    )


def monthly_returns(ts: DataFrame) -> DataFrame:
    """Compounded return per series and calendar month, from month-end wealth.

    The month table has one row per series and month, so the window that
    finds the previous month's wealth is bounded by the calendar.
    """
    months = (
        ts.withColumn("month", F.trunc(utc_day("timestamp"), "month"))
        .groupBy(*SERIES, "month")
        .agg(F.max_by("wealth", "timestamp").alias("_w_end"), F.count(F.lit(1)).alias("n_rows"))
    )
    prev = F.coalesce(F.lag("_w_end").over(Window.partitionBy(*SERIES).orderBy("month")), F.lit(1.0))
    return months.withColumn("_w_prev", prev).select(
        *SERIES, "month", F.when(F.col("_w_prev") != 0, F.col("_w_end") / F.col("_w_prev") - 1).alias("monthly_return"),
        "n_rows")


def value_at_risk(ts: DataFrame, level: float = 0.95, min_returns: int = 20) -> DataFrame:
    """Historical one-row VaR (the k-th smallest return, k = ceil((1-level) n))
    and expected shortfall (mean of the k smallest), from exact ranks."""
    parts = round((1.0 - level) * 10_000)  # whole numbers, as 1 - 0.95 is slightly above 0.05
    series = ts.select(*SERIES).distinct()
    ranked = group_ranks(ts.select(*SERIES, "return"), SERIES, "return")
    k = F.expr(f"({COUNT} * {parts} + 9999) div 10000")
    worst = ranked.where(F.col(RANK) <= k).groupBy(*SERIES).agg(
        F.max(COUNT).alias("_n"), F.max("return").alias("_var"), F.avg("return").alias("_es"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    ok = n >= min_returns
    return series.join(worst, SERIES, "left").select(
        *SERIES, n.alias("n_returns"), F.when(ok, F.col("_var")).alias("var_95"), F.when(ok, F.col("_es")).alias("es_95"))


def return_histogram(ts: DataFrame, lo: int = -50, hi: int = 49) -> DataFrame:
    """Counts of returns in one-percent bins, tails collected in the end bins."""
    b = F.least(F.greatest(F.floor(F.col("return") * 100.0), F.lit(lo)), F.lit(hi)).cast("int")
    return (
        ts.where(F.col("return").isNotNull())
        .groupBy(*SERIES, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*SERIES, "bin", (F.col("bin") / 100.0).alias("lower_bound"), "n")
    )


def judged_volumes(current: DataFrame, window: int = 30, factor: float = 3.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rows with a volume and a positive mean of the previous ``window`` volumes (all present), and whether they exceed it ``factor`` times."""
    layout = SeriesChunks(narrowed(current, *SERIES, "timestamp", "volume"), SERIES, "timestamp", target_rows)
    prev = layout.window().rowsBetween(-window, -1)
    avg = F.when(F.count("volume").over(prev) == window, F.avg("volume").over(prev))
    return (
        layout.with_lookback(layout.rows, window).withColumn("avg_volume_30", avg)
        .where(~F.col(HALO) & F.col("volume").isNotNull() & (F.col("avg_volume_30") > 0))
        .select(*SERIES, "timestamp", "volume", "avg_volume_30", (F.col("volume") > factor * F.col("avg_volume_30")).alias("spike"))
    )


def volume_spikes(current: DataFrame, window: int = 30, factor: float = 3.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rows whose volume exceeds ``factor`` times the mean of the previous
    ``window`` rows (defined only when those volumes are all present)."""
    return judged_volumes(current, window, factor, target_rows).where("spike").select(
        *SERIES, "timestamp", "volume", "avg_volume_30", (F.col("volume") / F.col("avg_volume_30")).alias("ratio"))


def liquidity_profile(current: DataFrame, bars: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per series: median share of its market cap that changes hands in a day, and the share of days with a volume spike.

    Turnover counts days with a volume and a positive market cap; the median is
    exact. Spikes are judged row by row and counted by day, over days with a
    row that could be judged.
    """
    turnover = bars.where(F.col("volume").isNotNull() & (F.col("market_cap") > 0)).select(*SERIES, (F.col("volume") / F.col("market_cap")).alias("turnover"))
    days = judged_volumes(current, target_rows=target_rows).groupBy(*SERIES, utc_day("timestamp").alias("day")).agg(F.max("spike").alias("spike"))
    counts = turnover.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_turnover_days"))
    judged = days.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_judged_days"), F.count_if("spike").alias("n_spike_days"))
    zero = F.lit(0).cast("long")
    return (
        current.select(*SERIES).distinct().join(counts, SERIES, "left")
        .join(group_median(turnover, SERIES, "turnover", "median_turnover"), SERIES, "left").join(judged, SERIES, "left")
        .select(*SERIES, F.coalesce("n_turnover_days", zero).alias("n_turnover_days"), "median_turnover", F.coalesce("n_judged_days", zero).alias("n_judged_days"),
                F.coalesce("n_spike_days", zero).alias("n_spike_days"), (F.col("n_spike_days") / F.col("n_judged_days")).alias("spike_day_share"))
    )


def drawdown_episodes(ts: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Peak-to-trough-to-recovery episodes: maximal runs of rows below the peak.

    Each row is labelled with the running count of rows at the peak, so a run
    shares its label with the peak row before it; the recovery is the peak row
    that opens the next label. Episodes are aggregates keyed by that label.
    """
    layout = SeriesChunks(narrowed(ts, *SERIES, "timestamp", "drawdown_pct"), SERIES, "timestamp", target_rows)
    at_peak = (F.col("drawdown_pct") >= 0) | F.col("drawdown_pct").isNull()
    labelled = running_sum(layout, layout.rows, at_peak.cast("long"), "_episode")
    below = F.col("drawdown_pct") < 0
    groups = labelled.groupBy(*SERIES, "_episode").agg(
        F.min(F.when(~below, F.col("timestamp"))).alias("peak_timestamp"),
        F.min_by("timestamp", F.when(below, F.struct("drawdown_pct", "timestamp"))).alias("trough_timestamp"),
        F.min(F.when(below, F.col("drawdown_pct"))).alias("depth_pct"),
        F.count_if(below).alias("n_rows"),
    )
    nxt = groups.select(*SERIES, (F.col("_episode") - 1).alias("_episode"), F.col("peak_timestamp").alias("recovery_timestamp"))
    return (
        groups.where(F.col("n_rows") > 0)
        .join(nxt, [*SERIES, "_episode"], "left")
        .select(*SERIES, "peak_timestamp", "trough_timestamp", "recovery_timestamp", "depth_pct", "n_rows")
    )


def ma_crossover_events(ts: DataFrame, fast: str = "ma_50", slow: str = "ma_200", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Golden crosses (fast rises above slow) and death crosses (falls below)."""
    layout = SeriesChunks(narrowed(ts, *SERIES, "timestamp", "symbol", fast, slow), SERIES, "timestamp", target_rows)
    framed = layout.with_lookback(layout.rows, 1)
    w = layout.window()
    pf, ps = F.lag(fast).over(w), F.lag(slow).over(w)
    f, s = F.col(fast), F.col(slow)
    both = f.isNotNull() & s.isNotNull() & F.col("_pf").isNotNull() & F.col("_ps").isNotNull()
    event = (
        F.when(both & (F.col("_pf") <= F.col("_ps")) & (f > s), F.lit("golden_cross"))
        .when(both & (F.col("_pf") >= F.col("_ps")) & (f < s), F.lit("death_cross"))
    )
    return (
        framed.withColumn("_pf", pf).withColumn("_ps", ps).withColumn("event", event)
        .where(~F.col(HALO) & F.col("event").isNotNull())
        .select(*SERIES, "timestamp", "symbol", "event", fast, slow)
    )



def intraday_realized_volatility(ts: DataFrame, periods: int = 365) -> DataFrame:
    """Realized volatility per series and UTC day from consecutive rows within the day.

    Only log returns whose previous row lies on the same UTC day count, so a
    daily series yields nothing and a sub-daily one yields one row per day
    with at least one such return: ``n_returns``, ``realized_variance`` (the
    sum of squared log returns) and ``realized_vol_annual_pct``
    (``sqrt(variance * periods) * 100``). A row's previous row is on its day
    unless it is the day's first row, so the only window needed spans one
    series-day, bounded by the rows of a day.
    """
    day = Window.partitionBy(*SERIES, "day")
    return (
        ts.select(*SERIES, "timestamp", "log_return", utc_day("timestamp").alias("day"))
        .withColumn("_first", F.min("timestamp").over(day))
        .where((F.col("timestamp") > F.col("_first")) & F.col("log_return").isNotNull())
        .groupBy(*SERIES, "day")
        .agg(F.count(F.lit(1)).alias("n_returns"), F.sum(F.col("log_return") * F.col("log_return")).alias("realized_variance"))
        .withColumn("realized_vol_annual_pct", F.sqrt(F.col("realized_variance") * periods) * 100)
    )


def drawdown_recovery_stats(episodes: DataFrame) -> DataFrame:
    """Per series: how many drawdown episodes, how many recovered, and the
    median length (rows) and median depth of its episodes (exact medians)."""
    counts = episodes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count("recovery_timestamp").alias("n_recovered"),
        F.min("depth_pct").alias("deepest_pct"),
    )
    rows = group_median(episodes.select(*SERIES, F.col("n_rows").cast("double").alias("_len")), SERIES, "_len", "median_rows")
    depth = group_median(episodes.select(*SERIES, "depth_pct"), SERIES, "depth_pct", "median_depth_pct")
    return counts.join(rows, SERIES).join(depth, SERIES).select(
        *SERIES, "n_episodes", "n_recovered", "median_rows", "median_depth_pct", "deepest_pct")
