"""Cross-series statistics on daily close-to-close returns.

Daily returns have one row per series and day, so every table here is
bounded by the calendar and by an explicit universe size, not by how finely
the underlying series are sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import corr_of
from tickwise.operators.components import connected_components


def largest_series(snap: DataFrame, k: int, vs_currency: str = "usd") -> DataFrame:
    """The ``k`` series in ``vs_currency`` with the largest non-NULL snapshot
    market cap, ties to the smaller coin_id (a top-k, merged from per-task top-k)."""
    return (
        snap.where((F.col("vs_currency") == vs_currency) & F.col("market_cap").isNotNull())
        .orderBy(F.col("market_cap").desc(), F.col("coin_id").asc())
        .limit(k)
        .select("coin_id")
    )


def universe_returns(returns: DataFrame, universe: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Non-NULL daily returns of the universe's series."""
    return (
        returns.where((F.col("vs_currency") == vs_currency) & F.col("daily_return").isNotNull())
        .join(universe, "coin_id", "left_semi")
        .select("coin_id", "day", "daily_return")
    )


def universe_pairs(universe: DataFrame) -> DataFrame:
    """Every unordered pair of universe ids, ``left_coin_id < right_coin_id``.

    The universe is a top-k of fixed size, so its sorted id list is one small
    array; pairs are generated from it without a join.
    """
    ids = universe.agg(F.array_sort(F.collect_set("coin_id")).alias("_ids"))
    return (
        ids.select("_ids", F.posexplode("_ids").alias("_i", "left_coin_id"))
        .select("left_coin_id", F.explode(F.slice("_ids", F.col("_i") + 2, F.size("_ids"))).alias("right_coin_id"))
    )


def correlation_matrix(rets: DataFrame, universe: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation for every unordered pair of the universe over the
    days where both have a return (pairs without such days get 0 days and a
    NULL correlation). Pairs per day are bounded by the universe size, which
    the caller fixes."""
    left = rets.select(F.col("coin_id").alias("left_coin_id"), "day", F.col("daily_return").alias("_x"))
    right = rets.select(F.col("coin_id").alias("right_coin_id"), "day", F.col("daily_return").alias("_y"))
    pairs = left.join(right, "day").where(F.col("left_coin_id") < F.col("right_coin_id"))
    stats = pairs.groupBy("left_coin_id", "right_coin_id").agg(
        F.count(F.lit(1)).alias("n_days"), corr_of("_y", "_x").alias("_corr"))
    return universe_pairs(universe).join(stats, ["left_coin_id", "right_coin_id"], "left").select(
        "left_coin_id", "right_coin_id", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        F.when(F.col("n_days") >= min_days, F.col("_corr")).alias("corr"))


def _one(returns: DataFrame, coin_id: str, vs_currency: str, name: str) -> DataFrame:
    return returns.where((F.col("coin_id") == coin_id) & (F.col("vs_currency") == vs_currency)
                         & F.col("daily_return").isNotNull()).select("day", F.col("daily_return").alias(name))


def rolling_correlation(returns: DataFrame, left: tuple[str, str] = ("aurelium", "usd"),
                        right: tuple[str, str] = ("aurelium", "eur"), window: int = 30) -> DataFrame:
    """Correlation over each common day and the ``window - 1`` common days before it.

    The window runs over the common days of one pair, one row per day.
    """
    common = _one(returns, *left, "left_return").join(_one(returns, *right, "right_return"), "day")
    w = Window.orderBy("day").rowsBetween(-(window - 1), 0)
    sxx = F.regr_sxx("right_return", "left_return").over(w)
    syy = F.regr_syy("right_return", "left_return").over(w)
    sxy = F.regr_sxy("right_return", "left_return").over(w)
    n = F.count(F.lit(1)).over(w)
    corr = F.when((n == window) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return common.select("day", "left_return", "right_return", corr.alias("corr_30"))


def beta_to_benchmark(returns: DataFrame, bars: DataFrame, benchmark: tuple[str, str] = ("aurelium", "usd"),
                      vs_currency: str = "usd", min_days: int = 30) -> DataFrame:
    """Beta (sample covariance over benchmark variance) and correlation of every
    series' daily returns against the benchmark's on shared days.

    Every series of ``bars`` has a row, also one that never had a price."""
    bench = _one(returns, *benchmark, "_b")
    series = bars.where(F.col("vs_currency") == vs_currency).select("coin_id").distinct()
    joined = (
        returns.where((F.col("vs_currency") == vs_currency) & F.col("daily_return").isNotNull())
        .select("coin_id", "day", F.col("daily_return").alias("_r"))
        .join(bench, "day")
    )
    stats = joined.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("_r", "_b").alias("_cov"),
        F.var_samp("_b").alias("_vb"),
        corr_of("_r", "_b").alias("_corr"),
        F.var_samp("_r").alias("_vr"),
    )
    ok = (F.col("n_days") >= min_days) & (F.col("_vb") > 0) & (F.col("_vr") > 0)
    return series.join(stats, "coin_id", "left").select(
        "coin_id", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        F.when(ok, F.col("_cov") / F.col("_vb")).alias("beta"), F.when(ok, F.col("_corr")).alias("corr"))


def co_movement_groups(corr: DataFrame, universe: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Connected components of the graph linking pairs with correlation >= ``threshold``."""
    edges = corr.where(F.col("corr") >= threshold).select(F.col("left_coin_id").alias("src"), F.col("right_coin_id").alias("dst"))
    labels = connected_components(universe.select(F.col("coin_id").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("coin_id"), F.col("label").alias("group_id"), "group_size")


def rolling_beta(returns: DataFrame, benchmark: tuple[str, str] = ("aurelium", "usd"), vs_currency: str = "usd",
                 window: int = 30) -> DataFrame:
    """Beta of each series against the benchmark over each shared day and the
    ``window - 1`` shared days before it (NULL until the window is full or
    when the benchmark does not vary in it). Each window runs over one
    series' shared days, bounded by the calendar."""
    bench = _one(returns, *benchmark, "_b")
    joined = (
        returns.where((F.col("vs_currency") == vs_currency) & F.col("daily_return").isNotNull())
        .select("coin_id", "day", F.col("daily_return").alias("_r"))
        .join(bench, "day")
    )
    w = Window.partitionBy("coin_id").orderBy("day").rowsBetween(-(window - 1), 0)
    n = F.count(F.lit(1)).over(w)
    sxx = F.regr_sxx("_r", "_b").over(w)
    sxy = F.regr_sxy("_r", "_b").over(w)
    return joined.select("coin_id", "day", F.col("_r").alias("return"), F.col("_b").alias("benchmark_return"),
                         F.when((n == window) & (sxx > 0), sxy / sxx).alias("beta_30"))


def correlation_regimes(returns: DataFrame, vs_currency: str = "usd", min_days: int = 15) -> DataFrame:
    """Average correlation of all pairs of series in each month, and whether it is unusually high or low.

    A series counts in months with ``min_days`` returns that are not all
    equal. Its deviations from its own mean are scaled to a length of one, so
    that the product of two series, summed over the days on which both have a
    return, is their correlation. All pairs together follow from the squared
    sum of each day: no pair is ever listed. ``regime`` compares a month with
    the mean of all months and their sample deviation.
    """
    own = Window.partitionBy("coin_id", "month")
    r = F.col("daily_return")
    rows = (
        returns.where((F.col("vs_currency") == vs_currency) & r.isNotNull())
        .select("coin_id", "day", F.trunc("day", "month").alias("month"), "daily_return")
        .withColumns({"n": F.count(r).over(own), "mean": F.avg(r).over(own), "sd": F.stddev_samp(r).over(own),
                      "level": F.min(r).over(own) == F.max(r).over(own), "first": F.min("day").over(own) == F.col("day")})
        .where((F.col("n") >= min_days) & ~F.col("level"))
        .withColumn("z", (r - F.col("mean")) / (F.col("sd") * F.sqrt(F.col("n") - 1.0)))
    )
    days = rows.groupBy("month", "day").agg(F.sum("z").alias("z"), F.sum(F.col("z") * F.col("z")).alias("z2"), F.count_if("first").alias("n"))
    n = F.col("n_series")
    months = days.groupBy("month").agg(F.sum("n").alias("n_series"), F.sum(F.col("z") * F.col("z") - F.col("z2")).alias("twice")).where(n > 1).select(
        "month", "n_series", (F.col("twice") / (n * (n - 1))).alias("avg_corr"))
    everywhere = Window.partitionBy()  # one row for each month
    away = F.col("avg_corr") - F.avg("avg_corr").over(everywhere)
    usual = F.stddev_samp("avg_corr").over(everywhere)
    return months.withColumn("regime", F.when(away > usual, "high").when(away < -usual, "low").otherwise("normal"))
