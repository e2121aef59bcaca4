"""Per-series metrics: the fifteen-column time-series table.

For each series in time order (a row is one instant, whatever the gap):

* ``return``: ``f / previous f - 1`` where ``f`` is the last non-NULL price so
  far (a missing price repeats the previous one); NULL on the first row and
  when the previous ``f`` is NULL or 0.
* ``log_return``: ``ln(price / previous price)`` on unfilled prices; NULL
  unless both exist and the ratio is positive.
* ``volatility_annual_pct``: sample deviation of the last ``window_vol``
  returns times ``sqrt(periods) * 100``; NULL unless all are non-NULL.
* ``ma_50``, ``ma_200``: trailing mean price, NULL unless the window is full.
* ``wealth``: running product of ``1 + return`` (a NULL return counts as 0),
  ``wealth_peak`` its running maximum, ``drawdown_pct`` the fall from the
  peak in percent.

Long series are cut into chunks by ``SeriesChunks``. Running state crosses chunk
boundaries through a per-chunk table (last non-NULL price, last price, the
chunk's product and peak); trailing windows read a halo of preceding rows.
One series therefore never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.windows import CHUNK, DEFAULT_TARGET_ROWS, HALO, LOCAL, START, SeriesChunks, last_non_null

SERIES = ["coin_id", "vs_currency"]

TIMESERIES_COLUMNS = [
    "timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume",
    "return", "log_return", "volatility_annual_pct", "ma_50", "ma_200", "wealth", "wealth_peak", "drawdown_pct",
]


def series_metrics(
    prices: DataFrame,
    window_vol: int = 30,
    ma_windows: Sequence[int] = (50, 200),
    periods: int = 365,
    keys: Sequence[str] = SERIES,
    order: str = "timestamp",
    target_rows: int = DEFAULT_TARGET_ROWS,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add the eight metric columns to a price series with unique ``(keys, order)``.

    ``before`` may hold finished rows of the same series that come before
    ``prices``. The metrics then continue from them, so that a late row costs
    a recomputation from its instant on and not of the whole series.
    """
    keys = list(keys)
    base_cols = [c for c in prices.columns if c != CHUNK]
    layout = SeriesChunks(prices, keys, order, target_rows)
    rows = layout.rows
    w = layout.window()
    upto = layout.cumulative()

    # Carry-in of the fill price and the raw price from earlier chunks.
    rows = layout.carry_in(rows, {
        "_chunk_f": last_non_null("price", order),
        "_chunk_p": F.max_by("price", order),
    }, {
        "_in_f": F.last("_chunk_f", ignorenulls=True),
        "_in_p": F.last("_chunk_p"),
        "_in_n": F.count(F.lit(1)),
    })
    if before is not None:
        state = before.groupBy(*keys).agg(
            last_non_null("price", order).alias("_f0"), F.max_by("price", order).alias("_p0"),
            F.max_by("wealth", order).alias("_w0"), F.max_by("wealth_peak", order).alias("_peak0"))
        later = F.coalesce("_in_n", F.lit(0)) > 0
        rows = rows.join(state, keys, "left").withColumns({
            "_in_f": F.coalesce("_in_f", "_f0"), "_in_p": F.when(later, F.col("_in_p")).otherwise(F.col("_p0"))})

    first_in_chunk = F.col(LOCAL) == 1
    step = (
        rows.withColumn("_f", F.coalesce(F.last("price", ignorenulls=True).over(upto), F.col("_in_f")))
        .withColumn("_prev_f", F.when(first_in_chunk, F.col("_in_f")).otherwise(F.lag("_f").over(w)))
        .withColumn("_prev_p", F.when(first_in_chunk, F.col("_in_p")).otherwise(F.lag("price").over(w)))
        .withColumn("return", F.when(F.col("_prev_f") != 0, F.col("_f") / F.col("_prev_f") - 1))
        .withColumn("_ratio", F.when(F.col("_prev_p") != 0, F.col("price") / F.col("_prev_p")))
        .withColumn("log_return", F.when(F.col("_ratio") > 0, F.log(F.col("_ratio"))))
        .withColumn("_g", F.product(1 + F.coalesce(F.col("return"), F.lit(0.0))).over(upto))
    )

    # Wealth entering each chunk is the product of the earlier chunks' growth;
    # the peak entering it is the largest wealth reached before it.
    step = step.withColumn("_g_max", F.max("_g").over(upto))
    growth = step.where(F.col(CHUNK).isNotNull()).groupBy(*keys, CHUNK).agg(
        F.max_by("_g", order).alias("_chunk_g"), F.max("_g").alias("_chunk_max"))
    growth = layout.carry(growth, {"_in_w": F.product("_chunk_g")}).withColumn("_in_w", F.coalesce("_in_w", F.lit(1.0)))
    growth = layout.carry(growth.withColumn("_chunk_peak", F.col("_in_w") * F.col("_chunk_max")), {"_in_peak": F.max("_chunk_peak")})
    in_w, in_peak = F.coalesce("_in_w", F.lit(1.0)), F.col("_in_peak")
    if before is not None:
        w0 = F.coalesce("_w0", F.lit(1.0))
        in_w, in_peak = in_w * w0, F.greatest("_peak0", in_peak * w0)
    wealthy = (
        step.join(growth.select(*keys, CHUNK, "_in_w", "_in_peak"), [*keys, CHUNK], "left")
        .withColumn("wealth", in_w * F.col("_g"))
        .withColumn("wealth_peak", F.greatest(in_peak, in_w * F.col("_g_max")))
    )
    wealthy = wealthy.withColumn("drawdown_pct", (F.col("wealth") / F.col("wealth_peak") - 1) * 100)

    lookback = max([window_vol, *ma_windows]) - 1
    keep = [*base_cols, "return", "log_return", "wealth", "wealth_peak", "drawdown_pct",
            CHUNK, LOCAL]
    framed = layout.with_lookback(wealthy.select(*keep), lookback)
    if before is not None:
        framed = framed.unionByName(_newest(before, layout, lookback), allowMissingColumns=True)
    vol_w = layout.trailing(window_vol)
    out = framed.withColumn(
        "volatility_annual_pct",
        F.when(F.count("return").over(vol_w) == window_vol,
               F.stddev_samp("return").over(vol_w) * F.sqrt(F.lit(float(periods))) * 100),
    )
    for n in ma_windows:
        ma_w = layout.trailing(n)
        out = out.withColumn(f"ma_{n}", F.when(F.count("price").over(ma_w) == n, F.avg("price").over(ma_w)))
    metric_cols = ["return", "log_return", "volatility_annual_pct", *[f"ma_{n}" for n in ma_windows],
                   "wealth", "wealth_peak", "drawdown_pct"]
    ordered = [c for c in TIMESERIES_COLUMNS if c in base_cols or c in metric_cols]
    extra = [c for c in prices.columns if c not in ordered]
    return out.where(~F.col(HALO)).select(*ordered, *extra)


def _newest(before: DataFrame, layout: SeriesChunks, n: int) -> DataFrame:
    """The last ``n`` rows of every series of ``before``, as halo rows of each chunk that starts within ``n`` rows of them."""
    order = Window.partitionBy(*layout.keys).orderBy(F.col(layout.order).desc())
    rows = before.withColumn("_back", F.row_number().over(order)).where(F.col("_back") <= n)
    heads = layout.chunks.where(F.col(START) < n).select(*layout.keys, CHUNK)
    return rows.join(heads, layout.keys, "left").select(*layout.keys, layout.order, "price", "return", CHUNK, F.lit(True).alias(HALO))


def timeseries_table(current: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, **params) -> DataFrame:
    """The fifteen-column time-series table from the current history, with ``CHUNK`` if that has it."""
    chunk = [c for c in current.columns if c == CHUNK]
    prices = current.select("timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume", *chunk)
    return series_metrics(prices, target_rows=target_rows, **params).select(*TIMESERIES_COLUMNS, *chunk)


# Each metric on its own. They select from ``series_metrics``; Catalyst prunes
# the window expressions a selection does not use, so asking for returns
# alone does not compute the moving averages.

def _only(prices: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES, order: str = "timestamp",
          **params) -> DataFrame:
    return series_metrics(prices, keys=keys, order=order, **params).select(*keys, order, *cols)


def simple_return(prices: DataFrame, **params) -> DataFrame:
    """``price / previous price - 1`` on forward-filled prices."""
    return _only(prices, ["return"], **params)


def log_return(prices: DataFrame, **params) -> DataFrame:
    """``ln(price / previous price)`` on unfilled prices; NULL unless the ratio is positive."""
    return _only(prices, ["log_return"], **params)


def rolling_volatility(prices: DataFrame, window: int = 30, periods: int = 365, **params) -> DataFrame:
    """Sample deviation of the last ``window`` returns, annualised, in percent."""
    return _only(prices, ["volatility_annual_pct"], window_vol=window, periods=periods, **params)


def moving_average(prices: DataFrame, windows: Sequence[int] = (50, 200), **params) -> DataFrame:
    """Trailing mean price over full windows of ``windows`` rows."""
    return _only(prices, [f"ma_{n}" for n in windows], ma_windows=tuple(windows), **params)


def wealth_index(prices: DataFrame, **params) -> DataFrame:
    """Growth of one unit: running product of ``1 + return``, a missing return counting as 0."""
    return _only(prices, ["wealth"], **params)


def running_peak(prices: DataFrame, **params) -> DataFrame:
    """Running maximum of the wealth index."""
    return _only(prices, ["wealth", "wealth_peak"], **params)


def drawdown(prices: DataFrame, **params) -> DataFrame:
    """Fall of wealth from its running peak, in percent (at most 0)."""
    return _only(prices, ["drawdown_pct"], **params)
