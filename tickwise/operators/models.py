"""Statistical models of returns: AR(1), GARCH(1,1), a direction classifier,
clusters of similar assets and equal-risk-contribution weights.

Fits that reduce to sums (AR(1) by least squares) are plain aggregates.
Fits that need an optimiser (GARCH, risk parity) run in ``applyInPandas`` on
inputs bounded by construction: one series' daily returns (bounded by the
calendar) or one small covariance matrix (bounded by the universe size).
Classification and clustering use Spark ML estimators, which train
distributed.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_day
from tickwise.operators.windows import DEFAULT_TARGET_ROWS, HALO, SeriesChunks, narrowed, last_non_null
from tickwise.session import materialize

SERIES = ["coin_id", "vs_currency"]


# ---------------------------------------------------------------- AR(1)

def ar1_return_model(ts: DataFrame, min_pairs: int = 30, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Least-squares fit of ``return = intercept + slope * previous return``.

    Pairs are consecutive rows with both returns present. All outputs are
    NULL with fewer than ``min_pairs`` pairs or a constant previous return.
    """
    layout = SeriesChunks(narrowed(ts, *SERIES, "timestamp", "return"), SERIES, "timestamp", target_rows)
    framed = layout.with_lookback(layout.rows, 1)
    pairs = framed.withColumn("_prev", F.lag("return").over(layout.window())).where(~F.col(HALO))
    y, x = "return", "_prev"
    fit = pairs.groupBy(*SERIES).agg(
        F.regr_count(y, x).alias("n_pairs"),
        F.regr_intercept(y, x).alias("_a"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_r2(y, x).alias("_r2"),
        F.regr_sxx(y, x).alias("_sxx"),
        last_non_null("return", "timestamp").alias("_last"),
    )
    ok = (F.col("n_pairs") >= min_pairs) & (F.col("_sxx") > 0)
    return fit.select(
        *SERIES, F.col("n_pairs").cast("long"),
        F.when(ok, F.col("_a")).alias("intercept"), F.when(ok, F.col("_b")).alias("slope"),
        F.when(ok, F.col("_r2")).alias("r2"), F.when(ok, F.col("_a") + F.col("_b") * F.col("_last")).alias("forecast"),
    )


# ---------------------------------------------------------------- GARCH(1,1)

def _variances(r: np.ndarray, var0: float, omega: float, alpha: float, beta: float) -> np.ndarray:
    """The variance of each return, from ``var0`` on: ``omega + alpha * r^2 + beta * variance`` of the one before.

    The recursion runs over plain floats, which is several times faster than indexing arrays.
    """
    news = (omega + alpha * r[:-1] ** 2).tolist()
    return np.fromiter(accumulate(news, lambda h, x: x + beta * h, initial=var0), float, len(r))


def _garch_nll(params: np.ndarray, r: np.ndarray, var0: float) -> float:
    omega, alpha, beta = params.tolist()
    if omega <= 0 or alpha < 0 or beta < 0 or alpha + beta >= 0.9999:
        return 1e300
    h = _variances(r, var0, omega, alpha, beta)
    if np.any(h <= 0):
        return 1e300
    return 0.5 * float(np.sum(np.log(h) + r * r / h))


def _nelder_mead(f, x0: np.ndarray, steps: np.ndarray, tol: float = 1e-9):
    """The simplex search for a minimum; it ends when the simplex is level."""
    pts = [x0] + [x0 + np.eye(len(x0))[i] * steps[i] for i in range(len(x0))]
    vals = [f(p) for p in pts]
    while True:
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    best = int(np.argmin(vals))
    return pts[best], vals[best]


GARCH_SCHEMA = (
    "coin_id string, vs_currency string, n_returns long, omega double, alpha double, beta double, "
    "persistence double, long_run_vol_annual_pct double, last_variance double, "
    "forecast_variance double, forecast_vol_annual_pct double, log_likelihood double"
)


def _fit_garch(periods: int, min_returns: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["daily_return"].to_numpy(dtype=float)
        r = r - r.mean() if len(r) else r
        out = {"coin_id": pdf["coin_id"].iloc[0], "vs_currency": pdf["vs_currency"].iloc[0], "n_returns": len(r)}
        keys = ["omega", "alpha", "beta", "persistence", "long_run_vol_annual_pct", "last_variance",
                "forecast_variance", "forecast_vol_annual_pct", "log_likelihood"]
        var0 = float(np.var(r)) if len(r) else 0.0
        if len(r) < min_returns or var0 <= 0:
            out.update({k: None for k in keys})
            return pd.DataFrame([out])
        x0 = np.array([var0 * 0.05, 0.08, 0.9])
        params, nll = _nelder_mead(lambda p: _garch_nll(p, r, var0), x0, np.array([var0 * 0.04, 0.05, 0.05]))
        omega, alpha, beta = (float(v) for v in params)
        h = float(_variances(r, var0, omega, alpha, beta)[-1])
        fc = omega + alpha * r[-1] ** 2 + beta * h
        pers = alpha + beta
        out.update({
            "omega": omega, "alpha": alpha, "beta": beta, "persistence": pers,
            "long_run_vol_annual_pct": math.sqrt(omega / (1 - pers) * periods) * 100 if pers < 1 else None,
            "last_variance": h, "forecast_variance": fc,
            "forecast_vol_annual_pct": math.sqrt(fc * periods) * 100, "log_likelihood": -nll,
        })
        return pd.DataFrame([out])
    return fit


def garch_volatility_forecast(daily_returns: DataFrame, periods: int = 365, min_returns: int = 60) -> DataFrame:
    """GARCH(1,1) fitted by Gaussian maximum likelihood to each series' daily
    close-to-close returns, with the next day's variance forecast.

    One series' daily returns are bounded by the number of calendar days, so
    each fit is a bounded task whatever the sampling rate of the series.
    """
    rets = daily_returns.where(F.col("daily_return").isNotNull()).select(*SERIES, "day", "daily_return")
    return rets.groupBy(*SERIES).applyInPandas(_fit_garch(periods, min_returns), GARCH_SCHEMA)


# ---------------------------------------------------------------- risk parity

def _erc_weights(cov: np.ndarray) -> np.ndarray | None:
    """Equal-risk-contribution weights: the minimum of ``y'Cy / 2 - sum(ln y)``,
    normalised. ``None`` when C is not positive definite.

    Damped Newton steps converge from any start here, as the function is
    self-concordant; they end when a step no longer brings ``y`` closer.
    """
    try:
        np.linalg.cholesky(cov)
    except np.linalg.LinAlgError:
        return None
    y, last = 1.0 / np.sqrt(np.diag(cov)), math.inf
    while True:
        gradient = cov @ y - 1.0 / y
        step = np.linalg.solve(cov + np.diag(1.0 / y ** 2), gradient)
        decrement = math.sqrt(max(0.0, float(gradient @ step)))
        if decrement < 1e-14 or (decrement < 0.1 and decrement >= last):
            return y / y.sum()
        y, last = y - step / (1.0 + decrement if decrement > 0.1 else 1.0), decrement


RISK_PARITY_SCHEMA = "coin_id string, weight double, risk_share double"


def risk_parity_weights(rets: DataFrame, universe: DataFrame) -> DataFrame:
    """Equal-risk-contribution weights from the daily returns of the universe's series.

    Each series' mean and variance come from its own returns. The covariance
    of two series sums their deviations over the days on which both have a
    return, so missing days shrink it and need no common calendar. There are
    no rows if a series has fewer than two returns or the matrix is not
    positive definite. The universe has a fixed size, so the matrix is small;
    the solve runs on it alone.
    """
    own = universe.select("coin_id").join(rets.groupBy("coin_id").agg(F.count("daily_return").alias("n"), F.avg("daily_return").alias("mean")), "coin_id", "left")
    moved = rets.join(own.where("n > 1"), "coin_id").select("coin_id", "day", ((F.col("daily_return") - F.col("mean")) / F.sqrt(F.col("n") - 1.0)).alias("x"))
    left, right = moved.toDF("i", "day", "x"), moved.toDF("j", "day", "y")
    sums = left.join(right, "day").groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("c"))
    few = own.where(F.coalesce("n", F.lit(0)) < 2).select(F.col("coin_id").alias("i"), F.lit(None).cast("string").alias("j"), F.lit(None).cast("double").alias("c"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pdf["i"]))
        weights = None
        if pdf["j"].notna().all():
            c = pdf.pivot(index="i", columns="j", values="c").reindex(index=names, columns=names).fillna(0.0).to_numpy(dtype=float)
            weights = _erc_weights(c)
        if weights is None:
            return pd.DataFrame({"coin_id": pd.Series([], dtype=object), "weight": pd.Series([], dtype=float), "risk_share": pd.Series([], dtype=float)})
        share = weights * (c @ weights)
        return pd.DataFrame({"coin_id": names, "weight": weights, "risk_share": share / share.sum()})

    return sums.unionByName(few).withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(solve, RISK_PARITY_SCHEMA)


# ---------------------------------------------------------------- clustering

def series_features(ts: DataFrame) -> DataFrame:
    """Shape of each series' returns and risk: moments, volatility, drawdown."""
    return (
        ts.groupBy(*SERIES)
        .agg(
            F.count("return").alias("n_returns"),
            F.avg("return").alias("mean_return"),
            F.stddev_samp("return").alias("return_vol"),
            F.skewness("return").alias("return_skew"),
            F.kurtosis("return").alias("return_kurtosis"),
            F.avg("volatility_annual_pct").alias("avg_volatility_pct"),
            F.min("drawdown_pct").alias("max_drawdown_pct"),
            F.avg(F.when(F.col("return") > 0, 1.0).when(F.col("return").isNotNull(), 0.0)).alias("share_up"),
        )
    )


FEATURES = ["mean_return", "return_vol", "return_skew", "return_kurtosis", "avg_volatility_pct", "max_drawdown_pct", "share_up"]


def asset_clusters(ts: DataFrame, k: int = 6, seed: int = 7, min_returns: int = 60) -> DataFrame:
    """K-means clusters of series on standardised return and risk features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = series_features(ts).where(F.col("n_returns") >= min_returns).na.drop(subset=FEATURES).cache()
    cols = [*SERIES, F.col("cluster").cast("int").alias("cluster"), "n_returns", *FEATURES]
    n = feats.count()
    if n < 2:
        return feats.withColumn("cluster", F.lit(0)).select(*cols)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=min(k, n), seed=seed),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(*cols)


# ---------------------------------------------------------------- direction classifier

def direction_features(ts: DataFrame, lags: int = 5, momentum: int = 7, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per row: the label (this return > 0) and features known one row earlier:
    the previous ``lags`` returns, the ``momentum``-row price change and the
    rolling volatility, all as of the previous row."""
    cols = [*SERIES, "timestamp", "price", "return", "volatility_annual_pct"]
    layout = SeriesChunks(narrowed(ts, *cols), SERIES, "timestamp", target_rows)
    framed = layout.with_lookback(layout.rows, momentum + 1)
    w = layout.window()
    out = framed
    for i in range(1, lags + 1):
        out = out.withColumn(f"ret_lag_{i}", F.lag("return", i).over(w))
    p1, pm = F.lag("price", 1).over(w), F.lag("price", momentum + 1).over(w)
    out = (
        out.withColumn("momentum", F.when(pm > 0, p1 / pm - 1))
        .withColumn("vol_lag_1", F.lag("volatility_annual_pct", 1).over(w))
        .withColumn("label", (F.col("return") > 0).cast("double"))
        .where(~F.col(HALO))
    )
    names = [f"ret_lag_{i}" for i in range(1, lags + 1)] + ["momentum", "vol_lag_1"]
    return out.where(F.col("return").isNotNull()).na.drop(subset=names).select(*SERIES, "timestamp", "label", *names)


def direction_classifier(ts: DataFrame, split_day: str = "2025-07-01", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Logistic regression of next-return direction, trained on rows before
    ``split_day`` and scored on the held-out rows from that day on.

    The features are stored once, as fitting and scoring read them several times."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = materialize(direction_features(ts, target_rows=target_rows), "features")
    names = [c for c in data.columns if c not in (*SERIES, "timestamp", "label")]
    held_out = utc_day("timestamp") >= F.lit(split_day).cast("date")
    train, test = data.where(~held_out), data.where(held_out)
    if train.select("label").distinct().count() < 2:
        return test.select(*SERIES, "timestamp", F.col("label").cast("int").alias("label"),
                           F.lit(None).cast("double").alias("p_up"), F.lit(None).cast("int").alias("prediction"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(
        *SERIES, "timestamp", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_up"), F.col("prediction").cast("int").alias("prediction"),
    )


def classifier_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and base rate of the direction classifier."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg("label").alias("share_up"),
    )


