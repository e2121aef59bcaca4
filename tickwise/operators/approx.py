"""One-pass approximate statistics with mergeable sketches.

Each sketch is combined map-side before the shuffle, so a group's state is
bounded whatever its size: a Greenwald-Khanna quantile summary
(``percentile_approx``) and a DataSketches HLL sketch (``hll_sketch_agg``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_day

SERIES = ["coin_id", "vs_currency"]
QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)

# Rank error of percentile_approx is at most n / accuracy.
ACCURACY = 10_000


def return_quantiles(ts: DataFrame, probs=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quantiles of each series' non-NULL returns; exact count."""
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    q = F.percentile_approx("return", list(probs), accuracy)
    return (
        ts.where(F.col("return").isNotNull())
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
        .select(*SERIES, "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def volume_median(current: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median of each series' non-NULL volumes; exact count."""
    return (
        current.where(F.col("volume").isNotNull())
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n_volumes"), F.percentile_approx("volume", 0.5, accuracy).alias("median_volume"))
    )


def active_series(history: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct series per UTC day of observation, from the raw log.

    An HLL sketch with 2^14 buckets keeps the relative error near 0.8%; below
    a few hundred distinct keys the sketch holds the keys themselves and the
    count is exact.
    """
    key = F.concat_ws("\u001f", "coin_id", "vs_currency")
    return (
        history.groupBy(utc_day("timestamp").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_series"))
    )
