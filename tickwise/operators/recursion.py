"""First-order linear recursions along a series: ``v_k = a * v_(k-1) + x_k``.

Spark has no recursive window function, so the recursion runs in vectorised
NumPy inside ``applyInPandas``, one bounded chunk of a series per call. Each
chunk is solved from a zero state; because the recursion is linear, the true
value is that local solution plus ``a ** (position in chunk)`` times the state
entering the chunk. Those entering states form a much shorter recursion over
the chunk table (one row per chunk), solved per series the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import CHUNK, LOCAL, SeriesChunks

_BLOCK = 256


def solve(a: float, x: np.ndarray, v0: float = 0.0) -> np.ndarray:
    """All states of ``v_k = a * v_(k-1) + x_k`` from ``v0``, blockwise.

    Inside a block the closed form ``a**k * (v0 + cumsum(x_j / a**j))`` is
    exact up to rounding; blocks are short enough that ``a**-j`` stays finite.
    """
    out = np.empty(len(x))
    state = v0
    for s in range(0, len(x), _BLOCK):
        blk = x[s:s + _BLOCK]
        j = np.arange(1, len(blk) + 1, dtype=float)
        if a == 0:
            vals = blk.copy()
        else:
            vals = a ** j * (state + np.cumsum(blk / a ** j))
        out[s:s + len(blk)] = vals
        state = vals[-1]
    return out


def linear_recursion(layout: SeriesChunks, rows: DataFrame, a: float, x: str, name: str) -> DataFrame:
    """``rows`` (the layout's rows, with numeric column ``x``) plus ``name`` = v_k,
    the recursion started from a zero state at the series' first row."""
    keys, order = layout.keys, layout.order
    schema = rows.select("*", F.lit(0.0).alias("_u")).schema

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        pdf["_u"] = solve(a, pdf[x].to_numpy(dtype=float))
        return pdf

    def ending(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        return pdf[[*keys, CHUNK]].tail(1).assign(_end=solve(a, pdf[x].to_numpy(dtype=float))[-1], _len=len(pdf))

    solved = rows.groupBy(*keys, CHUNK).applyInPandas(local, schema)
    end_schema = rows.select(*keys, CHUNK, F.lit(0.0).alias("_end"), F.lit(0).alias("_len")).schema
    ends = rows.where(F.col(CHUNK).isNotNull()).groupBy(*keys, CHUNK).applyInPandas(ending, end_schema)

    def entering(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        state, ins = 0.0, []
        for end, n in zip(pdf["_end"].to_numpy(dtype=float), pdf["_len"].to_numpy(dtype=float)):
            ins.append(state)
            state = (a ** n) * state + end
        pdf["_in"] = ins
        return pdf[[*keys, CHUNK, "_in"]]

    in_schema = ends.select(*keys, CHUNK, F.lit(0.0).alias("_in")).schema
    carried = ends.groupBy(*keys).applyInPandas(entering, in_schema)
    return (
        solved.join(carried, [*keys, CHUNK], "left")
        .withColumn(name, F.col("_u") + F.pow(F.lit(a), F.col(LOCAL)) * F.coalesce("_in", F.lit(0.0)))
        .drop("_u", "_in")
    )
