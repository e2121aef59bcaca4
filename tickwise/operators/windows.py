"""Row-ordered windows over series of any length.

A per-series window (``partitionBy(series).orderBy(time)``) sorts each series
in one task, but one hot series (an asset at five-minute grain, say) can hold
a large share of all rows. ``SeriesChunks`` therefore runs every window over a
series and its ``CHUNK``: the row's time range, for series with more than
``target_rows`` rows, and NULL for all others. Operators then

* run windows over ``window()`` instead of the series, and
* either prepend a *lookback halo* (the rows just before each chunk, taken
  from earlier chunks, for trailing row windows and lags), or carry running
  state between chunks through a small per-chunk table (running sums,
  products, last non-NULL values, linear recursions).

The time ranges are part of the query's plan, and so is everything that
connects chunks. Where no series is long, adaptive execution finds the table of
ranges empty and drops those branches before they start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import ntz_micros

CHUNK = "_chunk"
HALO = "_halo"
ROW = "_row"            # 0-based position of the row in its series
LOCAL = "_local"        # 1-based position of the row in its chunk
START = "_start"        # position of the chunk's first row in the series
COUNT = "_count"        # rows in the chunk

DEFAULT_TARGET_ROWS = 4_000_000
MOST_SPLIT = 100_000


def assign_chunks(df: DataFrame, keys: Sequence[str], order: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``df`` with ``CHUNK``, a time range of about ``target_rows`` rows, for rows of long series.

    Only long series need a range, at most the ``MOST_SPLIT`` longest of them
    (some megabytes), so the ranges are broadcast and no row moves. Results do
    not depend on which series have chunks.
    """
    us = ntz_micros(order)
    ranges = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(us).alias("_t0"), F.max(us).alias("_t1"))
        .where(F.col("_n") > int(target_rows))
        .orderBy(F.col("_n").desc()).limit(MOST_SPLIT)
        .select(*keys, "_t0", F.greatest(F.lit(1), F.floor((F.col("_t1") - F.col("_t0") + 1) * int(target_rows) / F.col("_n"))).alias("_width"))
    )
    return df.join(F.broadcast(ranges), list(keys), "left").select(*df.columns, F.floor((us - F.col("_t0")) / F.col("_width")).alias(CHUNK))


def narrowed(df: DataFrame, *columns: str) -> DataFrame:
    """Some columns of ``df``, and ``CHUNK`` if it has been assigned."""
    return df.select(*columns, *[c for c in df.columns if c == CHUNK])


class SeriesChunks:
    """A keyed, time-ordered table in chunks of bounded size.

    ``rows`` holds the input columns plus ``CHUNK`` and ``LOCAL``. ``chunks``
    holds one row per chunk with ``START`` and ``COUNT``, and none for series
    without chunks. The order column must be unique within a series. A table
    that has a ``CHUNK`` column keeps it.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: str, target_rows: int = DEFAULT_TARGET_ROWS):
        self.keys = list(keys)
        self.order = order
        df = df if CHUNK in df.columns else assign_chunks(df, keys, order, target_rows)
        counts = df.where(F.col(CHUNK).isNotNull()).groupBy(*self.keys, CHUNK).agg(F.count(F.lit(1)).alias(COUNT))
        prior = Window.partitionBy(*self.keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        self.chunks = counts.withColumn(START, F.coalesce(F.sum(COUNT).over(prior), F.lit(0)))
        self.rows = df.withColumn(LOCAL, F.row_number().over(self.window()))

    def positioned(self) -> DataFrame:
        """``rows`` with ``ROW``, their position in the series."""
        start = F.coalesce(START, F.lit(0))
        return self.rows.join(self.chunks, [*self.keys, CHUNK], "left").select(*self.rows.columns, (start + F.col(LOCAL) - 1).alias(ROW))

    def window(self) -> Window:
        """Rows of one chunk in series order."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(self.order)

    def trailing(self, n: int) -> Window:
        """This row and the ``n - 1`` rows before it, inside a chunk with its halo."""
        return self.window().rowsBetween(-(n - 1), 0)

    def cumulative(self) -> Window:
        return self.window().rowsBetween(Window.unboundedPreceding, 0)

    def with_lookback(self, df: DataFrame, lookback: int) -> DataFrame:
        """``df`` (rows of this layout) plus, for every chunk, copies of the
        ``lookback`` rows that precede it in the series, flagged ``HALO``.

        Windows over ``window()`` then see each row's true predecessors; drop
        halo rows afterwards. Only the last ``lookback`` rows of a chunk can be
        needed by a later chunk, and only in series with chunks, so the
        halo is small. Chunk starts are matched through ``lookback``-sized
        blocks of row positions, which keeps the match an equi-join.
        """
        base = df.withColumn(HALO, F.lit(False))
        block = "_blk"
        cand = (
            df.where(F.col(CHUNK).isNotNull()).join(self.chunks, [*self.keys, CHUNK])
            .where(F.col(LOCAL) > F.col(COUNT) - lookback)
            .withColumn(ROW, F.col(START) + F.col(LOCAL) - 1)
            .withColumn(block, F.explode(F.array_distinct(F.array(
                F.floor((F.col(ROW) + 1) / lookback), F.floor((F.col(ROW) + lookback) / lookback)))))
        )
        heads = self.chunks.select(
            *self.keys, F.col(CHUNK).alias("_to_chunk"), F.col(START).alias("_to_start"),
            F.floor(F.col(START) / lookback).alias(block),
        )
        halo = (
            cand.join(heads, [*self.keys, block])
            .where((F.col("_to_start") > F.col(ROW)) & (F.col("_to_start") <= F.col(ROW) + lookback))
            .withColumn(CHUNK, F.col("_to_chunk"))
            .withColumn(HALO, F.lit(True))
            .select(*base.columns)
        )
        return base.unionByName(halo)

    def carry_in(self, rows: DataFrame, aggs: dict[str, Column], exprs: dict[str, Column]) -> DataFrame:
        """``rows`` plus, for each name in ``exprs``, an aggregate over the chunks
        before the row's chunk of the per-chunk values ``aggs``.

        The values are NULL in first chunks and in series without chunks.
        """
        split = rows.where(F.col(CHUNK).isNotNull())
        per_chunk = split.groupBy(*self.keys, CHUNK).agg(*[e.alias(n) for n, e in aggs.items()])
        carried = self.carry(per_chunk, exprs).select(*self.keys, CHUNK, *exprs)
        return rows.join(carried, [*self.keys, CHUNK], "left").select(*rows.columns, *exprs)

    def carry(self, per_chunk: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        """Exclusive running aggregates over the chunks before each chunk.

        ``per_chunk`` has one row per ``(keys, CHUNK)``; each expression in
        ``exprs`` is an aggregate evaluated over all earlier chunks of the
        series (NULL for the first chunk).
        """
        prior = Window.partitionBy(*self.keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        out = per_chunk
        for name, e in exprs.items():
            out = out.withColumn(name, e.over(prior))
        return out


def last_non_null(c: str, order: str) -> Column:
    """Aggregate: the value of ``c`` at the greatest ``order`` among rows where it is non-NULL."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def running_sum(layout: SeriesChunks, rows: DataFrame, value: str | Column, name: str) -> DataFrame:
    """``rows`` (the layout's rows) plus ``name``: the inclusive running sum of
    ``value`` along the whole series, across chunk boundaries."""
    v = F.col(value) if isinstance(value, str) else value
    local = rows.withColumn("_part_sum", F.sum(v).over(layout.cumulative()))
    carried = layout.carry_in(local, {"_chunk_sum": F.max_by("_part_sum", layout.order)},
                              {"_in_sum": F.sum("_chunk_sum")})
    return (
        carried.withColumn(name, F.coalesce(F.col("_in_sum"), F.lit(0)) + F.coalesce(F.col("_part_sum"), F.lit(0)))
        .drop("_part_sum", "_in_sum")
    )
