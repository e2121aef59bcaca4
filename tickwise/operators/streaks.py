"""Runs of consecutive gains or losses (gaps and islands).

Rows with a NULL return are left out, so they neither break nor join a run.
Each remaining row is flagged (return > 0 for ``gain``, < 0 for ``loss``; a
zero return is unflagged either way) and labelled with the running count of
unflagged rows, so consecutive flagged rows share a label. The running count
crosses chunk boundaries of long series through a per-chunk carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import round_half_away
from tickwise.operators.analytics import newest_symbol
from tickwise.operators.windows import DEFAULT_TARGET_ROWS, SeriesChunks, narrowed, running_sum

SERIES = ["coin_id", "vs_currency"]
DIRECTIONS = ("gain", "loss")


def streak_groups(ts: DataFrame, direction: str = "gain", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    rows = narrowed(ts.where(F.col("return").isNotNull()), "coin_id", "vs_currency", "timestamp", "symbol", "return")
    flagged = rows.withColumn("flag", (F.col("return") > 0 if direction == "gain" else F.col("return") < 0).cast("int"))
    layout = SeriesChunks(flagged, SERIES, "timestamp", target_rows)
    counted = running_sum(layout, layout.rows, 1 - F.col("flag"), "_breaks")
    return counted.select(
        "coin_id", "vs_currency", "timestamp", "symbol", "return", "flag",
        F.col("_breaks").cast("long").alias("streak_group"),
    )


def streak_table(groups: DataFrame) -> DataFrame:
    """One row per run: length, first and last instant, plain sum of returns (8 dp)."""
    return (
        groups.where(F.col("flag") == 1)
        .groupBy(*SERIES, "streak_group")
        .agg(
            F.count(F.lit(1)).alias("consecutive_days"),
            F.min("timestamp").alias("streak_start"),
            F.max("timestamp").alias("streak_end"),
            F.sum("return").alias("_total"),
        )
        .select(*SERIES, "streak_group", "consecutive_days", "streak_start", "streak_end",
                round_half_away("_total", 8).alias("total_return_during_streak"))
    )


def streak_summary(runs: DataFrame, ts: DataFrame) -> DataFrame:
    """Longest run and lowest run total per series with at least one run."""
    per_series = runs.groupBy(*SERIES).agg(
        F.max("consecutive_days").alias("longest_loss_streak_days"),
        F.min("total_return_during_streak").alias("worst_streak_cumulative_return"),
    )
    symbols = ts.groupBy(*SERIES).agg(newest_symbol())
    return per_series.join(symbols, SERIES).select(
        *SERIES, "symbol", "longest_loss_streak_days", "worst_streak_cumulative_return")
