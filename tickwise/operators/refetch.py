"""Which requests would fill the gaps of tracked series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import instant_day, instant_to_utc_ntz

SERIES = ["coin_id", "vs_currency"]


def refetch_plan(entries: DataFrame, coins: DataFrame, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One request for every series of ``entries`` that lacks a priced day.

    ``entries`` has ``track_id`` and ``history_days`` of each tracked series,
    ``history`` its rows as known at ``as_of``. A day is expected if its
    midnight lies in the trailing ``history_days`` and the asset was listed on
    it; assets that ``coins`` lacks cannot be fetched. ``request_days`` reaches
    back from ``as_of`` to the first missing day. Days are compared inside one
    row per series, which holds at most ``history_days`` of them.
    """
    end = instant_to_utc_ntz(F.lit(as_of))
    first = F.greatest(F.date_add(F.to_date(F.timestamp_add("DAY", -F.col("history_days"), end)), 1), instant_day("listed_at"))
    last = F.least(F.to_date(end), instant_day("delisted_at"))
    expected = (entries.join(coins.select("coin_id", "listed_at", "delisted_at"), "coin_id")
                .select(*SERIES, "track_id", first.alias("first"), last.alias("last")).where("first <= last"))
    day = F.to_date("timestamp")
    priced = (history.where((F.col("timestamp") <= end) & F.col("price").isNotNull()).select(*SERIES, day.alias("day"))
              .join(expected.select(*SERIES, "first", "last"), SERIES).where("day between first and last")
              .groupBy(*SERIES).agg(F.collect_set("day").alias("priced")))
    days = F.sequence("first", "last")
    missing = F.when(F.col("priced").isNull(), days).otherwise(F.array_except(days, "priced"))
    rows = expected.join(priced, SERIES, "left").select(*SERIES, "track_id", F.size(days).cast("long").alias("n_expected"), missing.alias("missing"))
    return rows.where(F.size("missing") > 0).select(
        *SERIES, "track_id", "n_expected", F.size("missing").cast("long").alias("n_missing"),
        F.array_min("missing").alias("first_missing"), F.array_max("missing").alias("last_missing"),
        F.greatest(F.lit(1), F.datediff(F.to_date(end), F.array_min("missing"))).alias("request_days"))
