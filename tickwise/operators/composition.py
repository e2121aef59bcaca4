"""What the market is made of: sectors, listings and token supply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import instant_day, utc_day


def _quarter(day: str | Column) -> Column:
    return F.trunc(day, "quarter")


def sector_attribution(bars: DataFrame, coins: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Each month's market return by sector: weight, return and contribution.

    A series takes part in a month if it ended the month before with a close
    and a market cap, and has a close in the month. Its weight is that cap.
    Assets without a category, or unknown to ``coins``, are sector ``unknown``.
    """
    priced = bars.where((F.col("vs_currency") == vs_currency) & (F.col("close") > 0))
    start = F.when(F.col("market_cap") > 0, F.col("day"))
    ends = priced.groupBy("coin_id", F.trunc("day", "month").alias("month")).agg(
        F.max_by("close", "day").alias("end"), F.max_by(F.struct("close", "market_cap"), start).alias("start"))
    w = Window.partitionBy("coin_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    held = (ends.withColumn("from", F.when(follows, F.lag("start").over(w))).where(F.col("from").isNotNull())
            .select("coin_id", "month", F.col("from.market_cap").alias("cap"), (F.col("end") / F.col("from.close") - 1).alias("r")))
    sectors = (held.join(coins.select("coin_id", "category"), "coin_id", "left")
               .groupBy("month", F.coalesce("category", F.lit("unknown")).alias("sector"))
               .agg(F.count(F.lit(1)).alias("n_assets"), F.sum("cap").alias("cap"), F.sum(F.col("cap") * F.col("r")).alias("gain")))
    whole = Window.partitionBy("month")  # one row for each sector
    total = F.sum("cap").over(whole)
    return sectors.select("month", "sector", "n_assets", (F.col("cap") / total).alias("weight"), (F.col("gain") / F.col("cap")).alias("sector_return"),
                          (F.col("gain") / total).alias("contribution"), (F.sum("gain").over(whole) / total).alias("market_return"))


def listing_cohorts(bars: DataFrame, coins: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Growth since the first close, by quarter of listing, over all assets and over those still trading.

    Only assets listed on or after the first day of the data count, as earlier
    listings lack their first prices. An asset that vanished keeps its last
    close, so it stays in ``n_assets`` and ``all_growth``.
    """
    closes = bars.where((F.col("vs_currency") == vs_currency) & (F.col("close") > 0))
    begin, end = closes.agg(F.min("day")).scalar(), closes.agg(_quarter(F.max("day"))).scalar()
    quarters = closes.groupBy("coin_id", _quarter("day").alias("traded")).agg(F.max_by("close", "day").alias("last"), F.min_by("close", "day").alias("first"))
    listed = coins.select("coin_id", instant_day("listed_at").alias("listed")).where(F.col("listed") >= begin)
    w = Window.partitionBy("coin_id").orderBy("traded")
    # A quarter's last close stands until the quarter before the next one with a close.
    until = F.coalesce(F.add_months(F.lead("traded").over(w), -3), end)
    stands = quarters.select("coin_id", "traded", (F.col("last") / F.first("first").over(w)).alias("growth"), until.alias("until"))
    rows = (stands.join(listed, "coin_id").withColumn("cohort", _quarter("listed"))
            .withColumn("quarter", F.explode(F.expr("sequence(traded, until, interval 3 months)"))).where("quarter >= cohort"))
    trading = F.col("quarter") == F.col("traded")
    age = (F.months_between("quarter", "cohort") / 3).cast("int")
    return rows.groupBy("cohort", "quarter").agg(
        F.count(F.lit(1)).alias("n_assets"), F.count_if(trading).alias("n_trading"),
        F.avg("growth").alias("all_growth"), F.avg(F.when(trading, F.col("growth"))).alias("trading_growth"),
    ).select("cohort", "quarter", age.alias("age_quarters"), "n_assets", "n_trading", "all_growth", "trading_growth")


def supply_dilution(current: DataFrame, coins: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Monthly growth of market cap, split into price and circulating supply, in natural logarithms.

    ``issued_share`` compares the implied supply with the maximum one. Above 1
    one of the two cannot be right.
    """
    priced = current.where((F.col("vs_currency") == vs_currency) & (F.col("price") > 0) & (F.col("market_cap") > 0))
    months = (priced.groupBy("coin_id", F.trunc(utc_day("timestamp"), "month").alias("month"))
              .agg(F.max_by(F.struct("price", "market_cap"), "timestamp").alias("m")).select("coin_id", "month", "m.*")
              .withColumn("supply", F.col("market_cap") / F.col("price")))
    w = Window.partitionBy("coin_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    grown = [F.when(follows, F.log(F.col(c) / F.lag(c).over(w))).alias(name)
             for c, name in (("market_cap", "cap_growth"), ("price", "price_growth"), ("supply", "supply_growth"))]
    most = F.nanvl("max_supply", F.lit(0.0))
    limits = coins.select("coin_id", F.when(most > 0, most).alias("most"))
    return (months.select("coin_id", "month", "supply", *grown).join(limits, "coin_id", "left")
            .withColumn("issued_share", F.col("supply") / F.col("most")).drop("most"))
