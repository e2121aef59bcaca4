"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a share of the mix by weight, and each of its documents the
same fractional number of copies. Rounding these independently would miss the
target by chance; pivotal rounding pairs two fractional documents of a source
and moves words from one to the other, at odds that keep both expectations,
until one of them is whole. The words taken from the source stay the same in
every step, so a source ends within one document of its target.

Pairs are resolved in groups of about ``GROUP`` documents, spread by a hash of
the id. Each group leaves one fractional document, and these meet in groups
again: a reduction tree that needs three levels for a hundred million
documents of one source. Every random draw is a hash of the ids involved, so a
rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

GROUP = 512
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``n_docs``, ``source_size`` and ``target`` for each source of ``sizes`` (``source``, ``size``).

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    words, and the excess is shared again until no source is above. The
    windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # In order of cap per weight, a source is full if its cap is below its share of what the full ones before it leave.
    cap, everywhere = F.col("source_size") * F.lit(most), Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) * F.lit(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rate = left / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = weighed.withColumn("rate", rate).withColumn("full", cap <= F.col("weight") * F.col("rate"))
    open_rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(everywhere)
    return ranked.select("source", "n_docs", "source_size",
                         F.when(F.col("full"), cap).otherwise(F.col("weight") * open_rate).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every document.

    A null text has no words. Documents without words draw their copies alone,
    as they move no words. Rows that repeat a ``doc_id`` are documents of their own.
    """
    sizes = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = materialize(source_targets(sizes.select("source", "size"), weights, share, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(F.lit(1.0))
    s, t = sizes.alias("s"), targets.alias("t")
    shared = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "s.source", "size", "source_size", "target", "n_docs", F.floor(ratio).cast("long").alias("whole"), (ratio - F.floor(ratio)).alias("p"))
    alone = (F.col("size") == 0) | (F.col("p") == 0)
    drawn = shared.where(alone).withColumn("p", (_uniform(F.col("doc_id"), F.lit(seed)) < F.col("p")).cast("double"))
    settled = [drawn.select("doc_id", "source", "size", "whole", "p")]
    level = shared.where(~alone).select("doc_id", "source", "size", "whole", "p", F.ceil(F.col("n_docs") / GROUP).alias("groups"))
    step = 0
    while True:
        step += 1
        rounded = materialize(_round_groups(level, seed + step), "rounded")
        settled.append(rounded.where(~F.col("open")).select("doc_id", "source", "size", "whole", "p"))
        level = rounded.where("open").select("doc_id", "source", "size", "whole", "p", F.ceil(F.col("groups") / GROUP).alias("groups"), F.col("groups").alias("were"))
        if (level.agg(F.max("were")).first()[0] or 1) == 1:
            break
        level = level.drop("were")
    last = level.withColumn("p", (_uniform(F.col("doc_id"), F.lit(seed)) < F.col("p")).cast("double"))
    settled.append(last.select("doc_id", "source", "size", "whole", "p"))
    rows = settled[0]
    for part in settled[1:]:
        rows = rows.unionByName(part)
    r = rows.alias("r")
    return r.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "r.source", "size", "source_size", "target", (F.col("whole") + F.col("p").cast("long")).alias("copies"))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name ``value`` inside one expression, so that it is computed once."""
    return F.transform(F.array(value), body)[0]


def _round_groups(level: DataFrame, seed: int) -> DataFrame:
    """Resolve the pairs of every group; one document of each stays ``open``."""
    def meet(state: Column, b: Column) -> Column:
        a = state["open"]
        moved = F.struct((a["size"] * a["p"]).alias("a_in"), (a["size"] * (1 - a["p"])).alias("a_out"), (b["size"] * b["p"]).alias("b_in"),
                         (b["size"] * (1 - b["p"])).alias("b_out"), _uniform(a["doc_id"], b["doc_id"], F.lit(seed)).alias("draw"))

        def settle(m: Column) -> Column:
            gain, loss = F.least(m["a_out"], m["b_in"]), F.least(m["a_in"], m["b_out"])

            def pair(whole: Column, p: float, rest: Column, words: Column) -> Column:
                return F.struct(rest.withField("p", F.least(words / rest["size"], F.lit(1.0))).alias("open"), whole.withField("p", F.lit(p)).alias("done"))

            return (F.when((m["draw"] * (gain + loss) < loss) & (m["a_out"] <= m["b_in"]), pair(a, 1.0, b, m["b_in"] - m["a_out"]))
                    .when(m["draw"] * (gain + loss) < loss, pair(b, 0.0, a, m["a_in"] + m["b_in"]))
                    .when(m["a_in"] <= m["b_out"], pair(a, 0.0, b, m["a_in"] + m["b_in"]))
                    .otherwise(pair(b, 1.0, a, m["a_in"] - m["b_out"])))

        return _let(_let(moved, settle), lambda s: F.struct(s["open"].alias("open"), F.concat(state["done"], F.array(s["done"])).alias("done")))

    member = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("at"), "doc_id", "size", "whole", "p")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(-seed)), F.col("groups"))
    grouped = (level.select("source", "groups", bucket.alias("bucket"), member.alias("m"))
               .groupBy("source", "groups", "bucket").agg(F.array_sort(F.collect_list("m")).alias("ms")))
    start = F.struct(F.col("ms")[0].alias("open"), F.slice("ms", 1, 0).alias("done"))
    folded = grouped.select("source", "groups", F.aggregate(F.slice("ms", F.lit(2), F.size("ms")), start, meet).alias("s"))
    flagged = F.concat(F.array(F.struct(F.lit(True).alias("open"), F.col("s.open").alias("m"))),
                       F.transform("s.done", lambda m: F.struct(F.lit(False).alias("open"), m.alias("m"))))
    return folded.select("source", "groups", F.explode(flagged).alias("x")).select(
        "source", "groups", "x.open", "x.m.doc_id", "x.m.size", "x.m.whole", "x.m.p")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every document's row as often as the plan takes it, with all its columns.

    Rows with equal id, source and size share the copies planned for them.
    """
    def key(size: Column) -> Column:
        return F.struct("doc_id", "source", size.alias("size"))  # equal structs may hold NULLs

    plan = mixing_plan(docs, weights, share, most).groupBy(key(F.col("size")).alias("key")).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(key(size).alias("key"), F.struct(*docs.columns).alias("row")).join(plan.where("copies > 0"), "key")
    at = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row.text")))
    copies = F.expr("at * copies div n - (at - 1) * copies div n").cast("int")
    taken = rows.withColumn("at", at).withColumn("copies", copies).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*")
