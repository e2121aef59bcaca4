"""Streaming jobs over landing files that arrive in several batches, with a restart."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tickwise.operators.history import CURRENT_COLUMNS, current_history
from tickwise.sources import tables
from tickwise.streaming import jobs


def _land(spark, small_dir, folder, n_files=4):
    """Split the history log into files by load time, as successive loads would land."""
    hist = tables.market_history(spark, small_dir)
    cuts = hist.select(F.percentile_approx("loaded_at", [0.25, 0.5, 0.75]).alias("q")).collect()[0]["q"]
    bounds = [None, *cuts, None]
    for i in range(n_files):
        part = hist
        if bounds[i] is not None:
            part = part.where(F.col("loaded_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("loaded_at") <= bounds[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"load_{i}"))
    return hist


def _sorted(df):
    return sorted(map(tuple, df.select(*CURRENT_COLUMNS).collect()), key=repr)


def test_history_upsert_stream_with_restart(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    hist = _land(spark, small_dir, landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = os.path.join(landing, "load_[01]", "*.parquet")
    jobs.history_upsert(spark, files, out, ckpt, max_files=1).awaitTermination()
    # Restart on the full landing folder: earlier files are not read again.
    jobs.history_upsert(spark, os.path.join(landing, "load_*", "*.parquet"), out, ckpt, max_files=1).awaitTermination()
    assert _sorted(jobs.read_current(spark, out)) == _sorted(current_history(hist))


def test_alerts_stream_over_several_batches(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    hist = _land(spark, small_dir, landing)
    out = os.path.join(scratch, "out")
    jobs.momentum_alerts(spark, os.path.join(landing, "load_*", "*.parquet"), out,
                         os.path.join(scratch, "ckpt"), max_files=1).awaitTermination()
    want = jobs.momentum_alerts_of(current_history(hist))
    assert sorted(map(tuple, jobs.read_alerts(spark, out).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
