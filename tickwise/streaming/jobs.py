"""Structured Streaming versions of the incremental jobs.

Landing files are read with ``readStream`` from a folder (or glob) of Parquet
files. Every job writes through ``foreachBatch`` into stored Parquet tables
that are partitioned by coarse keys, and each micro-batch only rewrites the
partitions it touches:

* ``response_ingest`` appends the batch's parsed rows and quarantined
  responses under ``batch_id=<id>``; a replayed batch overwrites its own
  folder, so restarts neither lose nor repeat responses.
* ``history_upsert`` merges the batch into the current-history table: the
  touched (month, bucket of series and day) partitions are re-resolved
  together with the new rows, newest ``(loaded_at, load_id)`` winning. Late and revised rows
  need no watermark, and replays are idempotent because the merge is.
* ``latest_snapshot`` runs that merge, then recomputes the stored
  time-series rows of each touched series from the earliest instant the
  batch touched, carrying fill price, wealth and peak from the stored row
  before it and reading the preceding rows as a halo; a late row thus
  revises every later metric of its series without recomputing the rest.
* ``momentum_alerts`` does the same for labels: it keeps, per row, the
  position, price, label and last label so far, and relabels a touched
  series from its earliest touched instant using the seven rows before it.
* ``daily_ohlc`` recomputes the bars of the touched partitions from the stored
  current history and replaces them.
* ``fetch_failure_counts`` is a stateful windowed aggregation (one-hour
  tumbling windows on ``requested_at``, no watermark so nothing is dropped
  for lateness) whose updated rows replace their keys in the count table.

Each query keeps its progress in a checkpoint folder under the shared
checkpoint directory; restarting with the same folder resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.columns import instant_to_utc_ntz
from tickwise.operators import daily, ingest, snapshot
from tickwise.operators.analytics import lagged_price, momentum_change, momentum_label, momentum_signal
from tickwise.operators.history import CURRENT_COLUMNS, current_history
from tickwise.operators.metrics import TIMESERIES_COLUMNS, series_metrics
from tickwise.operators.windows import HALO, SeriesChunks
from tickwise.session import chunk_rows
from tickwise.sources import tables
from tickwise.sources.payload import classify
from tickwise.sources.sinks import PartitionedTable, month_bucket_columns

PARTS = ["_month", "_bucket"]
SERIES = ["coin_id", "vs_currency"]


def buckets(spark: SparkSession) -> int:
    """Hash buckets per month of the stored tables (``spark.tickwise.streamBuckets``,
    default 16). Size it so a (month, bucket) partition stays a few GB; it must
    not change during the life of a stream's tables."""
    return int(spark.conf.get("spark.tickwise.streamBuckets", "16"))


def landing_stream(spark: SparkSession, pattern: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of a landing table's Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(tables.SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
           output_mode: str = "append") -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- response ingest

def response_ingest(spark: SparkSession, source: str, tracked: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Parse responses as they land; append rows and quarantine per batch."""
    tracked = tracked.select("track_id", "symbol", "active")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        rows = ingest.market_chart_ingest(df, tracked).withColumn("batch_id", F.lit(batch_id))
        bad = ingest.response_quarantine(df).withColumn("batch_id", F.lit(batch_id))
        for name, part in (("rows", rows), ("quarantine", bad)):
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/{name}"))
        df.unpersist()

    return _start(landing_stream(spark, source, "chart_responses", max_files), batch, checkpoint, available_now)


INGEST_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("coin_id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("vs_currency", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def read_ingested(spark: SparkSession, out: str, name: str = "rows") -> DataFrame:
    schema = INGEST_SCHEMA if name == "rows" else QUARANTINE_SCHEMA
    table = PartitionedTable(f"{out}/{name}", schema, ["batch_id"])
    return table.read(spark).drop("batch_id")


# ---------------------------------------------------------------- current history

def current_table(out: str) -> PartitionedTable:
    schema = T.StructType([
        *[f for f in tables.MARKET_HISTORY.fields if f.name in CURRENT_COLUMNS],
        T.StructField("_month", T.StringType()), T.StructField("_bucket", T.IntegerType()),
    ])
    order = {c: i for i, c in enumerate(CURRENT_COLUMNS)}
    schema = T.StructType(sorted(schema.fields[:-2], key=lambda f: order[f.name]) + schema.fields[-2:])
    return PartitionedTable(f"{out}/current", schema, PARTS)


def _current_parts(df: DataFrame) -> DataFrame:
    """Current-history partitions: month, and a bucket of series and day, so a
    long series spreads over every bucket of a month."""
    return month_bucket_columns(df, key=SERIES, by_day=True, buckets=buckets(df.sparkSession))


def merge_history(batch: DataFrame, table: PartitionedTable) -> DataFrame:
    """Merge a batch of history rows into the stored current table and
    return the partitions it rewrote.

    One shuffle deals the rows by partition, which serves both their
    resolution and the files written.
    """
    spark = batch.sparkSession
    columns = [*[f.name for f in tables.MARKET_HISTORY.fields], *PARTS]
    rows = _current_parts(batch).select(*columns)
    touched = rows.select(*PARTS).distinct()
    if table.exists(spark):
        rows = rows.unionByName(table.read(spark).join(F.broadcast(touched), PARTS, "left_semi").select(*columns))
    table.replace_partitions(current_history(rows.repartition(*PARTS), within=PARTS), clustered=True)
    return touched


def history_upsert(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                   max_files: int | None = None) -> StreamingQuery:
    table = current_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_history(df, table)

    return _start(landing_stream(spark, source, "market_history", max_files), batch, checkpoint, available_now)


def read_current(spark: SparkSession, out: str) -> DataFrame:
    return current_table(out).read(spark).select(*CURRENT_COLUMNS)


def _replace_keys(spark: SparkSession, table: PartitionedTable, new_rows: DataFrame, keys: list[str], parts: list[str]) -> None:
    """Replace every row of ``table`` whose ``keys`` occur in ``new_rows``."""
    if not table.exists(spark):
        table.replace_partitions(new_rows)
        return
    new_rows = new_rows.persist()
    touched = new_rows.select(*parts).distinct()
    old = table.read(spark).join(F.broadcast(touched), parts, "left_semi")
    keep = old.join(new_rows.select(*keys).distinct(), keys, "left_anti")
    table.replace_partitions(keep.unionByName(new_rows.select(*keep.columns)))
    new_rows.unpersist()


# ---------------------------------------------------------------- latest snapshot

def snapshot_table(out: str) -> PartitionedTable:
    fields = [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("coin_id", T.StringType()),
              T.StructField("symbol", T.StringType()), T.StructField("vs_currency", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in snapshot.SNAPSHOT_COLUMNS[4:]]
    return PartitionedTable(f"{out}/snapshot", T.StructType([*fields, T.StructField("_bucket", T.IntegerType())]), ["_bucket"])


def timeseries_store(out: str) -> PartitionedTable:
    """The stored time-series table."""
    fields = [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("coin_id", T.StringType()),
              T.StructField("symbol", T.StringType()), T.StructField("vs_currency", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in TIMESERIES_COLUMNS[4:]]
    fields += [T.StructField("_month", T.StringType()), T.StructField("_bucket", T.IntegerType())]
    return PartitionedTable(f"{out}/timeseries", T.StructType(fields), PARTS)


def extend_timeseries(spark: SparkSession, batch: DataFrame, current: PartitionedTable, store: PartitionedTable) -> None:
    """Recompute the stored time-series rows of each touched series from the
    earliest instant the batch touched."""
    rows, prior = current.read(spark), None
    if store.exists(spark):
        starts = batch.groupBy(*SERIES).agg(F.min("timestamp").alias("_t0"))
        prior = store.read(spark).join(starts, SERIES).where(F.col("timestamp") < F.col("_t0")).drop("_t0", *PARTS)
        rows = rows.join(starts, SERIES).where(F.col("timestamp") >= F.col("_t0"))
    prices = rows.select("timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume")
    fresh = _current_parts(series_metrics(prices, target_rows=chunk_rows(spark), before=prior))
    _replace_keys(spark, store, fresh, [*SERIES, "timestamp"], PARTS)


def latest_snapshot(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                    max_files: int | None = None) -> StreamingQuery:
    """Keep the snapshot current. Each batch recomputes the time-series rows
    of a touched series only from the earliest instant it touched, carrying
    state from the stored row before it; the snapshot row of that series is
    then its newest stored row."""
    current, store, snap = current_table(out), timeseries_store(out), snapshot_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_history(df, current)
        extend_timeseries(spark, df, current, store)
        touched = store.read(spark).join(df.select(*SERIES).distinct(), SERIES, "left_semi")
        newest = snapshot.latest_snapshot(touched.select(*TIMESERIES_COLUMNS))
        newest = month_bucket_columns(newest, key=SERIES, buckets=buckets(spark)).drop("_month")
        _replace_keys(spark, snap, newest, SERIES, ["_bucket"])

    return _start(landing_stream(spark, source, "market_history", max_files), batch, checkpoint, available_now)


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return snapshot_table(out).read(spark).select(*snapshot.SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- daily bars

OHLC_COLUMNS = ["coin_id", "vs_currency", "day", "symbol", "open", "high", "low", "close", "volume", "market_cap", "n_points"]


def ohlc_table(out: str) -> PartitionedTable:
    fields = [T.StructField("coin_id", T.StringType()), T.StructField("vs_currency", T.StringType()),
              T.StructField("day", T.DateType()), T.StructField("symbol", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", "market_cap")]
    fields += [T.StructField("n_points", T.LongType()), T.StructField("_month", T.StringType()),
               T.StructField("_bucket", T.IntegerType())]
    return PartitionedTable(f"{out}/daily_ohlc", T.StructType(fields), PARTS)


def daily_ohlc(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
               max_files: int | None = None) -> StreamingQuery:
    """Keep the bars current. They are partitioned like the current history,
    where a series' day lies in one partition, so the bars of the partitions
    that a batch touched are computed from those alone and replaced whole."""
    current, bars = current_table(out), ohlc_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = merge_history(df, current)
        rows = current.read(spark).join(F.broadcast(touched), PARTS, "left_semi")
        rows = rows.select(*SERIES, "timestamp", "symbol", "price", "volume", "market_cap", *PARTS)
        bars.replace_partitions(daily.daily_ohlc(rows.repartition(*PARTS), within=PARTS), clustered=True)

    return _start(landing_stream(spark, source, "market_history", max_files), batch, checkpoint, available_now)


def read_ohlc(spark: SparkSession, out: str) -> DataFrame:
    return ohlc_table(out).read(spark).select(*OHLC_COLUMNS)


# ---------------------------------------------------------------- momentum alerts

ALERT_COLUMNS = ["coin_id", "vs_currency", "timestamp", "momentum_signal", "previous_signal"]


def momentum_alerts_of(current_rows: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Rows whose momentum label differs from the series' previous labelled row."""
    kwargs = {"target_rows": target_rows} if target_rows else {}
    labels = momentum_signal(lagged_price(current_rows, 7, **kwargs))
    layout = SeriesChunks(labels.select(*SERIES, "timestamp", "momentum_signal"), SERIES, "timestamp", **kwargs)
    framed = layout.with_lookback(layout.rows, 1)
    prev = F.lag("momentum_signal").over(layout.window())
    return (
        framed.withColumn("previous_signal", prev)
        .where(~F.col(HALO) & (F.col("previous_signal").isNull() | (F.col("previous_signal") != F.col("momentum_signal"))))
        .select(*ALERT_COLUMNS)
    )


def alerts_table(out: str) -> PartitionedTable:
    fields = [T.StructField("coin_id", T.StringType()), T.StructField("vs_currency", T.StringType()),
              T.StructField("timestamp", T.TimestampNTZType()), T.StructField("momentum_signal", T.StringType()),
              T.StructField("previous_signal", T.StringType()), T.StructField("_bucket", T.IntegerType())]
    return PartitionedTable(f"{out}/momentum_alerts", T.StructType(fields), ["_bucket"])


def label_state_table(out: str) -> PartitionedTable:
    """Per current row: its position, price, momentum label and the last label
    at or before it, which is all a later batch needs to continue the series."""
    fields = [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("coin_id", T.StringType()),
              T.StructField("vs_currency", T.StringType()), T.StructField("_row", T.LongType()),
              T.StructField("price", T.DoubleType()), T.StructField("momentum_signal", T.StringType()),
              T.StructField("_last_label", T.StringType()), T.StructField("_month", T.StringType()),
              T.StructField("_bucket", T.IntegerType())]
    return PartitionedTable(f"{out}/label_state", T.StructType(fields), PARTS)


def extend_labels(prior: DataFrame, tail: DataFrame, lag: int = 7) -> tuple[DataFrame, DataFrame]:
    """Labels and alerts of ``tail`` rows (current rows from an instant on)
    given the stored label state ``prior`` of the rows before them.

    Returns the new state rows and the alert rows among them.
    """
    anchor = prior.groupBy(*SERIES).agg(F.max_by(F.struct("_row", "_last_label"), "timestamp").alias("_a")).select(
        *SERIES, F.col("_a._row").alias("_in_row"), F.col("_a._last_label").alias("_in_label"))
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    base = tail.join(anchor, SERIES, "left").withColumn(
        "_row", F.coalesce(F.col("_in_row") + 1, F.lit(0)) + F.row_number().over(w) - 1).withColumn("_halo", F.lit(False))
    halo = (
        prior.join(anchor.select(*SERIES, "_in_row"), SERIES)
        .where(F.col("_row") > F.col("_in_row") - lag)
        .join(tail.select(*SERIES).distinct(), SERIES, "left_semi")
        .select(*SERIES, "timestamp", "_row", "price", F.lit(None).cast("long").alias("_in_row"),
                F.lit(None).cast("string").alias("_in_label"), F.lit(True).alias("_halo"))
    )
    cols = [*SERIES, "timestamp", "_row", "price", "_in_row", "_in_label", "_halo"]
    framed = base.select(*cols).unionByName(halo.select(*cols))
    lagged = framed.withColumn("price_lagged", F.lag("price", lag).over(w)).where(~F.col("_halo"))
    x = momentum_change(F.col("price"), F.col("price_lagged"))
    label = F.when(F.col("price_lagged").isNotNull(), momentum_label(x))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    state = (
        lagged.withColumn("momentum_signal", label)
        .withColumn("_last_label", F.coalesce(F.last("momentum_signal", ignorenulls=True).over(upto), F.col("_in_label")))
        .withColumn("previous_signal", F.coalesce(F.lag("_last_label").over(w), F.when(
            F.row_number().over(w) == 1, F.col("_in_label"))))
    )
    alerts = state.where(F.col("momentum_signal").isNotNull() & (
        F.col("previous_signal").isNull() | (F.col("previous_signal") != F.col("momentum_signal")))).select(*ALERT_COLUMNS)
    return state.select("timestamp", *SERIES, "_row", "price", "momentum_signal", "_last_label"), alerts


def momentum_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                    max_files: int | None = None) -> StreamingQuery:
    """Keep the alert table current. Each batch relabels a touched series only
    from the earliest instant it touched, reading the seven stored rows before
    it and the last label, and replaces that series' alerts from there on."""
    current, state_table, alerts = current_table(out), label_state_table(out), alerts_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        merge_history(df, current)
        starts = df.groupBy(*SERIES).agg(F.min("timestamp").alias("_t0"))
        prior = state_table.read(spark).join(starts, SERIES).where(F.col("timestamp") < F.col("_t0")).drop("_t0", *PARTS)
        tail = (current.read(spark).join(starts, SERIES).where(F.col("timestamp") >= F.col("_t0"))
                .select("timestamp", *SERIES, "price"))
        state, fresh = extend_labels(prior, tail)
        state = _current_parts(state).persist()
        _replace_keys(spark, state_table, state, [*SERIES, "timestamp"], PARTS)
        # Alerts of touched series from their first touched instant on are replaced.
        marked = month_bucket_columns(starts, ts="_t0", key=SERIES, buckets=buckets(spark)).select(*SERIES, "_t0", "_bucket")
        old = alerts.read(spark).join(F.broadcast(marked.select("_bucket").distinct()), "_bucket", "left_semi")
        keep = old.join(marked.select(*SERIES, "_t0"), SERIES, "left").where(
            F.col("_t0").isNull() | (F.col("timestamp") < F.col("_t0"))).drop("_t0")
        new = month_bucket_columns(fresh, key=SERIES, buckets=buckets(spark)).drop("_month")
        alerts.replace_partitions(keep.unionByName(new.select(*keep.columns)))
        state.unpersist()
        df.unpersist()

    return _start(landing_stream(spark, source, "market_history", max_files), batch, checkpoint, available_now)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return alerts_table(out).read(spark).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- fetch failure counts

def failure_counts_table(out: str) -> PartitionedTable:
    fields = [T.StructField("coin_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
              T.StructField("window_end", T.TimestampType()), T.StructField("n_requests", T.LongType()),
              T.StructField("n_failed", T.LongType()), T.StructField("_month", T.StringType())]
    return PartitionedTable(f"{out}/fetch_failure_counts", T.StructType(fields), ["_month"])


def fetch_failure_counts(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    table = failure_counts_table(out)
    stream = landing_stream(spark, source, "chart_responses", max_files)
    counts = (
        classify(stream)
        .groupBy("coin_id", F.window("requested_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("reason").isNotNull()).alias("n_failed"))
        .select("coin_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "n_requests", "n_failed")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.withColumn("_month", F.date_format(instant_to_utc_ntz("window_start"), "yyyy-MM"))
        _replace_keys(spark, table, fresh, ["coin_id", "window_start"], ["_month"])

    return _start(counts, batch, checkpoint, available_now, output_mode="update")


def read_failure_counts(spark: SparkSession, out: str) -> DataFrame:
    return failure_counts_table(out).read(spark).select("coin_id", "window_start", "window_end", "n_requests", "n_failed")

