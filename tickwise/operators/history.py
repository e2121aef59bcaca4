"""Current history: one row per series instant from the append-only load log.

The log may hold the same ``(coin_id, vs_currency, timestamp)`` from several
loads (re-landings, revisions, overlapping windows) and exact copies from one
load. The current row is the one with the latest ``loaded_at``, then the
highest ``load_id``. Resolution is a single aggregation keyed by the series
instant: partial aggregation collapses copies before the shuffle, and a hot
series spreads over its many instants, so no task holds a whole series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import clean_symbol, nan_to_null
from tickwise.operators.windows import CHUNK, assign_chunks
from tickwise.session import spread

SERIES = ["coin_id", "vs_currency"]
INSTANT = ["coin_id", "vs_currency", "timestamp"]
MEASURES = ["price", "market_cap", "volume"]

CURRENT_COLUMNS = [
    "timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume", "load_id", "loaded_at",
]


def current_history(history: DataFrame, chunk_rows: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Resolve the load log to its current rows.

    NaN measures become NULL (zero stays zero); ``symbol`` is trimmed and
    upper-cased. Late and out-of-order loads count like any other. Each
    column is its own ``max_by`` over the same total order (rows that tie are
    copies), so a query that needs only some columns reads only those.

    By default the rows are shuffled by series instant. With ``chunk_rows``
    they are shuffled by series and chunk of about that many rows, and keep
    the ``CHUNK`` column: that one shuffle (and its sort) also serves the
    per-series windows that follow. ``within`` names columns that follow from
    the instant; they are kept, and rows already dealt by them do not move.
    """
    version, keys = F.struct("loaded_at", "load_id"), [*INSTANT, *within]
    if chunk_rows:
        history = spread(assign_chunks(history, SERIES, "timestamp", chunk_rows), *SERIES, CHUNK)
        keys = [*SERIES, CHUNK, "timestamp", *within]  # in the order of the windows, which then need no sort of their own
    return (
        history.groupBy(*keys)
        .agg(
            F.max_by("symbol", version).alias("_symbol"),
            *[F.max_by(m, version).alias(f"_{m}") for m in MEASURES],
            F.max(version).alias("_v"),
        )
        .select(
            "timestamp", "coin_id", clean_symbol("_symbol").alias("symbol"), "vs_currency",
            *[nan_to_null(f"_{m}").alias(m) for m in MEASURES],
            F.col("_v.load_id").alias("load_id"), F.col("_v.loaded_at").alias("loaded_at"), *within, *([CHUNK] if chunk_rows else []),
        )
    )


def history_as_of(history: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The current history as it was known at ``as_of`` (an instant).

    Only rows with ``loaded_at <= as_of`` take part, so later revisions and
    late rows are invisible. The filter reaches the Parquet scan.
    """
    return current_history(history.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


def parse_instant(value: dt.datetime | str) -> dt.datetime:
    """A UTC instant from a datetime or an ISO string (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


UPSERT_COLUMNS = [
    "timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume", "source", "version_at",
]


def history_candidates(current: DataFrame) -> DataFrame:
    """Current history rows as merge candidates (version = load time)."""
    return current.select(
        "timestamp", "coin_id", "symbol", "vs_currency", *MEASURES,
        F.lit("history").alias("source"), F.col("loaded_at").alias("version_at"), F.col("load_id").alias("_id"),
    )


def response_candidates(ingested: DataFrame, responses: DataFrame) -> DataFrame:
    """Ingested response rows as merge candidates (version = request time)."""
    times = responses.select("response_id", "requested_at")
    return ingested.join(times, "response_id").select(
        "timestamp", "coin_id", "symbol", "vs_currency", *MEASURES,
        F.lit("response").alias("source"), F.col("requested_at").alias("version_at"), F.col("response_id").alias("_id"),
    )


def _lower_first(c: str):
    return [F.col(c).isNotNull(), -F.coalesce(F.col(c), F.lit(0.0))]


def upsert(candidates: DataFrame) -> DataFrame:
    """Keep the newest candidate of every series instant.

    Newest means latest ``version_at``; ties go to a response over a history
    row, then to the higher id, then to the lower price, market cap and
    volume (NULLs last). The order is total, so merging the same inputs again
    or in another order gives the same table.
    """
    rank = F.struct(
        "version_at", (F.col("source") == "response").alias("_resp"), "_id",
        *[x for m in MEASURES for x in _lower_first(m)],
    )
    row = F.struct(*[c for c in UPSERT_COLUMNS if c not in INSTANT])
    return (
        candidates.groupBy(*INSTANT)
        .agg(F.max_by(row, rank).alias("_r"))
        .select("timestamp", "coin_id", "_r.symbol", "vs_currency", *[f"_r.{m}" for m in MEASURES], "_r.source", "_r.version_at")
    )


def stored_candidates(stored: DataFrame) -> DataFrame:
    """Rows of a previously merged table as candidates again, so a merge can be
    applied on top of its own output. Their id is unknown and ranks lowest."""
    return stored.select(*UPSERT_COLUMNS, F.lit(None).cast("long").alias("_id"))


VERSION_COLUMNS = [*INSTANT, "version_no", "symbol", *MEASURES, "valid_from", "valid_to"]


def history_versions(history: DataFrame) -> DataFrame:
    """Every version of every series instant with the period in which it was current.

    A version lasts from ``valid_from`` until before ``valid_to`` (NULL: still
    current). Successive loads with equal values are one version. One shuffle
    by series instant serves the loads' resolution and the windows, which run
    over the loads of one instant.
    """
    values = ["symbol", *MEASURES]
    loads = (
        history.repartition(*INSTANT).groupBy(*INSTANT, "loaded_at")
        .agg(F.max_by(F.struct(*values), "load_id").alias("_v"))
        .select(*INSTANT, "loaded_at", F.struct(clean_symbol("_v.symbol").alias("symbol"), *[nan_to_null(f"_v.{m}").alias(m) for m in MEASURES]).alias("_v"))
    )
    w = Window.partitionBy(*INSTANT).orderBy("loaded_at")
    changed = loads.withColumn("_same", F.lag("_v").over(w).eqNullSafe(F.col("_v"))).where(~F.col("_same"))
    return changed.select(
        *INSTANT, F.row_number().over(w).alias("version_no"), "_v.*", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"),
    ).select(*VERSION_COLUMNS)
