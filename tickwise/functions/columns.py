"""Column expressions shared by the operators.

Every helper returns a JVM-side Column, so it stays inside whole-stage codegen.
Timestamp helpers do not depend on the session time zone: stored observation
times are UTC wall-clock values (``TIMESTAMP_NTZ``), while landing times
(``loaded_at``, ``requested_at``) are instants (``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """The Unix epoch as a wall-clock timestamp."""
    return F.expr(_EPOCH_NTZ)


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock timestamp, built from its fields so that no session zone matters."""
    t = col(c)
    seconds = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def ntz_from_micros(us: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(us), epoch_ntz())


def ntz_from_millis(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC wall clock."""
    return F.timestamp_add("MILLISECOND", col(ms), epoch_ntz())


def instant_to_utc_ntz(c: str | Column) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall clock (``TIMESTAMP_NTZ``)."""
    return ntz_from_micros(F.unix_micros(col(c)))


def utc_ntz_to_instant(c: str | Column) -> Column:
    """A UTC wall-clock timestamp read as an instant."""
    return F.timestamp_micros(ntz_micros(c))


def utc_day(c: str | Column) -> Column:
    """The UTC calendar day of a wall-clock timestamp, as a DATE."""
    return F.to_date(col(c))


def instant_day(c: str | Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.to_date(instant_to_utc_ntz(c))


def day_start(c: str | Column) -> Column:
    """Midnight of the UTC day of a wall-clock timestamp, as TIMESTAMP_NTZ."""
    return F.to_date(col(c)).cast("timestamp_ntz")


def clean_key(c: str | Column) -> Column:
    """Hand-typed identifiers: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def clean_symbol(c: str | Column) -> Column:
    """Tickers: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else, zero included, is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero, judged on the shortest decimal that names the double."""
    return F.round(finite_or_null(c), places)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``; NULL when the denominator is NULL or zero."""
    return F.when(den != 0, num / den)


def corr_of(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both are non-NULL, as an aggregate.

    NULL (never an error or NaN) when either side has zero variance or fewer
    than two pairs. Built from the mergeable ``regr_*`` aggregates.
    """
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    sxy = F.regr_sxy(col(y), col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp."""
    return ntz_from_millis(ms)


def to_naive_utc(c: str | Column) -> Column:
    """An instant as its UTC wall clock, dropping the zone."""
    return instant_to_utc_ntz(c)


def nonfinite_to_null(c: str | Column) -> Column:
    """NaN and infinities become NULL."""
    return finite_or_null(c)
