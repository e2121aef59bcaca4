"""Provider market-chart payloads: declared schema, classification, points.

A good body is a JSON object with three lists, ``prices``, ``market_caps``
and ``total_volumes``, of ``[epoch_ms, value]`` elements. Bodies are parsed
once with ``from_json`` against a declared schema whose list elements stay
raw JSON text, so one malformed element never voids the whole list. Element
rules, all JVM-side:

* a point needs an unquoted integer first item (others are skipped);
* its value is a JSON number or a string that reads fully as a finite
  number; NULL, NaN, infinities and other text become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import finite_or_null

LISTS = ("prices", "market_caps", "total_volumes")
MEASURE_OF = {"prices": "price", "market_caps": "market_cap", "total_volumes": "volume"}

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(T.StringType())) for name in LISTS])

_STRICT = {"allowSingleQuotes": "false"}

# Quarantine reasons, in the order they are tested.
REASONS = ("http_error", "no_body", "bad_json", "missing_list", "empty")

_FIRST_INT = r"^\[\s*(-?[0-9]+)\s*[,\]]"
_SECOND = r"^\[[^,]*,(.*)\]$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_body(body: Column) -> Column:
    """The body as a struct of three lists of raw element text; NULL unless it is one JSON object and nothing else."""
    whole = F.from_json(_alone(body), T.ArrayType(PAYLOAD_SCHEMA), _STRICT)
    return F.when(F.size(whole) == 1, whole[0])


def _alone(body: Column) -> Column:
    """The body as the only element of an array, so that text after it is an error and not ignored."""
    return F.concat(F.lit("["), body, F.lit("]"))


def _is_object(body: Column) -> Column:
    whole = F.from_json(_alone(body), "array<map<string,string>>", _STRICT)
    return F.coalesce(F.size(whole) == 1, F.lit(False)) & F.get(whole, F.lit(0)).isNotNull()


def reason(status_code: Column, body: Column, payload: Column) -> Column:
    """The first quarantine reason that applies, or NULL for a usable response."""
    lists = [payload[name] for name in LISTS]
    all_absent = lists[0].isNull() & lists[1].isNull() & lists[2].isNull()
    any_absent = lists[0].isNull() | lists[1].isNull() | lists[2].isNull()
    all_empty = (F.size(lists[0]) == 0) & (F.size(lists[1]) == 0) & (F.size(lists[2]) == 0)
    return (
        F.when(status_code != 200, F.lit("http_error"))
        .when(body.isNull(), F.lit("no_body"))
        .when(all_absent & ~_is_object(body), F.lit("bad_json"))
        .when(any_absent, F.lit("missing_list"))
        .when(all_empty, F.lit("empty"))
    )


def _value(text: Column) -> Column:
    text = F.trim(text)
    quoted = text.startswith('"') & text.endswith('"')
    unquoted = F.regexp_extract(text, r'^"(.*)"$', 1)
    number = F.when(quoted, F.when(unquoted.rlike(_NUMBER), unquoted.try_cast("double"))).otherwise(text.try_cast("double"))
    return finite_or_null(number)


def point_ms(element: Column) -> Column:
    """The epoch_ms of a raw ``[epoch_ms, value]`` element; NULL unless an unquoted integer."""
    return F.regexp_extract(element, _FIRST_INT, 1).try_cast("bigint")


def point_value(element: Column) -> Column:
    """The value of a raw element as a finite double, else NULL."""
    return _value(F.regexp_extract(element, _SECOND, 1))


def classify(responses: DataFrame) -> DataFrame:
    """Responses with their parsed payload (``_payload``) and ``reason``.

    The payload comes out of a generator, so that conditions on it read the
    parsed value; a plain column would be parsed again for each of them.
    """
    return responses.select("*", F.explode(F.array(parse_body(F.col("body")))).alias("_payload")).withColumn(
        "reason", reason(F.col("status_code"), F.col("body"), F.col("_payload")))


def tagged_points(usable: DataFrame, keep: list[str]) -> DataFrame:
    """One row per valid point of a usable response: ``keep`` columns, ``list``
    (0 prices, 1 market caps, 2 volumes), ``pos`` (position in the list),
    ``ms`` and ``value``.

    The lists are exploded with generators and each element is parsed by
    plain column expressions, which whole-stage codegen compiles.
    """
    lists = F.array(*[F.struct(F.lit(i).alias("list"), F.col("_payload")[name].alias("items"))
                      for i, name in enumerate(LISTS)])
    elements = (
        usable.select(*keep, F.inline(lists))
        .select(*keep, "list", F.posexplode("items").alias("pos", "_raw"))
    )
    return (
        elements.select(*keep, "list", "pos", point_ms(F.col("_raw")).alias("ms"), point_value(F.col("_raw")).alias("value"))
        .where(F.col("ms").isNotNull())
    )


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Make ``cols`` doubles: unparsable text, NaN and infinities become NULL."""
    return df.select(*[finite_or_null(F.col(c).try_cast("double")).alias(c) if c in cols else F.col(c) for c in df.columns])


def scan_market_chart(spark, path: str, coin_ids: list[str] | None = None, vs_currency: str | None = None,
                      days: int | None = None, as_of=None) -> DataFrame:
    """Landed payload files, one JSON object per file, in folders
    ``vs_currency=<code>/coin_id=<id>/``; the folder names become columns, so
    asking for some coins or one currency prunes folders before reading.

    Returns ``coin_id``, ``vs_currency`` and the three lists as raw element
    text (the same shape ``classify`` gives), plus ``_file``. With ``days``,
    each list keeps the points of the trailing ``days`` up to ``as_of``
    (default: the payload's newest point). A malformed file fails the scan.
    """
    df = (spark.read.schema(T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("vs_currency", T.StringType()),
                                          T.StructField("coin_id", T.StringType())]))
          .option("multiLine", "true").option("mode", "FAILFAST").json(path))
    if coin_ids is not None:
        df = df.where(F.col("coin_id").isin(list(coin_ids)))
    if vs_currency is not None:
        df = df.where(F.col("vs_currency") == vs_currency)
    missing = F.lit(False)
    for name in LISTS:
        missing = missing | F.col(name).isNull()
    # A payload without all three lists fails the scan, like a broken file.
    df = df.where(F.when(missing, F.raise_error(F.lit("payload lacks a price, market cap or volume list"))).isNull())
    payload = F.struct(*[F.col(n).alias(n) for n in LISTS])
    out = df.select("coin_id", "vs_currency", payload.alias("_payload"), F.input_file_name().alias("_file"))
    if days is not None:
        newest = F.array_max(F.transform(F.col("_payload")["prices"], lambda e: point_ms(e)))
        end = F.lit(int(as_of.timestamp() * 1000)) if as_of is not None else newest
        start = end - F.lit(days * 86_400_000)
        trimmed = F.struct(*[F.filter(F.col("_payload")[n], lambda e: (point_ms(e) > start) & (point_ms(e) <= end)).alias(n)
                             for n in LISTS])
        out = out.withColumn("_payload", trimmed)
    return out
