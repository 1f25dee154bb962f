"""Event-time parsing shared by the snapshot, metrics and session jobs."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import json as J

#: A JSON number above this is epoch nanoseconds; at or below it, epoch seconds.
NS_THRESHOLD = 10**12
#: The epoch seconds of years 1 to 9999; times outside count as unparseable.
MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS = -62135596800, 253402300799

_ZONE = r"(?i)(z|[+-]\d{2}(:?\d{2})?|utc|gmt)$"


def utc_instant(value) -> _dt.datetime:
    """An ISO text or datetime as an aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        dt = value
    else:
        dt = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def ts_literal(value) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    micros = int(utc_instant(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def epoch_ns_literal(value) -> int:
    """An ISO text, datetime or epoch-ns integer as epoch nanoseconds."""
    if isinstance(value, int):
        return value
    dt = utc_instant(value)
    return int(dt.timestamp()) * 1_000_000_000 + dt.microsecond * 1000


def floor_div(x: Column, n: int) -> Column:
    """Exact integer floor division of a 64-bit column (no detour through a double)."""
    return F.floor(x.cast("decimal(20,0)") / F.lit(n).cast("decimal(20,0)")).cast("bigint")


def ceil_div(x: Column, n: int) -> Column:
    """Exact integer ceiling division of a 64-bit column."""
    return F.ceil(x.cast("decimal(20,0)") / F.lit(n).cast("decimal(20,0)")).cast("bigint")


def ns_to_ts(ns: Column) -> Column:
    """Epoch nanoseconds to a timestamp, floor-divided exactly to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))


def utc_text(ts: Column) -> Column:
    """An instant as RFC 3339 text in UTC, to the second, in whatever time zone the session is."""
    clock = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    return F.concat(F.replace(F.substring(clock.cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z"))


def iso_to_ts(text: Column) -> Column:
    """ISO 8601 / RFC 3339 text to an instant; zone honoured, zone-less read as UTC."""
    t = F.trim(text)
    zoned = F.when(F.regexp_like(t, F.lit(_ZONE)), t).otherwise(F.concat(t, F.lit("Z")))
    return (zoned).try_cast("timestamp")


def iso_zoned_to_ts(text: Column) -> Column:
    """ISO 8601 text that must carry a zone; null otherwise."""
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(r"(?i)(z|[+-]\d{2}:?\d{2})$")), (t).try_cast("timestamp"))


def seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (integral or decimal) to an instant; null when out of range."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("bigint")))


#: Text that no ISO time of the years 1 to 9999 starts with, or that is a number.
_NO_CALENDAR_TEXT = r"^\s*([+-]|0000|[0-9]{5})|^[0-9]+\z"


def epoch_to_ts(number: Column, unit: str) -> Column:
    """A decimal count of 's', 'ms', 'us' or 'ns' since the epoch as an instant, cut to microseconds; null when out of range."""
    scale = {"s": 1_000_000, "ms": 1000, "us": 1}
    micros = F.floor(number / F.lit(1000).cast("decimal(4,0)")) if unit == "ns" else F.floor(number * F.lit(scale[unit]))
    return F.when(micros.between(MIN_EPOCH_SECONDS * 1_000_000, MAX_EPOCH_SECONDS * 1_000_000), F.timestamp_micros(micros.try_cast("bigint")))


def event_time(v: Column, unit: str | None = None) -> Column:
    """Best-effort instant of a JSON time value (VARIANT); null for a time outside the years 1 to 9999.

    A JSON number above 10^12 is epoch nanoseconds, any other number epoch seconds;
    text of digits is epoch seconds; other text is ISO 8601 with its zone, UTC if none.
    A producer's known ``unit`` ('s', 'ms', 'us' or 'ns') holds for every number and numeric text instead.
    """
    # A filter on the result repeats this expression, so it names its parts as seldom as it can.
    num = F.try_variant_get(v, "$", "decimal(38,9)")
    text = F.try_variant_get(v, "$", "string")
    kind = F.schema_of_variant(v)
    iso = F.when((kind == "STRING") & ~F.regexp_like(text, F.lit(_NO_CALENDAR_TEXT)), iso_to_ts(text))
    if unit:
        return F.coalesce(epoch_to_ts(text.try_cast("decimal(38,9)"), unit), iso)
    is_number = F.regexp_like(kind, F.lit("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"))
    as_seconds = num.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS) & (is_number | F.regexp_like(text, F.lit(r"^[0-9]+\z")))
    as_ns = (num > NS_THRESHOLD) & (num <= Decimal(MAX_EPOCH_SECONDS * 10**9)) & is_number
    return F.when(as_seconds, F.timestamp_micros(F.floor(num * F.lit(1_000_000)).cast("bigint"))) \
        .when(as_ns, F.timestamp_micros(F.floor(num / F.lit(1000).cast("decimal(4,0)")).cast("bigint"))).otherwise(iso)


def raw_time_text(v: Column) -> Column:
    """The time member of a snapshot as text: ``ts`` when present and not null, else ``timestamp``."""
    return F.coalesce(J.member_text(v, "ts"), J.member_text(v, "timestamp"))


def raw_time_value(v: Column) -> Column:
    ts = J.member(v, "ts")
    return F.when(ts.isNotNull() & ~F.is_variant_null(ts), ts).otherwise(J.member(v, "timestamp"))
