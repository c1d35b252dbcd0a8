"""Scalar column functions: keys, calendar parts, labels and hashes.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder boroughs by inclusive zone-id range; every other id,
# null included, gets DEFAULT_BOROUGH.  They are not real geography.
PLACEHOLDER_BOROUGHS: list[tuple[int, int, str]] = [
    (1, 50, "Manhattan"),
    (51, 100, "Brooklyn"),
    (101, 150, "Queens"),
    (151, 200, "Bronx"),
]
DEFAULT_BOROUGH = "Staten Island"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def hour_key(ts: Column | str) -> Column:
    """Ten-character date-hour key, yyyyMMddHH."""
    return F.date_format(_col(ts), "yyyyMMddHH")


def second_key(ts: Column | str) -> Column:
    """Fourteen-character key to the second, yyyyMMddHHmmss."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss")


def hour_timestamp(date: Column | str, hour: Column | str) -> Column:
    """Midnight of ``date`` plus ``hour`` hours, without a zone."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def day_of_week(date: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(date)).cast("bigint")


def is_weekend(date: Column | str) -> Column:
    """True on Saturday and Sunday; false otherwise, a null date included."""
    return F.coalesce(F.dayofweek(_col(date)).isin(1, 7), F.lit(False))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes from start to end, rounded toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)).cast("bigint")


def timestamp_text(ts: Column | str) -> Column:
    """A wall-clock UTC timestamp as text, ending in the +00 offset."""
    return F.concat(_col(ts).cast("string"), F.lit("+00"))


def row_fingerprint(parts: Sequence[Column], sep: str = "|") -> Column:
    """Unsigned 64-bit hash, in decimal, of the parts' text joined by ``sep``.

    Null when any part is null.  The hash is the first 16 hex digits of
    the MD5 of the joined text, so equal texts give equal values.
    """
    text = F.concat_ws(sep, *[p.cast("string") for p in parts]) if sep else F.concat(
        *[p.cast("string") for p in parts]
    )
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(~any_null, F.conv(F.substring(F.md5(text), 1, 16), 16, 10))


def surrogate_key(ts: Column | str, parts: Sequence[Column], sep: str = "|") -> Column:
    """Second key of ``ts``, an underscore, then the fingerprint of ``parts``."""
    return F.concat(second_key(ts), F.lit("_"), row_fingerprint(parts, sep))


def borough_by_ranges(
    location: Column | str,
    ranges: Sequence[tuple[int, int, str]] = PLACEHOLDER_BOROUGHS,
    default: str = DEFAULT_BOROUGH,
) -> Column:
    """Label an id by inclusive ranges; ids outside them, and null, get the default."""
    c = _col(location)
    out = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def zone_label(location: Column | str, prefix: str = "Zone ") -> Column:
    """Prefix followed by the id in decimal; null for a null id."""
    return F.concat(F.lit(prefix), _col(location).cast("string"))
