"""Row predicates of the ingest and fact filters.

Spark orders NaN above every number, so ``NaN >= 0`` holds; each
numeric predicate therefore also rejects NaN.  A null input fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.schema import DROPOFF, PICKUP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """Non-null and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def definitely(c: Column) -> Column:
    """A predicate with null read as false, for use as a value."""
    return F.coalesce(c, F.lit(False))


def non_negative(c: Column | str) -> Column:
    """At least zero; NaN fails, and null is unknown (a filter drops it).

    Written without a wrapper so the comparison reaches the Parquet scan.
    """
    c = _col(c)
    return (c >= 0) & ~F.isnan(c)


def positive(c: Column | str) -> Column:
    """Strictly above zero; NaN fails, and null is unknown (a filter drops it)."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def forward_interval(start: Column | str, end: Column | str) -> Column:
    """The end strictly after the start; a missing time is unknown."""
    s, e = _col(start), _col(end)
    return s.isNotNull() & e.isNotNull() & (e > s)


def fact_valid(
    pickup: Column | str = PICKUP,
    dropoff: Column | str = DROPOFF,
    distance: Column | str = "trip_distance",
    total: Column | str = "total_amount",
) -> Column:
    """The five validity rules a trip must pass to enter the fact."""
    return forward_interval(pickup, dropoff) & positive(distance) & positive(total)
