"""Star schema: the date-hour and zone dimensions and the trip fact.

Each function maps DataFrames to a DataFrame and stores nothing.
Dimensions are built from the values the trips use, before any trip
filter; the fact is a filter plus projection of the source rows, so it
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.columns import (
    DEFAULT_BOROUGH,
    PLACEHOLDER_BOROUGHS,
    borough_by_ranges,
    day_of_week,
    duration_minutes,
    event_date,
    hour_key,
    hour_timestamp,
    is_weekend,
    surrogate_key,
    timestamp_text,
    zone_label,
)
from farelane.functions.predicates import fact_valid
from farelane.schema import DROPOFF, FACT_COLUMNS, PICKUP

# Canonical borough spellings of the zone lookup, matched ignoring case.
LOOKUP_BOROUGHS: list[str] = [
    "Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR", "Unknown",
]
UNKNOWN_BOROUGH = "Unknown"


def distinct_of(df: DataFrame, cols: Sequence[Column | str], name: str) -> DataFrame:
    """Distinct values found in any of ``cols``; null counts as one value.

    One scan: each row emits its values, and the distinct is a partial
    aggregation before the shuffle, so only distinct values move.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.explode(F.array(*exprs)).alias(name)).distinct()


def dim_datetime(source: DataFrame) -> DataFrame:
    """24 rows for every date seen as a pickup or dropoff date.

    A null time gives a null date, kept as one more value, whose rows have
    null keys and date parts and a false weekend flag.
    """
    dates = distinct_of(source, [event_date(PICKUP), event_date(DROPOFF)], "date")
    hours = dates.select(
        "date", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour")
    )
    ts = hour_timestamp("date", "hour")
    return hours.select(
        hour_key(ts).alias("datetime_id"),
        F.col("hour"),
        F.dayofmonth("date").cast("bigint").alias("day"),
        F.month("date").cast("bigint").alias("month"),
        F.year("date").cast("bigint").alias("year"),
        day_of_week("date").alias("weekday"),
        is_weekend("date").alias("is_weekend"),
        ts.alias("datetime_timestamp"),
    )


def dim_zones(
    source: DataFrame,
    ranges: Sequence[tuple[int, int, str]] = PLACEHOLDER_BOROUGHS,
    default: str = DEFAULT_BOROUGH,
) -> DataFrame:
    """One row per zone id used as pickup or dropoff, with placeholder labels."""
    ids = distinct_of(source, ["PULocationID", "DOLocationID"], "location_id")
    return ids.select(
        "location_id",
        borough_by_ranges("location_id", ranges, default).alias("borough"),
        zone_label("location_id").alias("zone"),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def canonical_borough(raw: Column) -> Column:
    """Trimmed borough, spelled as the canonical name equal to it ignoring case."""
    t = _strip(raw)
    out = None
    for name in LOOKUP_BOROUGHS:
        cond = F.lower(t) == name.lower()
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(t)


def clean_zone_lookup(lookup: DataFrame) -> DataFrame:
    """The zone lookup with normalised borough and trimmed zone names."""
    return lookup.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        canonical_borough(F.col("Borough")).alias("lookup_borough"),
        _strip(F.col("Zone")).alias("lookup_zone"),
        F.col("service_zone").alias("lookup_service_zone"),
    )


def dim_zones_from_lookup(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zone dimension labelled from the zone lookup.

    The lookup is a fixed table of one row per zone, so it is broadcast.
    Ids absent from it, null ids and null boroughs get 'Unknown'.
    """
    ids = distinct_of(source, ["PULocationID", "DOLocationID"], "location_id")
    lk = F.broadcast(clean_zone_lookup(lookup))
    joined = ids.join(lk, ids["location_id"] == lk["LocationID"], "left")
    return joined.select(
        "location_id",
        F.coalesce(F.col("lookup_borough"), F.lit(UNKNOWN_BOROUGH)).alias("borough"),
        F.col("lookup_zone").alias("zone"),
        F.col("lookup_service_zone").alias("service_zone"),
    )


def trip_id(
    vendor: Column | str = "VendorID",
    pickup: Column | str = PICKUP,
    pu: Column | str = "PULocationID",
    do: Column | str = "DOLocationID",
) -> Column:
    """Pickup second key, '_', and the hash of vendor, pickup and zones
    joined as text with no separator (so zones 1, 23 and 12, 3 clash)."""
    parts = [_col(vendor), timestamp_text(_col(pickup)), _col(pu), _col(do)]
    return surrogate_key(_col(pickup), parts, sep="")


def fact_trips(source: DataFrame) -> DataFrame:
    """Valid trips with id, hour keys, pickup date and whole-minute duration.

    Rows need both times, dropoff strictly after pickup, and positive
    distance and total.  Repeats stay; the fare is not checked again.
    """
    valid = source.filter(fact_valid())
    return valid.select(
        trip_id().alias("trip_id"),
        hour_key(PICKUP).alias("pickup_datetime_id"),
        hour_key(DROPOFF).alias("dropoff_datetime_id"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        event_date(PICKUP).alias("pickup_date"),
        duration_minutes(PICKUP, DROPOFF).alias("trip_duration_minutes"),
    ).select(*FACT_COLUMNS)
