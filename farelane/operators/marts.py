"""Aggregate marts over the trip fact.

Each mart groups fact rows with partial (map-side) aggregation, so only
one row per key and task crosses the shuffle.  Marts that take labels from
a dimension aggregate the fact first and join the dimension afterwards:
the dimension key is unique, so the result is the same as joining first,
and the join sees one row per key instead of every trip.  Adaptive
execution then broadcasts whichever side its runtime size check allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.schema import MEASURE_COLUMNS


def trip_measures() -> list[Column]:
    """trip_count, the four unrounded means and total_revenue."""
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("total_amount").alias("avg_total"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def mart_daily_trips(fact: DataFrame) -> DataFrame:
    """Six measures per pickup date, ascending by date."""
    return (
        fact.groupBy("pickup_date")
        .agg(*trip_measures())
        .select("pickup_date", *MEASURE_COLUMNS)
        .orderBy("pickup_date")
    )


def mart_hourly_trips(fact: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Six measures per pickup date and hour, with calendar parts.

    Hours without trips are absent.  Ascending by year, month, day, hour.
    """
    per_key = fact.groupBy("pickup_datetime_id").agg(*trip_measures())
    joined = per_key.join(dim_datetime, per_key["pickup_datetime_id"] == dim_datetime["datetime_id"])
    return joined.select(
        "year",
        "month",
        "day",
        F.col("hour").alias("hour_of_day"),
        F.to_date("datetime_timestamp").alias("pickup_date"),
        *MEASURE_COLUMNS,
        "is_weekend",
    ).orderBy("year", "month", "day", "hour_of_day")


def mart_location_trips(fact: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Six measures per pickup zone with the zone's labels, busiest first.

    Trips with a null pickup zone match no dimension row and are left out.
    """
    per_zone = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy(
        "pickup_location_id"
    ).agg(*trip_measures())
    joined = per_zone.join(dim_zones, per_zone["pickup_location_id"] == dim_zones["location_id"])
    return joined.select(
        "pickup_location_id", "borough", "zone", *MEASURE_COLUMNS
    ).orderBy(F.desc("trip_count"), "pickup_location_id")


def mart_location_trips_named(fact: DataFrame, dim_lookup: DataFrame) -> DataFrame:
    """Location mart labelled with the zone lookup's borough, zone and service zone."""
    per_zone = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy(
        "pickup_location_id"
    ).agg(*trip_measures())
    joined = per_zone.join(dim_lookup, per_zone["pickup_location_id"] == dim_lookup["location_id"])
    return joined.select(
        "pickup_location_id", "borough", "zone", "service_zone", *MEASURE_COLUMNS
    ).orderBy(F.desc("trip_count"), "pickup_location_id")
