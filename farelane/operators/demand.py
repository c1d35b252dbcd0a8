"""Zone-hour demand: complete grids, spikes, a seasonal forecast and a classifier.

A grid has one row per zone, date and hour.  It is generated by
exploding date and hour sequences per zone (no join of all pairs), then
left-joined with trip counts that were aggregated per cell first.  The
grid's size is zones x days x 24, set by the calendar and the zone list,
not by the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.columns import day_of_week

CELL = ["pickup_location_id", "pickup_date", "hour"]


def cell_counts(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per zone, pickup date and pickup hour, for dates in [start, end]."""
    scoped = fact.filter(
        F.col("pickup_location_id").isNotNull()
        & F.col("pickup_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    hour = F.substring("pickup_datetime_id", 9, 2).cast("bigint")
    return scoped.groupBy("pickup_location_id", "pickup_date", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"))


def zone_grid(zones: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every zone id x every date in [start, end] x hours 0-23."""
    days = F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    return zones.select(
        F.col("LocationID").cast("bigint").alias("pickup_location_id"),
        F.explode(days).alias("pickup_date"),
    ).select("pickup_location_id", "pickup_date",
             F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour"))


def filled_grid(grid: DataFrame, counts: DataFrame) -> DataFrame:
    return grid.join(counts, CELL, "left").select(
        *CELL, F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"))


def fact_date_span(fact: DataFrame, start: str, end: str) -> tuple[dt.date | None, dt.date | None]:
    """Least and greatest fact pickup date within [start, end] (two scalars)."""
    row = fact.filter(
        F.col("pickup_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).agg(F.min("pickup_date"), F.max("pickup_date")).first()
    return row[0], row[1]


def zone_hour_demand_grid(fact: DataFrame, zones: DataFrame, start: str = "2023-01-01",
                          end: str = "2023-03-31") -> DataFrame:
    """Trips per zone-lookup zone, date and hour; zero where none started."""
    lo, hi = fact_date_span(fact, start, end)
    if lo is None:
        return filled_grid(zone_grid(zones, start, start).limit(0), cell_counts(fact, start, end))
    return filled_grid(zone_grid(zones, lo, hi), cell_counts(fact, str(lo), str(hi)))


def demand_spike_hours(grid: DataFrame, sigmas: int = 3) -> DataFrame:
    """Cells far above their zone's usual count for the same hour of day.

    ``count > mean + sigmas * sd`` is decided exactly on integer sums: with
    n dates, S the sum and Q the sum of squares of the counts, it holds when
    n*count > S and (n*count - S)^2 > sigmas^2 * (n*Q - S^2).  Ties such as
    a count equal to mean + 3 sd are therefore never decided by rounding.
    """
    stats = grid.groupBy("pickup_location_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trip_count").cast("bigint").alias("s"),
        F.sum(F.col("trip_count") * F.col("trip_count")).cast("bigint").alias("q"),
        F.avg("trip_count").alias("mean_count"),
        F.stddev_pop("trip_count").alias("sd_count"),
    )
    j = grid.join(stats, ["pickup_location_id", "hour"])
    dev = F.col("n") * F.col("trip_count") - F.col("s")
    spread = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    spike = (spread > 0) & (dev > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread)
    return j.filter(spike).select(*CELL, "trip_count", "mean_count", "sd_count").orderBy(*CELL)


# forecasting -----------------------------------------------------------------


def seasonal_profile(train: DataFrame) -> DataFrame:
    """Per zone, weekday and hour: the median and mean of the training counts.

    The median (nearest rank) is what minimises absolute error for a
    stable count distribution; the mean is kept as a second statistic.
    """
    return train.groupBy("pickup_location_id", day_of_week("pickup_date").alias("weekday"), "hour").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_count)").alias("median_count"),
        F.avg("trip_count").alias("mean_count"),
    )


def hourly_demand_forecast(fact: DataFrame, zones: DataFrame,
                           train_start: str = "2023-01-01", train_end: str = "2023-02-28",
                           horizon_start: str = "2023-03-01", horizon_end: str = "2023-03-31") -> DataFrame:
    """Forecast every zone-hour of the horizon from the training span only.

    The forecast is the zone's median count at the same weekday and hour
    over the training weeks.
    """
    train = filled_grid(zone_grid(zones, train_start, train_end), cell_counts(fact, train_start, train_end))
    profile = seasonal_profile(train)
    horizon = filled_grid(zone_grid(zones, horizon_start, horizon_end),
                          cell_counts(fact, horizon_start, horizon_end))
    keyed = horizon.withColumn("weekday", day_of_week("pickup_date"))
    j = keyed.join(profile, ["pickup_location_id", "weekday", "hour"], "left")
    return j.select(
        *CELL,
        F.coalesce(F.col("median_count").cast("double"), F.lit(0.0)).alias("predicted_trips"),
        F.col("trip_count").alias("actual_trips"),
    ).orderBy(*CELL)


def _share_at_least(threshold: Column) -> Column:
    return F.avg((F.col("trip_count") >= threshold).cast("double"))


def high_demand_zone_classifier(fact: DataFrame, zones: DataFrame, quantile: float = 0.95,
                                train_start: str = "2023-01-01", train_end: str = "2023-02-28",
                                horizon_start: str = "2023-03-01",
                                horizon_end: str = "2023-03-31") -> DataFrame:
    """Classify each zone-hour of the horizon as high-demand or not.

    High demand means a trip count at or above the training grid's
    ``quantile`` (nearest rank, at least 1).  The classifier learns, per
    zone, weekday and hour, the share of training weeks that were high,
    and predicts high when that share is at least one half.
    """
    train = filled_grid(zone_grid(zones, train_start, train_end), cell_counts(fact, train_start, train_end))
    threshold = train.agg(
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY trip_count)").alias("t")
    ).first()["t"]
    threshold = max(1, int(threshold or 0))
    learned = train.groupBy("pickup_location_id", day_of_week("pickup_date").alias("weekday"), "hour").agg(
        _share_at_least(F.lit(threshold)).alias("high_share"))
    horizon = filled_grid(zone_grid(zones, horizon_start, horizon_end),
                          cell_counts(fact, horizon_start, horizon_end))
    j = horizon.withColumn("weekday", day_of_week("pickup_date")).join(
        learned, ["pickup_location_id", "weekday", "hour"], "left")
    share = F.coalesce("high_share", F.lit(0.0))
    return j.select(
        *CELL,
        share.alias("high_share"),
        (share >= 0.5).alias("predicted_high"),
        F.col("trip_count").alias("actual_trips"),
        (F.col("trip_count") >= threshold).alias("actual_high"),
        F.lit(threshold).cast("bigint").alias("high_threshold"),
    ).orderBy(*CELL)
