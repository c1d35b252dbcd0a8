"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.schema import DROPOFF, PICKUP

HOUR = 3_600_000_000


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per pickup date and hour, the trips that start and the most under way at one moment.

    A trip counts from its pickup up to, but not at, its dropoff.  Starts and ends
    are first added up per moment, so an hour has as many rows as moments, however
    many trips there are.  The hours' net changes give each hour's opening level,
    and every hour is then swept by itself.  An end at the full hour belongs to
    the hour before, so that the opening level is that of the hour's first moment.
    """
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in (PICKUP, DROPOFF))
    changes = F.array(F.struct(F.floor(start / HOUR).alias("hour"), start.alias("at"), F.lit(1).alias("change")),
                      F.struct(F.floor((end - 1) / HOUR).alias("hour"), end.alias("at"), F.lit(-1).alias("change")))
    moments = (trips.select(F.explode(changes).alias("x")).groupBy("x.hour", "x.at")
               .agg(F.sum("x.change").alias("change"), F.count_if(F.col("x.change") > 0).alias("pickups")))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = (moments.withColumn("level", level).groupBy("hour")
             .agg(F.sum("pickups").alias("pickups"), F.sum("change").alias("change"), F.max("level").alias("rise")))
    # One row for each hour of the calendar.
    opening = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    began = F.timestamp_micros(F.col("hour") * HOUR).cast("timestamp_ntz")
    return (hours.withColumn("peak_trips", opening + F.greatest("rise", F.lit(0))).where("pickups > 0")
            .select(F.to_date(began).alias("pickup_date"), F.hour(began).cast("bigint").alias("hour"),
                    "pickups", "peak_trips")
            .orderBy("pickup_date", "hour"))
