"""Checks of the message feed against time and against the monthly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["vendor_id", "pickup_location_id", "dropoff_location_id"]


def _micros(start: str, end: str) -> Column:
    return F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))


def silences(messages: DataFrame) -> DataFrame:
    """``(producer, last_sent_at, resumed_at)`` for each span between two times at
    which a producer sent, and for the open span after its last one.

    Times are put in order within each hour only.  What lies between hours follows
    from each hour's first and last time, so a busy producer fills no single task.
    """
    sent = (messages.select("attributes.producer", "publish_time").where("producer IS NOT NULL").distinct()
            .withColumn("day", F.to_date("publish_time")).withColumn("hour", F.hour("publish_time")))
    hour = ["producer", "day", "hour"]
    following = F.lead("publish_time").over(Window.partitionBy(*hour).orderBy("publish_time"))
    within = sent.select("producer", F.col("publish_time").alias("last_sent_at"), following.alias("resumed_at"))
    hours = sent.groupBy(*hour).agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))
    resumed = F.lead("first").over(Window.partitionBy("producer").orderBy("day", "hour"))
    return within.where("resumed_at IS NOT NULL").unionByName(
        hours.select("producer", F.col("last").alias("last_sent_at"), resumed.alias("resumed_at")))


def feed_outages(messages: DataFrame, times: int = 10) -> DataFrame:
    """Silences of a producer more than ``times`` as long as usual.

    Usual is the nearest-rank median of the producer's silences that begin in the
    same hour of day.  An open silence runs to the latest message of all producers.
    """
    latest = messages.agg(F.max("publish_time")).first()[0]
    spans = (silences(messages).withColumn("until", F.coalesce("resumed_at", F.lit(latest).cast("timestamp_ntz")))
             .withColumn("micros", _micros("last_sent_at", "until")).withColumn("hour", F.hour("last_sent_at"))
             .where("micros > 0"))
    group = ["producer", "hour"]
    lengths = spans.where("resumed_at IS NOT NULL").groupBy(*group, "micros").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    usual = (lengths.withColumn("upto", F.sum("n").over(whole.orderBy("micros")))
             .withColumn("all", F.sum("n").over(whole))
             .where("2 * upto >= all").groupBy(*group).agg(F.min("micros").alias("usual")))
    return spans.join(usual, group).where(F.col("micros") > times * F.col("usual")).select(
        "producer", "last_sent_at", "resumed_at", (F.col("micros") / 1e6).alias("silence_seconds"),
        (F.col("usual") / 1e6).alias("usual_seconds"))


def _closest_times(starts: DataFrame) -> DataFrame:
    """Add ``closest``: the other side's time closest to ``at`` on the same route.

    Of two equally close times the earlier counts.  Times are put in order within
    a route's day; the nearest ones of other days follow from each day's first and
    last time.
    """
    day = [*ROUTE, "day"]
    sides = ("feed", "file")
    starts = starts.withColumn("day", F.to_date("at"))
    for side in sides:
        starts = starts.withColumn(side, F.when(F.col("side") == side, F.col("at")))
    days = starts.where("at IS NOT NULL").groupBy(*day).agg(
        *[F.max(s).alias(f"last_{s}") for s in sides], *[F.min(s).alias(f"first_{s}") for s in sides])
    for order, take, end, name in ((F.asc, F.max, "last", "before"), (F.desc, F.min, "first", "after")):
        other_days = Window.partitionBy(*ROUTE).orderBy(order("day")).rowsBetween(Window.unboundedPreceding, -1)
        same_day = Window.partitionBy(*day).orderBy(order("at")).rangeBetween(Window.unboundedPreceding, 0)
        for side in sides:
            days = days.withColumn(f"day_{name}_{side}", take(f"{end}_{side}").over(other_days))
            starts = starts.withColumn(f"{name}_{side}", take(side).over(same_day))
    placed = starts.join(days, day, "left")
    for name, pick in (("before", F.greatest), ("after", F.least)):
        feed, file = (pick(f"{name}_{side}", f"day_{name}_{side}") for side in sides)
        placed = placed.withColumn(name, F.when(F.col("side") == "feed", file).otherwise(feed))
    later = F.col("before").isNull() | (_micros("at", "after") < _micros("before", "at"))
    return placed.withColumn("closest", F.when(later, F.col("after")).otherwise(F.col("before")))


def feed_file_matches(feed: DataFrame, file: DataFrame) -> DataFrame:
    """Trip starts of the feed and of a file, paired where each is the other's closest.

    Both have the columns of ``ROUTE`` and ``pickup_at``.  Rows with equal values are
    one start, and ``feed_trips`` and ``file_rows`` count them.  Starts with a null
    value stay unpaired.
    """
    starts = None
    for side, rows in (("feed", feed), ("file", file)):
        counted = rows.groupBy(*ROUTE, F.col("pickup_at").alias("at")).agg(F.count("*").alias("n")).withColumn(
            "side", F.lit(side))
        starts = counted if starts is None else starts.unionByName(counted)
    is_feed = F.col("side") == "feed"
    complete = F.greatest(*[F.col(c).isNull() for c in ROUTE]) == F.lit(False)
    placed = _closest_times(starts).withColumn("closest", F.when(complete, F.col("closest")))
    # Two starts that name each other give the same pair of times.
    pairs = placed.groupBy(
        *ROUTE, F.when(is_feed, F.col("at")).otherwise(F.col("closest")).alias("feed_at"),
        F.when(is_feed, F.col("closest")).otherwise(F.col("at")).alias("file_at"),
        F.when(F.col("closest").isNull(), F.col("side")).alias("alone"),
    ).agg(F.coalesce(F.sum(F.when(is_feed, F.col("n"))), F.lit(0)).alias("feed_trips"),
          F.coalesce(F.sum(F.when(~is_feed, F.col("n"))), F.lit(0)).alias("file_rows"))
    both = (F.col("feed_trips") > 0) & (F.col("file_rows") > 0)
    return pairs.select(
        F.when(both, "both").when(F.col("feed_trips") > 0, "feed").otherwise("file").alias("found_in"), *ROUTE,
        F.when(F.col("feed_trips") > 0, F.col("feed_at")).alias("feed_pickup_at"),
        F.when(F.col("file_rows") > 0, F.col("file_at")).alias("file_pickup_at"),
        F.when(both, _micros("feed_at", "file_at") / 1e6).alias("gap_seconds"), "feed_trips", "file_rows")
