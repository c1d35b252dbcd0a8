"""Streaming jobs over the trip message feed.

The feed is read as a file stream, and one query keeps all its tables
current, batch by batch.  Results don't depend on how the feed was split into
batches, on the order in which messages arrive, or on restarts:

* ``messages`` and ``quarantine`` take each message id once.  Copies share their
  publish time, so a batch is compared with the stored ids of its own publish
  dates only, however late a copy comes.
* ``sends`` logs the trips each batch adds.  If an earlier send of a trip
  arrives after a later one, the later one is withdrawn by one more row.
  ``first_sends`` reads the trips that count.
* ``fact_trips`` logs valid trips alike; ``streamed_fact_rows`` reads them.
* ``daily_revenue`` and ``zone_windows`` are computed anew for the pickup dates
  that a batch touched.

Each log is partitioned by date and batch, so a batch that runs again after a
failure overwrites its own rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.columns import duration_minutes, hour_key, surrogate_key, timestamp_text
from farelane.schema import FACT_COLUMNS
from farelane.streaming.messages import (
    MESSAGE_SCHEMA,
    PARSED_COLUMNS,
    PAYLOAD_FIELDS,
    parse_fields,
    trip_valid,
    with_reason,
)

# Identical payloads published within this span are one trip sent twice.
RESEND_SPAN_SECONDS = 600

_SENT = "message_id bigint, publish_time timestamp_ntz, "
_TRIP = "producer string, schema_version string, " + ", ".join(f"{n} {t}" for n, t in PAYLOAD_FIELDS)
_FACT = ("trip_id string, pickup_datetime_id string, dropoff_datetime_id string, pickup_location_id bigint, "
         "dropoff_location_id bigint, passenger_count bigint, trip_distance double, fare_amount double, "
         "tip_amount double, total_amount double, trip_duration_minutes bigint")

# The date column that each log is partitioned by, and its other columns.
LOGS: dict[str, tuple[str, str]] = {
    "messages": ("publish_date", f"{_SENT}{_TRIP}, payload_key string"),
    "quarantine": ("publish_date", f"{_SENT}reason string, payload string"),
    "sends": ("pickup_date", f"{_SENT}{_TRIP}, counts boolean"),
    "fact_trips": ("pickup_date", f"{_SENT}{_FACT}"),
}


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream; ``path`` is a folder of Parquet files or a glob."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_path_for_file(path: str) -> str:
    """A glob that matches exactly one file, so a single file can be streamed."""
    is_file = os.path.isfile(path) or path.endswith(".parquet")
    return path[:-1] + "[" + path[-1] + "]" if is_file else path


# logs ---------------------------------------------------------------------


def _append(rows: DataFrame, root: str, log: str, batch_id: int) -> None:
    """Add a batch's rows to a log, in place of those of an earlier try."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(LOGS[log][0], "batch_id").parquet(f"{root}/{log}"))


def _exists(spark: SparkSession, path: str) -> bool:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder))


def read_log(spark: SparkSession, root: str, log: str,
             dates: Collection[dt.date | None] | None = None) -> DataFrame:
    """A log's rows, of all dates or of ``dates``, whose folders alone are listed then."""
    key, columns = LOGS[log]
    schema = T.StructType.fromDDL(f"{columns}, {key} date, batch_id bigint")
    path = f"{root}/{log}"
    if dates is None:
        folders = [path]
    else:
        names = ["__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat() for d in dates]
        folders = [f"{path}/{key}={name}" for name in names]
    folders = [f for f in folders if _exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _dates(rows: DataFrame, *columns: Column) -> set[dt.date | None]:
    """The dates found in ``columns``: as many as the calendar has, not as there are rows."""
    return {r[0] for r in rows.select(F.explode(F.array(*columns))).distinct().collect()}


# messages -----------------------------------------------------------------


def _store_messages(batch: DataFrame, root: str, batch_id: int) -> set[dt.date | None]:
    """Store the messages that no earlier batch brought; return the batch's publish dates."""
    spark = batch.sparkSession
    day = F.to_date("publish_time")
    dates = _dates(batch, day)
    copy = ["message_id", "publish_time"]

    def fresh(rows: DataFrame, log: str) -> DataFrame:
        known = read_log(spark, root, log, dates).where(F.col("batch_id") < batch_id).select(*copy)
        return rows.dropDuplicates(copy).join(known, copy, "left_anti").withColumn("publish_date", day)

    rows = with_reason(batch)
    good = fresh(rows.where("reason IS NULL").drop("reason"), "messages")
    _append(parse_fields(good, keep=("publish_date",)).withColumn("payload_key", F.sha2("payload", 256))
            .drop("payload"), root, "messages", batch_id)
    bad = fresh(rows.where("reason IS NOT NULL"), "quarantine")
    _append(bad.select(*copy, "reason", "payload", "publish_date"), root, "quarantine", batch_id)
    return dates


# resent trips -------------------------------------------------------------


def _sends_before(rows: DataFrame) -> DataFrame:
    """Add ``resent``, whether the payload was sent shortly before, and
    ``was_resent``, the same by ``stored`` rows alone.

    Rows meet only those of their own and the previous span of time, so a
    payload that is sent all the time fills no single group.
    """
    span = F.expr(f"INTERVAL {RESEND_SPAN_SECONDS} SECONDS")
    slots = F.array(F.col("slot"), F.col("slot") + 1)
    order = Window.partitionBy("payload_key", "in_slot").orderBy("publish_time", "message_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    recent = F.col("publish_time") - span
    last = F.lag("publish_time").over(order)
    last_stored = F.last(F.when(F.col("stored"), F.col("publish_time")), ignorenulls=True).over(earlier)
    return (
        rows.select("*", F.posexplode(slots).alias("later", "in_slot"))
        .withColumn("resent", F.coalesce(last >= recent, F.lit(False)))
        .withColumn("was_resent", F.coalesce(last_stored >= recent, F.lit(False)))
        .where("later = 0").drop("later", "in_slot")
    )


def _store_sends(spark: SparkSession, root: str, batch_id: int, dates: Collection[dt.date | None]) -> None:
    """Log the batch's first sends, and withdraw stored ones that it proves to be resent.

    Only stored messages with a payload of the batch, published within
    about two spans of it, take part.
    """
    slot = F.floor(F.unix_seconds(F.col("publish_time").cast("timestamp")) / RESEND_SPAN_SECONDS)
    near = {d + dt.timedelta(days=n) for d in dates if d is not None for n in (-1, 0, 1)}
    log = read_log(spark, root, "messages", near).withColumn("slot", slot)
    new = log.where(F.col("batch_id") == batch_id)
    around = new.select("payload_key", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("slot"))
    stored = log.where(F.col("batch_id") < batch_id).select(
        "message_id", "publish_time", "pickup_at", "payload_key", "slot").join(
        around, ["payload_key", "slot"], "left_semi")
    marked = _sends_before(new.withColumn("stored", F.lit(False)).unionByName(
        stored.withColumn("stored", F.lit(True)), allowMissingColumns=True))
    changed = marked.where("(NOT stored AND NOT resent) OR (stored AND resent AND NOT was_resent)")
    _append(changed.select(*PARSED_COLUMNS, (~F.col("stored")).alias("counts"),
                           F.to_date("pickup_at").alias("pickup_date")), root, "sends", batch_id)


def _without_withdrawn(rows: DataFrame, root: str, dates: Collection[dt.date | None] | None) -> DataFrame:
    withdrawn = read_log(rows.sparkSession, root, "sends", dates).where("NOT counts")
    return rows.join(withdrawn.select("message_id", "publish_time"), ["message_id", "publish_time"], "left_anti")


def first_sends(spark: SparkSession, root: str, dates: Collection[dt.date | None] | None = None) -> DataFrame:
    """Stored messages without trips resent under a new id within the span.

    ``dates`` limits them to these pickup dates.
    """
    return _without_withdrawn(read_log(spark, root, "sends", dates).where("counts"), root, dates).select(
        *PARSED_COLUMNS)


# fact ---------------------------------------------------------------------


def streamed_fact(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid streamed trips in the batch fact's layout, with the columns ``keep`` besides."""
    valid = trips.filter(trip_valid(trips))
    parts = [F.col("vendor_id"), timestamp_text(F.col("pickup_at")), F.col("pu_location_id"),
             F.col("do_location_id")]
    return valid.select(
        *keep,
        surrogate_key(F.col("pickup_at"), parts, sep="").alias("trip_id"),
        hour_key("pickup_at").alias("pickup_datetime_id"),
        hour_key("dropoff_at").alias("dropoff_datetime_id"),
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
        F.to_date("pickup_at").alias("pickup_date"),
        duration_minutes("pickup_at", "dropoff_at").alias("trip_duration_minutes"),
    ).select(*keep, *FACT_COLUMNS)


def streamed_fact_rows(spark: SparkSession, root: str, dates: Collection[dt.date | None] | None = None) -> DataFrame:
    """The stored streamed fact, of all pickup dates or of ``dates``, without withdrawn trips."""
    return _without_withdrawn(read_log(spark, root, "fact_trips", dates), root, dates).select(*FACT_COLUMNS)


# tables by pickup date ----------------------------------------------------


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare of valid trips per pickup date."""
    return trips.filter(trip_valid(trips)).groupBy(F.to_date("pickup_at").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"))


WINDOW_MINUTES = 15
LATE_AFTER_WINDOW = "1 hour"


def _in_windows(trips: DataFrame) -> DataFrame:
    """Trips with a pickup time and zone, their 15-minute pickup window, and whether they came too late for it."""
    w = F.window(F.col("pickup_at").cast("timestamp"), f"{WINDOW_MINUTES} minutes")
    return (
        trips.filter(F.col("pickup_at").isNotNull() & F.col("pu_location_id").isNotNull())
        .withColumn("w", w)
        .withColumn("window_start", F.col("w.start").cast("timestamp_ntz"))
        .withColumn("window_end", F.col("w.end").cast("timestamp_ntz"))
        .withColumn("late", F.col("publish_time") > F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER_WINDOW}"))
    )


def zone_windows(trips: DataFrame) -> DataFrame:
    """Trips and revenue per window and pickup zone; late trips don't count.

    Revenue is null where every trip's total is null.
    """
    return _in_windows(trips).where("NOT late").groupBy("window_start", "window_end", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
    ).withColumn("window_date", F.to_date("window_start"))


def late_windows(trips: DataFrame) -> DataFrame:
    """Per window and pickup zone, the late trips that ``zone_windows`` leaves
    out and the greatest delay among them: the allowance that would keep them all."""
    delay = _seconds_between("window_end", "publish_time")
    return _in_windows(trips).where("late").groupBy("window_start", "window_end", "pu_location_id").agg(
        F.count(F.lit(1)).alias("late_trips"), F.max(delay).alias("max_delay_seconds"))


# Tables computed anew for touched pickup dates: their partition column and rows.
BY_DATE: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "daily_revenue": ("pickup_date", daily_revenue),
    "zone_windows": ("window_date", zone_windows),
}


# the stream ---------------------------------------------------------------


def run_feed(feed: DataFrame, root: str, tables: Collection[str] = ("sends", "fact_trips", *BY_DATE),
             every: str | None = None, then: Callable[[set[dt.date]], None] | None = None):
    """Keep the feed's tables under ``root`` current; return the streaming query.

    ``messages`` and ``quarantine`` are always stored; ``tables`` names the
    others wanted, of which all but ``sends`` need it.  With ``every`` (such as
    "1 minute") the query keeps running; without it, it takes what is
    available and stops.  Run one query a ``root``, always with the same tables.
    ``then`` is called at the end of each batch with the pickup dates it touched, and
    again if the batch has to be repeated.
    """
    if tables and "sends" not in tables:
        raise ValueError("the other tables are built from sends")

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = _store_messages(batch, root, batch_id)
        if not tables:
            return
        _store_sends(spark, root, batch_id, dates)
        changed = read_log(spark, root, "sends").where(F.col("batch_id") == batch_id)
        if "fact_trips" in tables:
            _append(streamed_fact(changed.where("counts"), keep=["message_id", "publish_time"]),
                    root, "fact_trips", batch_id)
        by_date = [name for name in BY_DATE if name in tables]
        touched = _dates(changed, F.col("pickup_date")) - {None} if by_date or then else set()
        for name in by_date if touched else []:
            key, compute = BY_DATE[name]
            (compute(first_sends(spark, root, touched)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{root}/{name}"))
        if then and touched:
            then(touched)

    writer = feed.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoints/feed")
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# reports over stored messages ---------------------------------------------

LAG_CLASSES: list[tuple[str, str]] = [
    ("before_dropoff", "lag < 0"),
    ("on_time", "lag < 60"),
    ("delayed", "lag < 3600"),
    ("late", "lag < 86400"),
    ("very_late", "true"),
]


def _seconds_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end).cast("timestamp"))
            - F.unix_micros(F.col(start).cast("timestamp"))) / F.lit(1_000_000.0)


def late_message_report(parsed: DataFrame) -> DataFrame:
    """Messages per publish date and class of delay since the dropoff."""
    lag = parsed.filter(F.col("dropoff_at").isNotNull()).withColumn("lag", _seconds_between("dropoff_at", "publish_time"))
    cls = None
    for name, cond in LAG_CLASSES:
        cls = F.when(F.expr(cond), F.lit(name)) if cls is None else cls.when(F.expr(cond), F.lit(name))
    return lag.groupBy(F.to_date("publish_time").alias("publish_date"), cls.alias("lag_class")).agg(
        F.count(F.lit(1)).alias("messages")).orderBy("publish_date", "lag_class")


def publish_lag_stats(parsed: DataFrame) -> DataFrame:
    """Messages, nearest-rank median and 95th percentile, and greatest delay per producer and publish date.

    Delays are first counted per whole second.  The counts tell which second
    holds a percentile and its rank there, so only the delays of that second
    are put in order, never all those of a group.
    """
    group = ["producer", "publish_date"]
    lags = parsed.filter(F.col("dropoff_at").isNotNull()).select(
        "producer", F.to_date("publish_time").alias("publish_date"),
        _seconds_between("dropoff_at", "publish_time").alias("lag"),
    ).withColumn("second", F.floor("lag"))
    counts = lags.groupBy(*group, "second").agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("second")
    ranked = (
        counts.withColumn("messages", F.sum("n").over(whole))
        .withColumn("max_lag_seconds", F.max("max_lag").over(whole))
        .withColumn("before", F.sum("n").over(upto) - F.col("n"))
        .withColumn("p", F.explode(F.array(F.lit(50), F.lit(95))))
        # Nearest rank in whole numbers: ceil(messages * p / 100).
        .withColumn("rank", F.expr("(messages * p + 99) div 100 - before"))
        .where("rank BETWEEN 1 AND n")
    )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group, "second"]]
    values = lags.alias("l").join(ranked.alias("r"), same).select(
        *[f"r.{c}" for c in group], "messages", "max_lag_seconds", "p", "rank", "lag")
    at = Window.partitionBy(*group, "p").orderBy("lag")
    picked = values.withColumn("at", F.row_number().over(at)).where("at = rank")
    return picked.groupBy(*group).agg(
        F.first("messages").alias("messages"),
        F.max(F.when(F.col("p") == 50, F.col("lag"))).alias("p50_lag_seconds"),
        F.max(F.when(F.col("p") == 95, F.col("lag"))).alias("p95_lag_seconds"),
        F.first("max_lag_seconds").alias("max_lag_seconds"),
    ).orderBy(*group)
