"""Streaming jobs of (spark, data_dir) over ``trip_messages.parquet``.

Each job streams the feed to completion (available-now trigger) into a
new folder under the session's checkpoint folder and returns the stored
result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import reconcile
from farelane.plans.inputs import raw_rows
from farelane.session import fresh_dir, prepare
from farelane.sources.files import TripInputs
from farelane.streaming import feed
from farelane.streaming.messages import PARSED_COLUMNS


def _streamed(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Stream the whole feed into a new folder and return it."""
    prepare(spark)
    root = fresh_dir(spark, "feed")
    path = feed.stream_path_for_file(TripInputs.from_dir(data_dir).trip_messages)
    feed.run_feed(feed.feed_stream(spark, path), root, tables)
    return root


def stream_ingest_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of typed trip fields per message with a readable payload."""
    return feed.read_log(spark, _streamed(spark, data_dir), "messages").select(*PARSED_COLUMNS)


def stream_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload can't be read, with the reason."""
    return feed.read_log(spark, _streamed(spark, data_dir), "quarantine").select(
        "message_id", "publish_time", "reason", "payload")


def stream_dedupe_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without trips sent again shortly after under a new id."""
    return feed.first_sends(spark, _streamed(spark, data_dir, "sends"))


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid streamed trips in the trip fact's layout."""
    return feed.streamed_fact_rows(spark, _streamed(spark, data_dir, "sends", "fact_trips"))


def stream_daily_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trips, revenue and mean fare per pickup date."""
    root = _streamed(spark, data_dir, "sends", "daily_revenue")
    return spark.read.parquet(f"{root}/daily_revenue").select(
        "pickup_date", "trips", "total_revenue", "avg_fare").orderBy("pickup_date")


def stream_zone_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trips and revenue per 15-minute pickup window and zone."""
    root = _streamed(spark, data_dir, "sends", "zone_windows")
    return spark.read.parquet(f"{root}/zone_windows").select(
        "window_start", "window_end", "pu_location_id", "trips", "revenue")


def stream_zone_window_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup window and zone, trips that came too late to count, and by how much."""
    return feed.late_windows(feed.first_sends(spark, _streamed(spark, data_dir, "sends")))


def stream_late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per publish date and class of delay."""
    return feed.late_message_report(stream_ingest_trip_messages(spark, data_dir))


def stream_publish_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and greatest delay per gateway and publish date."""
    return feed.publish_lag_stats(stream_ingest_trip_messages(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans in which a gateway sent nothing for much longer than usual."""
    return reconcile.feed_outages(prepare(spark).read.parquet(TripInputs.from_dir(data_dir).trip_messages))


def feed_file_matches(spark: SparkSession, data_dir: str, month: str = "2023-03") -> DataFrame:
    """Streamed trips and the month's meter records, paired by closest pickup, and what is left over."""
    feed_trips = stream_dedupe_resent_trips(spark, data_dir).selectExpr(
        "vendor_id", "pu_location_id AS pickup_location_id", "do_location_id AS dropoff_location_id", "pickup_at")
    records = raw_rows(spark, TripInputs.from_dir(data_dir), [month]).selectExpr(
        "VendorID AS vendor_id", "PULocationID AS pickup_location_id", "DOLocationID AS dropoff_location_id",
        "tpep_pickup_datetime AS pickup_at")
    return reconcile.feed_file_matches(feed_trips, records)
