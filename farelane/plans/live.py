"""A daily mart that is current while a month is still open.

Until a month's file arrives, its streamed trips stand in for it.  The mart is
small (a row per date), so each update replaces it in one step: readers see all of
an update or nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.marts import trip_measures
from farelane.plans.incremental import ALL, FIRST, merge_month, on_dates, start_fact
from farelane.schema import FACT_COLUMNS, MEASURE_COLUMNS
from farelane.session import fresh_dir
from farelane.sources.files import TripInputs
from farelane.sources.lake import Lake
from farelane.streaming.feed import feed_stream, run_feed, stream_path_for_file, streamed_fact_rows

LIVE = "live_daily_mart"


def live_measures(arrived: DataFrame, streamed: DataFrame | None = None) -> DataFrame:
    """The daily mart over trips of files and of the feed, and how many were streamed."""
    rows = arrived.select(*FACT_COLUMNS, F.lit(0).alias("streamed"))
    if streamed is not None:
        rows = rows.unionByName(streamed.select(*FACT_COLUMNS, F.lit(1).alias("streamed")))
    return rows.groupBy("pickup_date").agg(*trip_measures(), F.sum("streamed").alias("streamed_trips")).select(
        "pickup_date", *MEASURE_COLUMNS, "streamed_trips")


def update_live_mart(lake: Lake, dates: Collection[date], feed_root: str | None = None) -> None:
    """Compute the dates anew from the stored fact and, with ``feed_root``, its streamed trips."""
    streamed = streamed_fact_rows(lake.spark, feed_root, dates) if feed_root else None
    fresh = live_measures(on_dates(lake.read("fact_trips"), dates), streamed)
    kept = lake.read(LIVE).where(~F.col("pickup_date").isin(list(dates)))
    lake.replace(kept.unionByName(fresh), LIVE)


def follow_feed(lake: Lake, feed: DataFrame, feed_root: str, every: str | None = None):
    """Stream an open month's trips into the mart; return the streaming query.

    A batch that runs again computes the same dates again, so no trip counts twice.
    """
    return run_feed(feed, feed_root, ("sends", "fact_trips"), every,
                    then=lambda dates: update_live_mart(lake, dates, feed_root))


def close_month(spark: SparkSession, inputs: TripInputs, lake: Lake, month: str, months: Sequence[str]) -> None:
    """Swap the streamed trips in the mart for the month's file, which has arrived.

    Stop the month's stream before.  If a run fails, the mart stays as it was, and
    the run can be repeated.
    """
    streamed = {r[0] for r in lake.read(LIVE).where("streamed_trips > 0").select("pickup_date").collect()}
    update_live_mart(lake, streamed | set(merge_month(spark, inputs, lake, month, months)))


def live_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with March streamed on top of two files, then with March's file in its place."""
    inputs, root = TripInputs.from_dir(data_dir), fresh_dir(spark, "live")
    lake = Lake(spark, f"{root}/lake")
    start_fact(spark, inputs, lake, FIRST)
    lake.replace(live_measures(lake.read("fact_trips")), LIVE)
    follow_feed(lake, feed_stream(spark, stream_path_for_file(inputs.trip_messages)), f"{root}/feed")
    is_open = lake.read(LIVE)
    close_month(spark, inputs, lake, "2023-03", ALL)
    return is_open.select(F.lit("open").alias("phase"), "*").unionByName(
        lake.read(LIVE).select(F.lit("closed").alias("phase"), "*"))
