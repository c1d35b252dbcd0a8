"""The live daily mart, and worked cases of the feed's checks."""

from __future__ import annotations

import datetime as dt

from farelane.operators import reconcile
from farelane.operators.marts import mart_daily_trips
from farelane.plans import live
from farelane.plans.incremental import ALL, FIRST, start_fact
from farelane.plans.inputs import fact_rows
from farelane.session import fresh_dir
from farelane.sources.files import TripInputs
from farelane.sources.lake import Lake
from farelane.streaming.feed import feed_stream, streamed_fact_rows
from tests.compare import assert_same_rows


def at(text):
    return dt.datetime.fromisoformat(f"2023-03-{text}")


def test_streamed_trips_stand_in_until_the_file_arrives(spark, small_dir):
    inputs, root = TripInputs.from_dir(small_dir), fresh_dir(spark, "live-test")
    spark.read.parquet(inputs.trip_messages).repartition(3).write.parquet(f"{root}/messages")
    lake = Lake(spark, f"{root}/lake")
    start_fact(spark, inputs, lake, FIRST)
    lake.replace(live.live_measures(lake.read("fact_trips")), live.LIVE)
    live.follow_feed(lake, feed_stream(spark, f"{root}/messages", 1), f"{root}/feed")
    streamed = streamed_fact_rows(spark, f"{root}/feed")
    expected = mart_daily_trips(fact_rows(spark, inputs, FIRST).unionByName(streamed)).collect()
    rows = lake.read(live.LIVE).collect()
    assert_same_rows([r[:-1] for r in rows], expected, "open")
    assert sum(r.streamed_trips for r in rows) == streamed.count() > 0
    for _ in range(2):  # closing a month again changes nothing
        live.close_month(spark, inputs, lake, "2023-03", ALL)
        assert_same_rows(lake.read(live.LIVE).collect(),
                         [(*r, 0) for r in mart_daily_trips(fact_rows(spark, inputs)).collect()], "closed")


def test_starts_match_only_if_each_is_the_closest(spark):
    columns = "vendor_id long, pickup_location_id long, dropoff_location_id long, pickup_at timestamp_ntz"
    # Made up for the test: times across midnight, an equal gap on both sides, a repeated row and nulls.
    feed = [(1, 5, 6, at("01 23:59:50")), (1, 5, 6, at("05 10:00:00")), (1, 5, 6, at("05 10:00:00")),
            (2, 5, 6, at("01 08:00:00")), (None, 5, 6, at("01 08:00:00")), (3, 5, 6, None)]
    file = [(1, 5, 6, at("02 00:00:10")), (1, 5, 6, at("05 09:59:00")), (1, 5, 6, at("05 10:01:00")),
            (None, 5, 6, at("01 08:00:00")), (3, 5, 6, None)]
    got = reconcile.feed_file_matches(spark.createDataFrame(feed, columns), spark.createDataFrame(file, columns))
    assert_same_rows(got.collect(), [
        ("both", 1, 5, 6, at("01 23:59:50"), at("02 00:00:10"), 20.0, 1, 1),
        ("both", 1, 5, 6, at("05 10:00:00"), at("05 09:59:00"), -60.0, 2, 1),
        ("file", 1, 5, 6, None, at("05 10:01:00"), None, 0, 1),
        ("feed", 2, 5, 6, at("01 08:00:00"), None, None, 1, 0),
        ("feed", None, 5, 6, at("01 08:00:00"), None, None, 1, 0),
        ("file", None, 5, 6, None, at("01 08:00:00"), None, 0, 1),
        ("feed", 3, 5, 6, None, None, None, 1, 0), ("file", 3, 5, 6, None, None, None, 0, 1)])


def test_outages_within_and_across_hours(spark):
    # Made up for the test: "a" sends each minute, is silent for 20 minutes twice, then stops.
    minutes = [*range(10), *range(30, 50), *range(70, 80)]
    sent = [("a", at("01 08:00:00") + dt.timedelta(minutes=m)) for m in minutes] + [("b", at("01 12:00:00"))]
    messages = spark.createDataFrame([((p,), t) for p, t in [*sent, *sent, (None, at("01 13:00:00"))]],
                                     "attributes struct<producer: string>, publish_time timestamp_ntz")
    assert_same_rows(reconcile.feed_outages(messages).collect(), [
        ("a", at("01 08:09:00"), at("01 08:30:00"), 1260.0, 60.0),
        ("a", at("01 08:49:00"), at("01 09:10:00"), 1260.0, 60.0),
        ("a", at("01 09:19:00"), None, 13260.0, 60.0)])
