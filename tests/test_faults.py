"""Cases where tables, estimates or payload checks once went wrong."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from farelane.operators.reports import approx_distinct_routes_per_day
from farelane.session import fresh_dir
from farelane.sources import Lake
from farelane.streaming.messages import bad_payload_reason


def test_replace_leaves_no_old_partition(spark):
    lake = Lake(spark, fresh_dir(spark, f"lake-{uuid.uuid4().hex[:6]}"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    lake.replace(rows, "things", partition_by=["part"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.replace(rows.where("n = 2"), "things", partition_by=["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.n for r in lake.read("things").collect()] == [2]


def test_mirrored_null_zones_are_two_routes(spark):
    fact = spark.createDataFrame([("d", 5, None), ("d", None, 5)],
                                 "pickup_date string, pickup_location_id long, dropoff_location_id long")
    assert approx_distinct_routes_per_day(fact).first()["approx_routes"] == 2


def test_payload_is_one_complete_object(spark):
    # Made-up payloads, some broken on purpose.
    cases = {'{"a":1}': None, '{"a":1}\n': None, ' {"a":{"b":[1]}} ': None, '{"a":1}{"b":2}': "invalid_json",
             '{"a":1} x}': "invalid_json", '{"a":1},{"b":2}': "invalid_json", '{"a":': "invalid_json",
             "[1]": "invalid_json", "": "empty_payload"}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r.payload: r.reason for r in df.withColumn("reason", bad_payload_reason(F.col("payload"))).collect()}
    assert got == cases
