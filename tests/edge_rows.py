"""Sixteen hand-made trip rows covering the filter and key edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.schema import DECLARED_SCHEMA


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# vendor, pickup, dropoff, PU, DO, distance, fare, tip, total
EDGE = [
    (1, "2023-01-01 10:00:50", "2023-01-01 10:01:10", 50, 51, 1.0, 10.0, 2.0, 12.0),
    (1, "2023-01-01 10:00:50", "2023-01-01 10:20:50", 50, 51, 3.0, 20.0, None, 20.0),
    (2, "2023-01-02 23:50:00", "2023-01-03 00:10:00", 100, 101, 2.0, 0.0, 1.0, 4.0),
    (1, "2023-01-07 08:00:00", "2023-01-07 08:10:00", 1, 23, 1.0, 8.0, 0.0, 8.0),
    (1, "2023-01-07 08:00:00", "2023-01-07 08:15:00", 12, 3, 2.0, 12.0, 2.0, 14.0),
    (None, "2023-01-02 09:00:00", "2023-01-02 09:30:00", 150, 151, 4.0, 16.0, 4.0, 20.0),
    (2, "2023-01-02 09:10:00", "2023-01-02 09:20:00", None, 200, 1.0, 6.0, 0.0, 6.0),
    (2, "2008-12-31 23:00:00", "2008-12-31 23:05:00", 201, 0, 1.0, 5.0, 1.0, 6.0),
    (1, "2023-01-04 12:00:00", "2023-01-04 12:10:00", 77, 78, 1.0, -5.0, 0.0, 5.0),
    (1, "2023-01-04 12:00:00", "2023-01-04 12:10:00", 77, 78, 1.0, None, 0.0, 5.0),
    (1, "2023-01-04 12:00:00", "2023-01-04 12:10:00", 77, 78, 1.0, float("nan"), 0.0, 5.0),
    (1, None, "2023-01-02 12:00:00", 50, 51, 1.0, 5.0, 0.0, 5.0),
    (1, "2023-01-02 12:00:00", None, 50, 51, 1.0, 5.0, 0.0, 5.0),
    (1, "2023-01-05 12:00:00", "2023-01-05 12:00:00", 265, 51, 1.0, 5.0, 0.0, 5.0),
    (1, "2023-01-02 13:00:00", "2023-01-02 13:10:00", 50, 51, 0.0, 5.0, 0.0, 5.0),
    (1, "2023-01-02 14:00:00", "2023-01-02 14:10:00", 50, 51, 1.0, 5.0, 0.0, 0.0),
]


def edge_rows(spark: SparkSession) -> DataFrame:
    rows = []
    for v, pu_t, do_t, pu, do, dist, fare, tip, total in EDGE:
        rows.append((v, _t(pu_t), _t(do_t), 1, dist, 1, "N", pu, do, 1, fare, 0.5, 0.5, tip, 0.0,
                     0.5, total, 0.0, "2023-01"))
    schema = DECLARED_SCHEMA.add("source_month", "string")
    return spark.createDataFrame(rows, schema)
