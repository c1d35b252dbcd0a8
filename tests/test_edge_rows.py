"""Worked expectations on hand-made edge rows (filters, keys, dimensions, marts)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane.functions.predicates import non_negative
from farelane.operators import marts, quality, reports
from farelane.operators.star import dim_datetime, dim_zones, fact_trips
from farelane.schema import DECLARED_NAMES
from tests.edge_rows import edge_rows


@pytest.fixture(scope="module")
def staged(spark):
    return edge_rows(spark).filter(non_negative("fare_amount"))


@pytest.fixture(scope="module")
def source(staged):
    return staged.select(*DECLARED_NAMES)


@pytest.fixture(scope="module")
def fact(source):
    return fact_trips(source)


def test_ingest_filter_keeps_zero_and_drops_negative_null_nan(staged):
    assert staged.count() == 13


def test_dim_datetime_has_24_rows_per_seen_date_plus_null(source):
    dim = dim_datetime(source)
    assert dim.count() == 168
    dates = {r[0] for r in dim.select(F.to_date("datetime_timestamp")).distinct().collect()}
    assert dt.date(2023, 1, 4) not in dates and dt.date(2023, 1, 6) not in dates
    assert dt.date(2023, 1, 3) in dates
    nulls = dim.filter(F.col("datetime_id").isNull())
    assert nulls.count() == 24
    assert nulls.filter(F.col("is_weekend")).count() == 0
    sunday = dim.filter(F.col("datetime_id") == "2023010110").first()
    assert sunday["weekday"] == 1 and sunday["is_weekend"] is True


def test_dim_zones_placeholder_boroughs(source):
    dim = {r["location_id"]: r for r in dim_zones(source).collect()}
    assert len(dim) == 15
    for z in (0, 201, 265, None):
        assert dim[z]["borough"] == "Staten Island"
    assert dim[None]["zone"] is None
    assert dim[50]["borough"] == "Manhattan" and dim[50]["zone"] == "Zone 50"
    assert dim[51]["borough"] == "Brooklyn" and dim[150]["borough"] == "Queens"
    assert dim[151]["borough"] == "Bronx"


def test_fact_rows_and_durations(fact):
    rows = fact.orderBy("pickup_datetime_id", "trip_duration_minutes").collect()
    assert len(rows) == 8
    assert sorted(r["trip_duration_minutes"] for r in rows) == sorted([0, 20, 20, 10, 15, 30, 10, 5])
    ids = [r["trip_id"] for r in rows]
    assert sum(i is None for i in ids) == 2
    first = [r for r in rows if r["pickup_datetime_id"] == "2023010110"]
    assert first[0]["trip_id"] == first[1]["trip_id"]
    assert first[0]["trip_id"].startswith("20230101100050_")


def test_daily_mart(fact):
    got = {r["pickup_date"]: r for r in marts.mart_daily_trips(fact).collect()}
    assert list(got) == sorted(got)
    assert got[dt.date(2008, 12, 31)]["trip_count"] == 1
    d2 = got[dt.date(2023, 1, 2)]
    assert d2["trip_count"] == 3 and d2["total_revenue"] == 30
    assert d2["avg_distance"] == pytest.approx(7 / 3) and d2["avg_fare"] == pytest.approx(22 / 3)
    assert d2["avg_tip"] == pytest.approx(5 / 3) and d2["avg_total"] == 10
    d1 = got[dt.date(2023, 1, 1)]
    assert d1["avg_tip"] == 2 and d1["total_revenue"] == 32
    assert got[dt.date(2023, 1, 7)]["avg_distance"] == 1.5


def test_hourly_and_location_marts(fact, source):
    hourly = marts.mart_hourly_trips(fact, dim_datetime(source)).collect()
    assert len(hourly) == 5 and sum(r["trip_count"] for r in hourly) == 8
    weekend = {(r["pickup_date"], r["hour_of_day"]) for r in hourly if r["is_weekend"]}
    assert weekend == {(dt.date(2023, 1, 1), 10), (dt.date(2023, 1, 7), 8)}
    loc = marts.mart_location_trips(fact, dim_zones(source)).collect()
    assert len(loc) == 6 and sum(r["trip_count"] for r in loc) == 7
    assert loc[0]["pickup_location_id"] == 50 and loc[0]["trip_count"] == 2


def test_key_tests_and_tiles(fact, source):
    results = {(r["model"], r["test"]): r["failures"]
               for r in quality.key_tests(dim_zones(source), dim_datetime(source), fact).collect()}
    assert results[("dim_zones", "unique")] == 0 and results[("dim_datetime", "unique")] == 0
    assert results[("fact_trips", "unique")] == 2
    assert results[("dim_zones", "not_null")] == 1
    assert results[("dim_datetime", "not_null")] == 24
    assert results[("fact_trips", "not_null")] == 2
    loc = marts.mart_location_trips(fact, dim_zones(source))
    boroughs = {r["borough"]: r["trip_count"] for r in reports.trips_by_borough(loc).collect()}
    assert boroughs == {"Manhattan": 4, "Brooklyn": 1, "Queens": 1, "Staten Island": 1}
    kpi = reports.kpi_summary(fact).first()
    assert kpi["total_trips"] == 8 and kpi["total_revenue"] == 90
    assert kpi["revenue_per_trip"] == 11.25 and kpi["avg_distance"] == 1.875


def test_kpi_of_no_trips(fact):
    kpi = reports.kpi_summary(fact.limit(0)).first()
    assert kpi["total_trips"] == 0 and kpi["total_revenue"] is None
    assert kpi["revenue_per_trip"] is None and kpi["avg_distance"] is None


def test_invalid_reasons_cover_every_rejected_row(staged, fact):
    reasons = {r["reason"]: r["rows"] for r in quality.invalid_trip_reasons(staged).collect()}
    assert sum(reasons.values()) + fact.count() == staged.count()
    assert reasons == {"null_pickup": 1, "null_dropoff": 1, "dropoff_not_after_pickup": 1,
                       "distance_not_positive": 1, "total_not_positive": 1}
