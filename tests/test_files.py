"""Monthly files on disk: drift, missing months, reruns, time zones and layout."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelane.plans.ingest import MissingMonthError, ingest, stage_months, count_months
from farelane.schema import DECLARED_NAMES
from farelane.sources.files import ConformError, TripInputs, conform_trip_files, monthly_files
from farelane.sources.lake import Lake

BASE = {
    "VendorID": pa.array([1, 2], pa.int64()),
    "tpep_pickup_datetime": pa.array([dt.datetime(2023, 1, 5, 8), dt.datetime(2023, 1, 6, 9)], pa.timestamp("us")),
    "tpep_dropoff_datetime": pa.array([dt.datetime(2023, 1, 5, 8, 20), dt.datetime(2023, 1, 6, 9, 5)],
                                      pa.timestamp("us")),
    "passenger_count": pa.array([1, None], pa.int64()),
    "trip_distance": pa.array([1.5, 2.0]),
    "RatecodeID": pa.array([1, 1], pa.int64()),
    "store_and_fwd_flag": pa.array(["N", "Y"]),
    "PULocationID": pa.array([10, 20], pa.int64()),
    "DOLocationID": pa.array([11, 21], pa.int64()),
    "payment_type": pa.array([1, 2], pa.int64()),
    "fare_amount": pa.array([10.0, 0.0]),
    "extra": pa.array([0.5, 0.5]),
    "mta_tax": pa.array([0.5, 0.5]),
    "tip_amount": pa.array([1.0, 0.0]),
    "tolls_amount": pa.array([0.0, 0.0]),
    "improvement_surcharge": pa.array([0.3, 0.3]),
    "total_amount": pa.array([12.3, 1.3]),
    "congestion_surcharge": pa.array([2.5, 2.5]),
}


def month_table(month: str, **changes) -> pa.Table:
    year, mon = map(int, month.split("-"))
    cols = dict(BASE)
    cols["tpep_pickup_datetime"] = pa.array([dt.datetime(year, mon, 5, 8), dt.datetime(year, mon, 6, 9)],
                                            pa.timestamp("us"))
    cols["tpep_dropoff_datetime"] = pa.array([dt.datetime(year, mon, 5, 8, 20), dt.datetime(year, mon, 6, 9, 5)],
                                             pa.timestamp("us"))
    for k, v in changes.items():
        if v is None:
            cols.pop(k)
        else:
            cols[k] = v
    return pa.table(cols)


def write_month(root, month, table, version="2.6"):
    path = os.path.join(root, f"yellow_tripdata_{month}.parquet")
    pq.write_table(table, path, version=version)
    return path


def test_only_requested_months_are_read(spark, tmp_path):
    for m in ("2023-01", "2023-02", "2023-03", "2023-04"):
        write_month(tmp_path, m, month_table(m))
    months = ["2023-01", "2023-02", "2023-03"]
    df = conform_trip_files(spark, monthly_files(str(tmp_path), months), months)
    counts = {r["source_month"]: r["count"] for r in df.groupBy("source_month").count().collect()}
    assert counts == {m: 2 for m in months}


def test_drifted_types_conform(spark, tmp_path):
    a = write_month(tmp_path, "2023-01", month_table(
        "2023-01", passenger_count=pa.array([1.0, None]), VendorID=pa.array([1, 2], pa.int32()),
        PULocationID=pa.array([10, 20], pa.int32())))
    b = write_month(tmp_path, "2023-02", month_table("2023-02"))
    df = conform_trip_files(spark, [a, b])
    assert df.columns == [*DECLARED_NAMES, "source_month"]
    types = dict(df.dtypes)
    assert types["passenger_count"] == "bigint" and types["VendorID"] == "bigint"
    assert types["PULocationID"] == "bigint" and types["tpep_pickup_datetime"] == "timestamp_ntz"
    rows = df.filter(F.col("source_month") == "2023-01").orderBy("VendorID").collect()
    assert [r["passenger_count"] for r in rows] == [1, None]


def test_extra_missing_and_cased_columns(spark, tmp_path):
    t = month_table("2023-01", congestion_surcharge=None, Airport_fee=pa.array([1.25, 0.0]))
    t = t.rename_columns(["vendorid" if c == "VendorID" else c for c in t.column_names])
    path = write_month(tmp_path, "2023-01", t)
    df = conform_trip_files(spark, [path])
    assert "Airport_fee" not in df.columns
    rows = df.orderBy("VendorID").collect()
    assert [r["VendorID"] for r in rows] == [1, 2]
    assert all(r["congestion_surcharge"] is None for r in rows)


def test_zoned_times_become_utc_wall_clock(spark, tmp_path):
    zoned = pa.array([dt.datetime(2022, 12, 5, 8, tzinfo=dt.timezone.utc),
                      dt.datetime(2022, 12, 6, 9, tzinfo=dt.timezone.utc)], pa.timestamp("us", tz="UTC"))
    path = write_month(tmp_path, "2022-12", month_table("2022-12", tpep_pickup_datetime=zoned))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from farelane.session import prepare
        prepare(spark)
        got = conform_trip_files(spark, [path]).orderBy("VendorID").first()["tpep_pickup_datetime"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2022, 12, 5, 8)


def test_missing_month_fails_before_any_write(spark, tmp_path):
    write_month(tmp_path, "2023-01", month_table("2023-01"))
    files = monthly_files(str(tmp_path), ["2023-01"]) + [str(tmp_path / "yellow_tripdata_2023-01.parquet")]
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(MissingMonthError):
        ingest(spark, TripInputs(trip_files=tuple(files[:1])), lake, ["2023-01", "2023-02"])
    assert not glob.glob(str(tmp_path / "lake" / "staged_trips" / "*"))


def test_nanosecond_times_fail_naming_the_file(spark, tmp_path):
    ns = pa.array([dt.datetime(2023, 1, 5, 8), dt.datetime(2023, 1, 6, 9)], pa.timestamp("ns"))
    path = write_month(tmp_path, "2023-01", month_table("2023-01", tpep_pickup_datetime=ns))
    with pytest.raises(ConformError, match="yellow_tripdata_2023-01"):
        conform_trip_files(spark, [path]).collect()


def test_non_whole_double_for_integer_column_fails(spark, tmp_path):
    path = write_month(tmp_path, "2023-01", month_table("2023-01", passenger_count=pa.array([1.5, 2.0])))
    with pytest.raises(Exception, match="not a whole number"):
        conform_trip_files(spark, [path]).collect()


def test_rerun_removes_month_whose_fares_all_turned_negative(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for m in ("2023-01", "2023-02"):
        write_month(raw_dir, m, month_table(m))
    lake = Lake(spark, str(tmp_path / "lake"))
    months = ["2023-01", "2023-02"]
    raw = conform_trip_files(spark, monthly_files(str(raw_dir), months), months)
    staged = stage_months(lake, raw, months, count_months(raw, months))
    assert staged.count() == 4
    write_month(raw_dir, "2023-02", month_table("2023-02", fare_amount=pa.array([-1.0, -2.0])))
    raw2 = conform_trip_files(spark, monthly_files(str(raw_dir), ["2023-02"]), ["2023-02"])
    stage_months(lake, raw2, ["2023-02"], count_months(raw2, ["2023-02"]))
    after = lake.read("staged_trips")
    counts = {r["source_month"]: r["count"] for r in after.groupBy("source_month").count().collect()}
    assert counts == {"2023-01": 2}


def test_hour_key_ignores_session_zone(spark, tmp_path):
    t = month_table("2023-03", tpep_pickup_datetime=pa.array(
        [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12, 3, 30)], pa.timestamp("us")),
        tpep_dropoff_datetime=pa.array(
        [dt.datetime(2023, 3, 12, 2, 50), dt.datetime(2023, 3, 12, 3, 50)], pa.timestamp("us")))
    path = write_month(tmp_path, "2023-03", t)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    from farelane.plans.inputs import fact_rows
    try:
        keys = sorted(r[0] for r in fact_rows(spark, TripInputs(trip_files=(path,)), ["2023-03"])
                      .select("pickup_datetime_id").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys == ["2023031202", "2023031203"]


def test_source_table_layout_is_partitioned_by_day_and_sorted_by_zone(spark, tmp_path):
    n = 400
    pickups = [dt.datetime(2023, 1, 1 + i % 3, i % 24, i % 60) for i in range(n)]
    cols = {}
    for k, v in BASE.items():
        cols[k] = pa.array([v[i % 2].as_py() for i in range(n)], v.type)
    cols["tpep_pickup_datetime"] = pa.array(pickups, pa.timestamp("us"))
    cols["tpep_dropoff_datetime"] = pa.array([p + dt.timedelta(minutes=9) for p in pickups], pa.timestamp("us"))
    cols["PULocationID"] = pa.array([(i * 37) % 265 + 1 for i in range(n)], pa.int64())
    path = write_month(tmp_path, "2023-01", pa.table(cols))
    lake = Lake(spark, str(tmp_path / "lake"))
    first = sorted(ingest(spark, TripInputs(trip_files=(path,)), lake, ["2023-01"]).collect())
    assert len(first) == n
    table = lake.path("yellow_tripdata")
    assert os.path.dirname(table) == str(tmp_path / "lake" / "yellow_tripdata")
    days = sorted(os.path.basename(p) for p in glob.glob(os.path.join(table, "pickup_date=*")))
    assert days == ["pickup_date=2023-01-01", "pickup_date=2023-01-02", "pickup_date=2023-01-03"]
    for f in glob.glob(os.path.join(table, "pickup_date=*", "*.parquet")):
        zones = pq.read_table(f, columns=["PULocationID"]).column(0).to_pylist()
        assert zones == sorted(zones)
    again = ingest(spark, TripInputs(trip_files=(path,)), lake, ["2023-01"])
    assert sorted(again.collect()) == first


def test_unconvertible_column_fails_naming_the_file(spark, tmp_path):
    path = write_month(tmp_path, "2023-01", month_table("2023-01", PULocationID=pa.array(["10", "20"])))
    with pytest.raises(ConformError, match="yellow_tripdata_2023-01.*PULocationID"):
        conform_trip_files(spark, [path])
