"""Late and corrected months reach every table."""

from __future__ import annotations

import glob
import os

import pytest

from farelane.plans import incremental, star
from farelane.session import prepare
from farelane.sources import Lake
from farelane.sources.files import TripInputs
from tests.compare import assert_same_rows

MONTHS = ["2022-12", "2023-01", "2023-02", "2023-03"]


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, tmp_path_factory):
    """A lake of three months, and the inputs of all four with a corrected second one."""
    prepare(spark)
    root = str(tmp_path_factory.mktemp("incremental"))
    lake = Lake(spark, f"{root}/lake")
    star.refresh(spark, TripInputs.from_dir(small_dir), lake)
    trips = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    trips.where("source_month = '2023-02' AND tpep_pickup_datetime < TIMESTAMP_NTZ '2023-02-15 00:00:00'"
                ).write.parquet(f"{root}/corrected")
    trips.where("source_month <> '2023-02'").write.parquet(f"{root}/others")
    return lake, TripInputs(trip_files=(f"{root}/corrected", f"{root}/others", f"{small_dir}/legacy_trip_records.parquet"))


def files(lake, name):
    found = glob.glob(os.path.join(lake.path(name), "**", "*.parquet"), recursive=True)
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_all_tables_equal_a_full_refresh(spark, refreshed, tmp_path, monkeypatch):
    lake, inputs = refreshed
    before = {name: files(lake, name) for name in ("staged_trips", "yellow_tripdata", "fact_trips", "mart_daily_trips")}
    # The first run stops after the fact; the second one takes up from there.
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "refresh_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_months(spark, inputs, lake, ["2022-12", "2023-02"])
    incremental.refresh_months(spark, inputs, lake, ["2022-12", "2023-02"])

    full = Lake(spark, str(tmp_path))
    star.refresh(spark, inputs, full, MONTHS)
    for name in star.REFRESHED.values():
        columns = full.read(name).columns
        assert_same_rows(lake.read(name).select(*columns).collect(), full.read(name).collect(), name)
    assert lake.read(incremental.OPEN_DATES).count() == 0
    # Days in the middle of untouched months keep their files.
    for name, old in before.items():
        part = "source_month=2023-01" if name == "staged_trips" else "pickup_date=2023-01-15"
        kept = {f: t for f, t in old.items() if part in f}
        assert kept and kept.items() <= files(lake, name).items(), name


def test_runs_of_dates():
    import datetime as dt
    days = [dt.date(2023, 1, 31), dt.date(2023, 2, 1), None, dt.date(2002, 5, 5), dt.date(2023, 2, 3)]
    assert incremental.date_runs(days) == [(days[3], days[3]), (days[0], days[1]), (days[4], days[4])]
