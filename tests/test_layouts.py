"""Stored tables are laid out as declared: partition folders and in-file order."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from farelane.plans.ingest import ingest
from farelane.plans.star import build_star, run_tests
from farelane.sources.files import TripInputs
from farelane.sources.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    lk = Lake(spark, root)
    source = ingest(spark, TripInputs.from_dir(small_dir), lk)
    build_star(lk, source)
    run_tests(lk)
    return lk


def _files(lake, name):
    return glob.glob(os.path.join(lake.path(name), "**", "*.parquet"), recursive=True)


def _sorted_within_files(lake, name, column):
    for f in _files(lake, name):
        values = [v for v in pq.read_table(f, columns=[column]).column(0).to_pylist() if v is not None]
        assert values == sorted(values), f"{f} not sorted by {column}"


def test_partitioned_tables_have_day_folders(lake):
    for name in ("yellow_tripdata", "fact_trips", "mart_daily_trips", "mart_hourly_trips"):
        folders = glob.glob(os.path.join(lake.path(name), "pickup_date=*"))
        assert folders, name
    null_days = lake.read("yellow_tripdata").filter("tpep_pickup_datetime IS NULL").count()
    null_folder = glob.glob(os.path.join(lake.path("yellow_tripdata"), "pickup_date=__HIVE_DEFAULT_PARTITION__"))
    assert bool(null_folder) == (null_days > 0)


def test_files_are_sorted_as_declared(lake):
    _sorted_within_files(lake, "yellow_tripdata", "PULocationID")
    _sorted_within_files(lake, "fact_trips", "pickup_location_id")
    _sorted_within_files(lake, "mart_hourly_trips", "hour_of_day")
    _sorted_within_files(lake, "mart_location_trips", "pickup_location_id")


def test_counts_and_tests_are_recorded(lake):
    counts = {r["source_month"]: r for r in lake.read("month_row_counts").collect()}
    assert set(counts) == {"2023-01", "2023-02", "2023-03"}
    assert all(r["kept_rows"] <= r["raw_rows"] for r in counts.values())
    assert lake.read("model_tests").count() == 6


STORED = ["staged_trips", "yellow_tripdata", "month_row_counts", "dim_datetime", "dim_zones",
          "fact_trips", "mart_daily_trips", "mart_hourly_trips", "mart_location_trips", "model_tests"]


def test_rebuilding_gives_the_same_tables(lake, spark, small_dir):
    before = {n: sorted(map(str, lake.read(n).collect())) for n in STORED}
    source = ingest(spark, TripInputs.from_dir(small_dir), lake)
    build_star(lake, source)
    run_tests(lake)
    after = {n: sorted(map(str, lake.read(n).collect())) for n in STORED}
    for name in STORED:
        assert before[name] == after[name], name
