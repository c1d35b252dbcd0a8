"""Incremental maintenance: take new, late or corrected months into stored tables.

Only the pickup dates that a month's rows have now, or had before, are rebuilt.
Each is rebuilt from the staged rows of every month, so rows of other months that
share the date stay, and dates left without rows vanish.

The dates are stored before anything else changes and forgotten at the end.  So a
run that stopped midway can be repeated: it still knows which dates the old rows
had, and rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.marts import mart_daily_trips, mart_hourly_trips, mart_location_trips
from farelane.operators.star import dim_datetime, dim_zones, fact_trips
from farelane.plans.ingest import (
    SOURCE,
    STAGED,
    count_months,
    rebuild_source,
    record_counts,
    source_table,
    stage_months,
)
from farelane.plans.star import COLUMNS, LAYOUTS, read_model, run_tests, store_model
from farelane.schema import DECLARED_NAMES, PICKUP, SOURCE_MONTH
from farelane.session import fresh_dir, prepare
from farelane.sources.files import TripInputs, conform_trip_files
from farelane.sources.lake import Lake

#: Pickup dates that a run has begun to rebuild.
OPEN_DATES = "dates_to_rebuild"
DAY = dt.timedelta(days=1)

Dates = Collection[dt.date | None]


def staged_dates(lake: Lake, months: Sequence[str]) -> set[dt.date | None]:
    """Pickup dates of the months' staged rows (one row per date, so small)."""
    if not lake.exists(STAGED):
        return set()
    rows = lake.read(STAGED).filter(F.col(SOURCE_MONTH).isin(list(months)))
    return {r["d"] for r in rows.select(F.to_date(PICKUP).alias("d")).distinct().collect()}


def date_runs(dates: Iterable[dt.date | None]) -> list[tuple[dt.date, dt.date]]:
    """The first and last date of each run of consecutive dates."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in sorted(d for d in dates if d is not None):
        if runs and day - runs[-1][1] <= DAY:
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def picked_up_on(dates: Dates) -> Column:
    """Whether a trip's pickup is on one of the dates; None stands for no pickup.

    One range for each run of dates reaches the Parquet scan, so a stray date
    years away doesn't make it read all between.
    """
    found = F.col(PICKUP).isNull() if None in dates else F.lit(False)
    for first, last in date_runs(dates):
        low, high = (F.lit(day).cast("timestamp_ntz") for day in (first, last + DAY))
        found = found | ((F.col(PICKUP) >= low) & (F.col(PICKUP) < high))
    return found


def on_dates(df: DataFrame, dates: Dates) -> DataFrame:
    """A stored table's partitions of the dates."""
    day = F.col("pickup_date")
    wanted = day.isin([d for d in dates if d is not None])
    return df.filter(wanted | day.isNull() if None in dates else wanted)


def staged_for_dates(lake: Lake, dates: Dates, months: Sequence[str] | None = None) -> DataFrame:
    """Staged rows picked up on the dates, of all staged months or of ``months``."""
    staged = lake.read(STAGED)
    if months is not None:
        staged = staged.filter(F.col(SOURCE_MONTH).isin(list(months)))
    return staged.filter(picked_up_on(dates)).select(*DECLARED_NAMES)


def rebuild_dates(lake: Lake, name: str, rows: DataFrame, dates: Dates, sort_by: Sequence[str] = ()) -> None:
    """Replace the dates' partitions of a table by ``rows``; dates without rows are emptied."""
    held, now = ({r[0] for r in df.select("pickup_date").distinct().collect()}
                 for df in (on_dates(lake.read(name), dates), rows))
    lake.overwrite_partitions(rows, name, ["pickup_date"], sort_by=sort_by,
                              emptied=[{"pickup_date": day} for day in held - now])


def stage_and_note(spark: SparkSession, inputs: TripInputs, lake: Lake, months: Sequence[str]) -> set[dt.date | None]:
    """Stage the months; return the pickup dates that their rows have or had."""
    raw = conform_trip_files(spark, list(inputs.trip_files), list(months))
    counts = count_months(raw, months)
    before = staged_dates(lake, months)
    if lake.exists(OPEN_DATES):
        before |= {r[0] for r in lake.read(OPEN_DATES).collect()}
    lake.replace(spark.createDataFrame([(d,) for d in before], "pickup_date date"), OPEN_DATES)
    stage_months(lake, raw, months, counts)
    record_counts(lake, counts)
    return before | staged_dates(lake, months)


def close_dates(lake: Lake) -> None:
    """Forget the noted dates: all tables have them."""
    lake.replace(lake.read(OPEN_DATES).limit(0), OPEN_DATES)


def merge_fact(lake: Lake, dates: Dates, source: DataFrame) -> None:
    """Rebuild the fact's partitions of the dates from their source rows."""
    rebuild_dates(lake, "fact_trips", fact_trips(source).select(*COLUMNS["fact_trips"]), dates,
                  LAYOUTS["fact_trips"][1])


def merge_month(spark: SparkSession, inputs: TripInputs, lake: Lake, month: str,
                all_months: Sequence[str]) -> list[dt.date]:
    """Stage ``month`` and rebuild the fact of the dates it touches; return them."""
    dates = sorted(stage_and_note(spark, inputs, lake, [month]) - {None})
    merge_fact(lake, dates, staged_for_dates(lake, dates, all_months))
    close_dates(lake)
    return dates


def refresh_marts(lake: Lake, dates: Dates, source: DataFrame) -> None:
    """Recompute the daily and hourly marts for ``dates`` only, from their source rows."""
    fact = on_dates(lake.read("fact_trips"), dates)
    rebuild_dates(lake, "mart_daily_trips", mart_daily_trips(fact).select(*COLUMNS["mart_daily_trips"]), dates)
    rebuild_dates(lake, "mart_hourly_trips",
                  mart_hourly_trips(fact, dim_datetime(source)).select(*COLUMNS["mart_hourly_trips"]), dates,
                  LAYOUTS["mart_hourly_trips"][1])


def refresh_months(spark: SparkSession, inputs: TripInputs, lake: Lake, months: Sequence[str]) -> None:
    """Take new, late or corrected months into all tables of a refreshed lake.

    Afterwards the tables equal those of a full refresh over all staged months.
    Staged months and pickup dates that the months don't touch keep their files.
    The dimensions and the location mart, which have no dates, are computed anew
    from the few columns they need.
    """
    prepare(spark)
    dates = stage_and_note(spark, inputs, lake, months)
    rows = staged_for_dates(lake, dates).withColumn("pickup_date", F.to_date(PICKUP))
    rebuild_dates(lake, SOURCE, rows, dates, ["PULocationID"])
    touched = on_dates(lake.read(SOURCE), dates).select(*DECLARED_NAMES)
    merge_fact(lake, dates, touched)
    refresh_marts(lake, dates, touched)
    source = source_table(lake)
    store_model(lake, "dim_datetime", dim_datetime(source))
    store_model(lake, "dim_zones", dim_zones(source))
    store_model(lake, "mart_location_trips", mart_location_trips(lake.read("fact_trips"), lake.read("dim_zones")))
    run_tests(lake)
    close_dates(lake)


def start_fact(spark: SparkSession, inputs: TripInputs, lake: Lake, first: Sequence[str]) -> None:
    """Stage ``first`` months and store their source table and fact."""
    prepare(spark)
    raw = conform_trip_files(spark, list(inputs.trip_files), list(first))
    stage_months(lake, raw, list(first), count_months(raw, list(first)))
    source = rebuild_source(lake, list(first))
    store_model(lake, "fact_trips", fact_trips(source))


def start_marts(lake: Lake) -> None:
    """Store the daily and hourly marts of the stored fact and source table."""
    fact = lake.read("fact_trips")
    source = lake.read("yellow_tripdata").select(*DECLARED_NAMES)
    store_model(lake, "mart_daily_trips", mart_daily_trips(fact))
    store_model(lake, "mart_hourly_trips", mart_hourly_trips(fact, dim_datetime(source)))


def merge_and_refresh(spark: SparkSession, inputs: TripInputs, lake: Lake, month: str,
                      all_months: Sequence[str]) -> list[dt.date]:
    """Merge ``month`` into the fact, then refresh both marts for the dates it touched."""
    dates = merge_month(spark, inputs, lake, month, all_months)
    refresh_marts(lake, dates, staged_for_dates(lake, dates, all_months))
    return dates


FIRST = ["2023-01", "2023-02"]
ALL = ["2023-01", "2023-02", "2023-03"]


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact of January and February, then March merged in by touched dates."""
    inputs, lake = TripInputs.from_dir(data_dir), Lake(spark, fresh_dir(spark, "incremental"))
    start_fact(spark, inputs, lake, FIRST)
    merge_month(spark, inputs, lake, "2023-03", ALL)
    return read_model(lake, "fact_trips")


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and hourly marts of January and February, refreshed after merging March."""
    inputs, lake = TripInputs.from_dir(data_dir), Lake(spark, fresh_dir(spark, "incremental"))
    start_fact(spark, inputs, lake, FIRST)
    start_marts(lake)
    merge_and_refresh(spark, inputs, lake, "2023-03", ALL)
    return read_model(lake, "mart_daily_trips")


def restage(spark: SparkSession, lake: Lake, files: Sequence[str], months: Sequence[str]) -> DataFrame:
    """Stage ``months`` again from ``files``, replacing only those months' staged rows."""
    prepare(spark)
    raw = conform_trip_files(spark, list(files), list(months))
    stage_months(lake, raw, list(months), count_months(raw, list(months)))
    return lake.read(STAGED).select(*DECLARED_NAMES, SOURCE_MONTH)
