"""Monthly ingest: scan, count, filter fares, stage per month, rebuild the source table.

Stored layout under a lake root:

* ``staged_trips``: conformed rows with a usable fare, partitioned by
  ``source_month``; a run replaces only the months it stages.
* ``quarantined_fares``: rows the fare filter drops, with the reason,
  partitioned by ``source_month``.
* ``yellow_tripdata``: the source trip table, partitioned by pickup date
  and sorted by pickup zone within files.
* ``month_row_counts``: raw and kept rows of each staged month.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.predicates import non_negative
from farelane.plans.inputs import raw_rows
from farelane.schema import DECLARED_NAMES, DECLARED_SCHEMA, DEFAULT_MONTHS, PICKUP, SOURCE_MONTH
from farelane.session import fresh_dir, prepare
from farelane.sources.files import TripInputs, conform_trip_files, month_row_counts
from farelane.sources.lake import Lake

log = logging.getLogger("farelane.ingest")

STAGED = "staged_trips"
QUARANTINE = "quarantined_fares"
SOURCE = "yellow_tripdata"
COUNTS = "month_row_counts"

STAGED_SCHEMA = T.StructType([*DECLARED_SCHEMA.fields, T.StructField(SOURCE_MONTH, T.StringType())])


class MissingMonthError(FileNotFoundError):
    """A requested month has no rows on disk."""


def count_months(raw: DataFrame, months: Sequence[str]) -> dict[str, tuple[int, int]]:
    """(raw, kept) row counts of each requested month; fails if one is empty.

    One aggregation over the month column and fare only; its result has
    one row per month.
    """
    counts = {r[SOURCE_MONTH]: (r["raw_rows"], r["kept_rows"]) for r in month_row_counts(raw).collect()}
    missing = [m for m in months if counts.get(m, (0, 0))[0] == 0]
    if missing:
        raise MissingMonthError(f"no rows on disk for requested months: {', '.join(missing)}")
    for m in months:
        log.info("month %s: %d raw rows, %d kept", m, *counts[m])
    return {m: counts[m] for m in months}


def fare_reject_reason() -> F.Column:
    fare = F.col("fare_amount")
    return (
        F.when(fare.isNull(), F.lit("null_fare"))
        .when(F.isnan(fare), F.lit("nan_fare"))
        .when(fare < 0, F.lit("negative_fare"))
    )


def stage_months(lake: Lake, raw: DataFrame, months: Sequence[str],
                 counts: dict[str, tuple[int, int]]) -> DataFrame:
    """Write the kept rows of each month, replacing only those months.

    Rows are written by the tasks that read them: a monthly file gives files of
    its month, as many as it has splits, and nothing is shuffled.  A month whose rows are all dropped still loses its earlier copy.
    """
    if not lake.exists(STAGED):
        lake.register(STAGED, STAGED_SCHEMA, [SOURCE_MONTH])
    kept = raw.filter(non_negative("fare_amount"))
    emptied = [{SOURCE_MONTH: m} for m in months if counts[m][1] == 0]
    lake.overwrite_partitions(kept, STAGED, [SOURCE_MONTH], emptied=emptied, rebalance=False)
    return lake.read(STAGED).filter(F.col(SOURCE_MONTH).isin(list(months)))


def quarantine_months(lake: Lake, raw: DataFrame, months: Sequence[str],
                      counts: dict[str, tuple[int, int]]) -> DataFrame:
    """Write the rows the fare filter drops, with their reason, per month."""
    schema = T.StructType([*DECLARED_SCHEMA.fields, T.StructField("reject_reason", T.StringType()),
                           T.StructField(SOURCE_MONTH, T.StringType())])
    if not lake.exists(QUARANTINE):
        lake.register(QUARANTINE, schema, [SOURCE_MONTH])
    rejected = raw.withColumn("reject_reason", fare_reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )
    emptied = [{SOURCE_MONTH: m} for m in months if counts[m][0] == counts[m][1]]
    lake.overwrite_partitions(rejected, QUARANTINE, [SOURCE_MONTH], emptied=emptied)
    return lake.read(QUARANTINE).filter(F.col(SOURCE_MONTH).isin(list(months)))


def source_layout(staged: DataFrame) -> DataFrame:
    """Staged rows as the source table stores them, with their pickup date."""
    return staged.select(*DECLARED_NAMES, F.to_date(PICKUP).alias("pickup_date"))


def rebuild_source(lake: Lake, months: Sequence[str]) -> DataFrame:
    """Replace the source table from the staged months, in one step for its readers.

    Partitioned by pickup date (null dates in their own partition) and
    sorted by pickup zone within each file.
    """
    staged = lake.read(STAGED).filter(F.col(SOURCE_MONTH).isin(list(months)))
    lake.replace(source_layout(staged), SOURCE, partition_by=["pickup_date"], sort_by=["PULocationID"])
    return source_table(lake)


def source_table(lake: Lake, start: str | None = None, end: str | None = None) -> DataFrame:
    """The source table's 18 columns, optionally for pickup dates in [start, end].

    The range is a filter on the partition column, so only those day
    folders are listed and read.
    """
    df = lake.read(SOURCE)
    if start is not None:
        df = df.filter(F.col("pickup_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("pickup_date") <= F.lit(end).cast("date"))
    return df.select(*DECLARED_NAMES)


def record_counts(lake: Lake, counts: dict[str, tuple[int, int]]) -> None:
    """Keep each staged month's raw and kept row counts as an audit table."""
    rows = [(m, raw, kept) for m, (raw, kept) in counts.items()]
    df = lake.spark.createDataFrame(rows, "source_month string, raw_rows bigint, kept_rows bigint")
    if not lake.exists(COUNTS):
        lake.register(COUNTS, df.select("raw_rows", "kept_rows", SOURCE_MONTH).schema, [SOURCE_MONTH])
    lake.overwrite_partitions(df, COUNTS, [SOURCE_MONTH])


def ingest(spark: SparkSession, inputs: TripInputs, lake: Lake,
           months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Whole ingest of the requested months into ``lake``; returns the source table."""
    prepare(spark)
    raw = conform_trip_files(spark, list(inputs.trip_files), months)
    counts = count_months(raw, months)
    stage_months(lake, raw, months, counts)
    record_counts(lake, counts)
    return rebuild_source(lake, months)


# jobs of (spark, data_dir) ------------------------------------------------


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, fresh_dir(spark, label))


def ingest_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the default months and return the stored source table."""
    return ingest(spark, TripInputs.from_dir(data_dir), _lake(spark, "ingest"))


def stage_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the default months and return the staged rows read back."""
    prepare(spark)
    inputs = TripInputs.from_dir(data_dir)
    lake = _lake(spark, "stage")
    raw = conform_trip_files(spark, list(inputs.trip_files), DEFAULT_MONTHS)
    counts = count_months(raw, DEFAULT_MONTHS)
    return stage_months(lake, raw, DEFAULT_MONTHS, counts).select(*DECLARED_NAMES, SOURCE_MONTH)


def quarantine_rejected_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the default months dropped by the fare filter, with the reason."""
    prepare(spark)
    inputs = TripInputs.from_dir(data_dir)
    lake = _lake(spark, "quarantine")
    raw = conform_trip_files(spark, list(inputs.trip_files), DEFAULT_MONTHS)
    counts = count_months(raw, DEFAULT_MONTHS)
    return quarantine_months(lake, raw, DEFAULT_MONTHS, counts).select(
        *DECLARED_NAMES, SOURCE_MONTH, "reject_reason"
    )


def conform_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every monthly file in the declared layout."""
    return raw_rows(spark, TripInputs.from_dir(data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per monthly file before and after the fare filter."""
    return month_row_counts(raw_rows(spark, TripInputs.from_dir(data_dir))).orderBy(SOURCE_MONTH)


def rebuild_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the default months, then rebuild the source table from them."""
    return ingest_trip_months(spark, data_dir)


def scan_trip_date_range(spark: SparkSession, data_dir: str,
                         start: str = "2023-02-01", end: str = "2023-02-07") -> DataFrame:
    """Source-table trips with a pickup date in [start, end]."""
    inputs = TripInputs.from_dir(data_dir)
    lake = _lake(spark, "scan")
    ingest(spark, inputs, lake)
    return source_table(lake, start, end)
