"""Lazy frames shared by the jobs: staged rows, source rows and fact rows.

These are plans, not stored tables: a report over the fact compiles into
one scan of the raw files with the filters pushed into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.predicates import non_negative
from farelane.operators.star import dim_datetime, dim_zones, dim_zones_from_lookup, fact_trips
from farelane.schema import DECLARED_NAMES, DEFAULT_MONTHS
from farelane.session import prepare
from farelane.sources.files import TripInputs, conform_trip_files


def raw_rows(spark: SparkSession, inputs: TripInputs,
             months: Sequence[str] | None = None) -> DataFrame:
    """Every conformed input row of the listed months (all months if None)."""
    prepare(spark)
    return conform_trip_files(spark, list(inputs.trip_files), months)


def staged_rows(spark: SparkSession, inputs: TripInputs,
                months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Rows the ingest keeps: a non-null, non-NaN fare of at least zero."""
    return raw_rows(spark, inputs, months).filter(non_negative("fare_amount"))


def source_rows(spark: SparkSession, inputs: TripInputs,
                months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """The source trip table's rows: staged rows without source_month."""
    return staged_rows(spark, inputs, months).select(*DECLARED_NAMES)


def fact_rows(spark: SparkSession, inputs: TripInputs,
              months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Rows of the trip fact over the listed months."""
    return fact_trips(source_rows(spark, inputs, months))


def datetime_rows(spark: SparkSession, inputs: TripInputs,
                  months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    return dim_datetime(source_rows(spark, inputs, months))


def zone_rows(spark: SparkSession, inputs: TripInputs,
              months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    return dim_zones(source_rows(spark, inputs, months))


def lookup_zone_rows(spark: SparkSession, inputs: TripInputs,
                     months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    lookup = spark.read.parquet(inputs.zone_lookup)
    return dim_zones_from_lookup(source_rows(spark, inputs, months), lookup)


def trip_codes(spark: SparkSession, inputs: TripInputs, code_set: str) -> DataFrame:
    """Distinct (code, label) of one code set, labels trimmed."""
    codes = spark.read.parquet(inputs.trip_codes)
    return (
        codes.filter(F.col("code_set") == code_set)
        .select(F.col("code").cast("bigint").alias("code"),
                F.regexp_replace("label", r"^\s+|\s+$", "").alias("label"))
        .distinct()
    )
