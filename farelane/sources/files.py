"""Scanning monthly trip files and conforming their layouts.

Monthly files drift: names change case, integer columns arrive as int or
as whole-number doubles, times arrive with or without a zone, columns
come and go.  Spark cannot read such files as one table, so each file is
read with its own schema, conformed to the declared columns and types,
and the conformed frames are unioned.  Reading the schema touches only
Parquet footers; the conforming itself is a projection fused into the
scan, so no data crosses the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.predicates import non_negative
from farelane.schema import DECLARED_COLUMNS, SOURCE_MONTH

MONTH_PATTERN = "yellow_tripdata_{month}.parquet"


@dataclass(frozen=True)
class TripInputs:
    """Where a job finds its inputs.

    ``trip_files`` are Parquet files or folders of meter records.  A file
    either carries a ``source_month`` column or is named after its month
    (``yellow_tripdata_YYYY-MM.parquet``).
    """

    trip_files: tuple[str, ...]
    zone_lookup: str | None = None
    trip_codes: str | None = None
    trip_messages: str | None = None

    @classmethod
    def from_dir(cls, data_dir: str) -> TripInputs:
        """The standard table names inside one folder."""
        d = data_dir.rstrip("/")
        return cls(
            trip_files=(f"{d}/trip_records.parquet", f"{d}/legacy_trip_records.parquet"),
            zone_lookup=f"{d}/zone_lookup.parquet",
            trip_codes=f"{d}/trip_codes.parquet",
            trip_messages=f"{d}/trip_messages.parquet",
        )


def monthly_files(root: str, months: Iterable[str], pattern: str = MONTH_PATTERN) -> list[str]:
    """The file of each listed month under ``root``; other months are not read."""
    return [os.path.join(root, pattern.format(month=m)) for m in months]


class ConformError(ValueError):
    """A file holds a column that cannot take its declared type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise ConformError(f"{path}: cannot read its layout ({exc.getMessage()})") from exc


def _to_bigint(c: Column, stored: T.DataType, path: str, name: str) -> Column:
    if isinstance(stored, _INTEGRAL):
        return c.cast("bigint")
    if isinstance(stored, _FRACTIONAL):
        # Whole numbers become that integer; NaN is the null marker of
        # some writers; anything else cannot be conformed.
        d = c.cast("double")
        return (
            F.when(d.isNull() | F.isnan(d), F.lit(None).cast("bigint"))
            .when(d == F.floor(d), d.cast("bigint"))
            .otherwise(F.raise_error(F.lit(f"{path}: {name} holds a value that is not a whole number")))
        )
    raise ConformError(f"{path}: {name} is {stored.simpleString()}, cannot become bigint")


def _conform_column(c: Column, stored: T.DataType, declared: T.DataType, path: str, name: str) -> Column:
    if stored == declared:
        return c
    if isinstance(declared, T.LongType):
        return _to_bigint(c, stored, path, name)
    if isinstance(declared, T.DoubleType) and isinstance(stored, _INTEGRAL + _FRACTIONAL):
        return c.cast("double")
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.TimestampType):
        # A zoned instant becomes its UTC wall-clock time (session zone is UTC).
        return c.cast("timestamp_ntz")
    if isinstance(declared, T.StringType) and isinstance(stored, T.StringType):
        return c
    raise ConformError(
        f"{path}: {name} is {stored.simpleString()}, cannot become {declared.simpleString()}"
    )


def _month(field: T.StructField | None) -> Column:
    """The month of a file's rows: its column, or what the file's name says."""
    if field is not None:
        return F.col(f"`{field.name}`").cast("string")
    return F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4}-\d{2})", 1)


def charge_columns(spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame:
    """``source_month`` and those of the charge ``parts`` that a file has, whatever their case."""
    raw = _read(spark, path)
    stored = {f.name.lower(): f for f in raw.schema.fields}
    found = [F.col(f"`{stored[p.lower()].name}`").cast("double").alias(p) for p in parts if p.lower() in stored]
    return raw.select(_month(stored.get(SOURCE_MONTH)).alias(SOURCE_MONTH), *found)


def conform_file(spark: SparkSession, path: str, months: Sequence[str] | None = None,
                 position: bool = False) -> DataFrame:
    """One file as the 18 declared columns plus ``source_month``.

    Stored names match declared names ignoring case; a missing declared
    column is null; undeclared columns are dropped.  ``months`` keeps only
    rows of those source months (pushed down to the scan).  ``position`` adds
    ``row_position``, a hash of each row's place in its file.
    """
    raw = _read(spark, path)
    stored = {f.name.lower(): f for f in raw.schema.fields}
    cols = []
    for name, declared in DECLARED_COLUMNS:
        field = stored.get(name.lower())
        if field is None:
            cols.append(F.lit(None).cast(declared).alias(name))
        else:
            c = F.col(f"`{field.name}`")
            cols.append(_conform_column(c, field.dataType, declared, path, name).alias(name))
    month_field = stored.get(SOURCE_MONTH)
    month = _month(month_field)
    df = raw
    if months is not None and month_field is not None:
        df = df.filter(F.col(f"`{month_field.name}`").isin(list(months)))
    place = [F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("row_position")] if position else []
    out = df.select(*cols, month.alias(SOURCE_MONTH), *place)
    if months is not None and month_field is None:
        out = out.filter(F.col(SOURCE_MONTH).isin(list(months)))
    return out


def conform_trip_files(
    spark: SparkSession, paths: Sequence[str], months: Sequence[str] | None = None, position: bool = False
) -> DataFrame:
    """All files as one conformed table (a union; repeats kept)."""
    frames = [conform_file(spark, p, months, position) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def month_row_counts(df: DataFrame) -> DataFrame:
    """Rows per source month before and after the ingest fare filter."""
    kept = F.coalesce(non_negative("fare_amount"), F.lit(False))
    return df.groupBy(SOURCE_MONTH).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("kept_rows"),
    )


def stored_layout(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, Spark type name) of each stored column, from the footer only."""
    raw = _read(spark, path)
    return [(f.name, f.dataType.simpleString()) for f in raw.schema.fields]
