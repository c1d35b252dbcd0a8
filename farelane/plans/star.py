"""Transform run: dimensions, fact and marts from the stored source table.

Each model is fully replaced in its own layout; marts are built from the
stored fact and dimensions, read back, so the fact is computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.marts import mart_daily_trips, mart_hourly_trips, mart_location_trips
from farelane.operators.quality import key_tests
from farelane.operators.star import dim_datetime, dim_zones, fact_trips
from farelane.plans.ingest import SOURCE, STAGED, ingest
from farelane.schema import DEFAULT_MONTHS, FACT_COLUMNS, MEASURE_COLUMNS
from farelane.session import fresh_dir, prepare
from farelane.sources.files import TripInputs
from farelane.sources.lake import Lake

# Stored layout of each model: (partition columns, in-file sort columns).
LAYOUTS: dict[str, tuple[list[str], list[str]]] = {
    "dim_datetime": ([], []),
    "dim_zones": ([], []),
    "fact_trips": (["pickup_date"], ["pickup_location_id"]),
    "mart_daily_trips": (["pickup_date"], []),
    "mart_hourly_trips": (["pickup_date"], ["hour_of_day"]),
    "mart_location_trips": ([], ["pickup_location_id", "borough"]),
}

COLUMNS: dict[str, list[str]] = {
    "dim_datetime": ["datetime_id", "hour", "day", "month", "year", "weekday", "is_weekend",
                     "datetime_timestamp"],
    "dim_zones": ["location_id", "borough", "zone"],
    "fact_trips": FACT_COLUMNS,
    "mart_daily_trips": ["pickup_date", *MEASURE_COLUMNS],
    "mart_hourly_trips": ["year", "month", "day", "hour_of_day", "pickup_date", *MEASURE_COLUMNS,
                          "is_weekend"],
    "mart_location_trips": ["pickup_location_id", "borough", "zone", *MEASURE_COLUMNS],
}

# Row order of a returned model; a leading "-" sorts descending.
ORDER: dict[str, list[str]] = {
    "mart_daily_trips": ["pickup_date"],
    "mart_hourly_trips": ["year", "month", "day", "hour_of_day"],
    "mart_location_trips": ["-trip_count", "pickup_location_id"],
}

MODELS = list(LAYOUTS)

# What a refresh stores: reported names and tables.
REFRESHED: dict[str, str] = {"staged_trips": STAGED, "source_trips": SOURCE} | {m: m for m in MODELS}


def store_model(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Fully replace one model in its layout and return it read back.

    The fact's rows lie in the source table's pickup dates already, so they are
    sorted and written where they are read.
    """
    parts, sort = LAYOUTS[name]
    lake.replace(df.select(*COLUMNS[name]), name, partition_by=parts, sort_by=sort, rebalance=name != "fact_trips")
    return read_model(lake, name)


def read_model(lake: Lake, name: str) -> DataFrame:
    """A stored model in its declared column order (and row order, if any)."""
    out = lake.read(name).select(*COLUMNS[name])
    if name in ORDER:
        out = out.orderBy(*[F.desc(c[1:]) if c.startswith("-") else F.col(c) for c in ORDER[name]])
    return out


def _store_wave(lake: Lake, plans: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Store independent models concurrently; Spark schedules their jobs side by side."""
    def store(name: str) -> DataFrame:
        return store_model(lake, name, plans[name]())

    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        futures = {name: pool.submit(inheritable_thread_target(lake.spark)(store), name) for name in plans}
        return {name: f.result() for name, f in futures.items()}


def build_star(lake: Lake, source: DataFrame) -> dict[str, DataFrame]:
    """Store both dimensions and the fact, then the three marts from them.

    Each wave holds models that do not read one another.
    """
    out = _store_wave(lake, {
        "dim_datetime": lambda: dim_datetime(source),
        "dim_zones": lambda: dim_zones(source),
        "fact_trips": lambda: fact_trips(source),
    })
    fact = lake.read("fact_trips")
    out.update(_store_wave(lake, {
        "mart_daily_trips": lambda: mart_daily_trips(fact),
        "mart_hourly_trips": lambda: mart_hourly_trips(fact, lake.read("dim_datetime")),
        "mart_location_trips": lambda: mart_location_trips(fact, lake.read("dim_zones")),
    }))
    return out


def table_counts(lake: Lake, names: dict[str, str]) -> DataFrame:
    """One row per (reported name, stored table) with its row count as read back."""
    parts = [
        lake.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, table in names.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_amounts(lake: Lake, names: dict[str, str]) -> DataFrame:
    """``table_counts`` with each table's total in dollars; null for tables without one."""
    parts = []
    for label, table in names.items():
        df = lake.read(table)
        amount = next((F.col(c) for c in ("total_amount", "total_revenue") if c in df.columns), None)
        total = F.lit(None).cast("double") if amount is None else F.sum(F.when(~F.isnan(amount), amount))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("amount"))
                     .select(F.lit(label).alias("table_name"), "row_count", "amount"))
    return reduce(DataFrame.unionByName, parts)


def run_tests(lake: Lake) -> DataFrame:
    """Run the six key tests over the stored models and store the results."""
    results = key_tests(lake.read("dim_zones"), lake.read("dim_datetime"), lake.read("fact_trips"))
    lake.replace(results, "model_tests")
    return lake.read("model_tests").select("model", "column_name", "test", "failures", "passed")


def refresh(spark: SparkSession, inputs: TripInputs, lake: Lake,
            months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Ingest, build the star schema, run the key tests; report row counts.

    Every step replaces its outputs from its inputs, so a rerun, or a rerun
    after a stop at any step, ends with the same tables.
    """
    source = ingest(spark, inputs, lake, months)
    build_star(lake, source)
    run_tests(lake)
    return table_counts(lake, REFRESHED)


# jobs of (spark, data_dir) ------------------------------------------------


def _built(spark: SparkSession, data_dir: str, label: str) -> tuple[Lake, DataFrame]:
    prepare(spark)
    lake = Lake(spark, fresh_dir(spark, label))
    source = ingest(spark, TripInputs.from_dir(data_dir), lake)
    return lake, source


def build_dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "dim-datetime")
    return store_model(lake, "dim_datetime", dim_datetime(source))


def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "dim-zones")
    return store_model(lake, "dim_zones", dim_zones(source))


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "fact")
    return store_model(lake, "fact_trips", fact_trips(source))


def build_mart_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "mart-daily")
    fact = store_model(lake, "fact_trips", fact_trips(source))
    return store_model(lake, "mart_daily_trips", mart_daily_trips(fact))


def build_mart_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "mart-hourly")
    fact = store_model(lake, "fact_trips", fact_trips(source))
    dim = store_model(lake, "dim_datetime", dim_datetime(source))
    return store_model(lake, "mart_hourly_trips", mart_hourly_trips(fact, dim))


def build_mart_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, source = _built(spark, data_dir, "mart-location")
    fact = store_model(lake, "fact_trips", fact_trips(source))
    dim = store_model(lake, "dim_zones", dim_zones(source))
    return store_model(lake, "mart_location_trips", mart_location_trips(fact, dim))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all six models; one row per stored table with its row count."""
    lake, source = _built(spark, data_dir, "star")
    build_star(lake, source)
    return table_counts(lake, {m: m for m in MODELS})


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six key tests over freshly built dimensions and fact."""
    lake, source = _built(spark, data_dir, "tests")
    store_model(lake, "dim_zones", dim_zones(source))
    store_model(lake, "dim_datetime", dim_datetime(source))
    store_model(lake, "fact_trips", fact_trips(source))
    return run_tests(lake)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end refresh of the default months into a new lake."""
    prepare(spark)
    lake = Lake(spark, fresh_dir(spark, "refresh"))
    return refresh(spark, TripInputs.from_dir(data_dir), lake)
