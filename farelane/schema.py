"""Declared layout of a trip record and of the derived tables."""

from pyspark.sql import types as T

# The 18 declared trip columns and their types, in declared order.
DECLARED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

DECLARED_NAMES: list[str] = [name for name, _ in DECLARED_COLUMNS]

DECLARED_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in DECLARED_COLUMNS]
)

SOURCE_MONTH = "source_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Default months of a refresh.
DEFAULT_MONTHS: tuple[str, ...] = ("2023-01", "2023-02", "2023-03")

# Fact table columns in stored order.
FACT_COLUMNS: list[str] = [
    "trip_id",
    "pickup_datetime_id",
    "dropoff_datetime_id",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_date",
    "trip_duration_minutes",
]

# The six trip measures every mart carries, in stored order.
MEASURE_COLUMNS: list[str] = [
    "trip_count",
    "avg_distance",
    "avg_fare",
    "avg_tip",
    "avg_total",
    "total_revenue",
]
