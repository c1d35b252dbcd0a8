"""Parsing and validating trip messages.

A message carries one JSON trip in ``payload``.  Payloads are parsed
against a declared field list with every field read as text first, then
cast with ``try_cast``: a quoted number becomes that number and an
unreadable value becomes null instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("attributes", T.StructType([
        T.StructField("producer", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ])),
    T.StructField("payload", T.StringType()),
])

# Declared payload fields and their types, in output order.
PAYLOAD_FIELDS: list[tuple[str, str]] = [
    ("vendor_id", "bigint"),
    ("pickup_at", "timestamp_ntz"),
    ("dropoff_at", "timestamp_ntz"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("congestion_surcharge", "double"),
]

PARSED_COLUMNS: list[str] = [
    "message_id", "publish_time", "producer", "schema_version", *[n for n, _ in PAYLOAD_FIELDS],
]

_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n, _ in PAYLOAD_FIELDS])


def bad_payload_reason(payload: Column) -> Column:
    """'null_payload', 'empty_payload' or 'invalid_json'; null for a JSON object."""
    # As the only item of an array: text after the object would break the array.
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    is_object = F.json_object_keys(payload).isNotNull() & alone
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(payload == "", F.lit("empty_payload"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("invalid_json"))
    )


def with_reason(messages: DataFrame) -> DataFrame:
    return messages.withColumn("reason", bad_payload_reason(F.col("payload")))


def parse_fields(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trip fields of valid messages, in the declared column order.

    ``keep`` names extra input columns to carry along (such as the
    watermarked event time).
    """
    j = F.from_json(F.col("payload"), _TEXT_SCHEMA)
    fields = [F.expr(f"try_cast(j.{n} AS {t})").alias(n) for n, t in PAYLOAD_FIELDS]
    return messages.withColumn("j", j).select(
        "message_id", "publish_time",
        F.col("attributes.producer").alias("producer"),
        F.col("attributes.schema_version").alias("schema_version"),
        *fields,
        "payload",
        *keep,
    )


def trip_valid(df: DataFrame) -> Column:
    """Rules a streamed trip must pass to count: both times, forward interval,
    positive distance and total, a non-negative fare; null or NaN fails."""
    c = F.col
    return (
        c("pickup_at").isNotNull() & c("dropoff_at").isNotNull() & (c("dropoff_at") > c("pickup_at"))
        & (c("trip_distance") > 0) & ~F.isnan("trip_distance")
        & (c("total_amount") > 0) & ~F.isnan("total_amount")
        & (c("fare_amount") >= 0) & ~F.isnan("fare_amount")
    )
