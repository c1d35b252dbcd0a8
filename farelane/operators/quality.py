"""Key checks: uniqueness and presence of a key column.

A check returns one row with its failure count, so a failing check is
reported, not raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values that occur more than once, with their counts."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null."""
    return df.filter(F.col(key).isNull())


def check_unique(df: DataFrame, model: str, key: str) -> DataFrame:
    """One row: how many distinct non-null key values repeat."""
    return repeated_keys(df, key).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(key).alias("column_name"),
        F.lit("unique").alias("test"), F.col("failures"),
    )


def check_not_null(df: DataFrame, model: str, key: str) -> DataFrame:
    """One row: how many rows have a null key."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(key).alias("column_name"),
        F.lit("not_null").alias("test"), F.col("failures"),
    )


def key_tests(dim_zones: DataFrame, dim_datetime: DataFrame, fact: DataFrame) -> DataFrame:
    """The six key tests: unique and not null on each table's key."""
    parts = []
    for model, df, key in (
        ("dim_zones", dim_zones, "location_id"),
        ("dim_datetime", dim_datetime, "datetime_id"),
        ("fact_trips", fact, "trip_id"),
    ):
        parts.append(check_unique(df, model, key))
        parts.append(check_not_null(df, model, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


# fact and mart consistency ------------------------------------------------


def fact_foreign_key_orphans(fact: DataFrame, dim_datetime: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Non-null fact key values with no matching dimension row, with row counts.

    Fact values are counted per distinct value first, then anti-joined
    against the dimension keys, so the join sees one row per value.
    """
    checks = [
        ("pickup_datetime_id", dim_datetime.select(F.col("datetime_id").alias("k"))),
        ("dropoff_datetime_id", dim_datetime.select(F.col("datetime_id").alias("k"))),
        ("pickup_location_id", dim_zones.select(F.col("location_id").cast("string").alias("k"))),
        ("dropoff_location_id", dim_zones.select(F.col("location_id").cast("string").alias("k"))),
    ]
    parts = []
    for column, keys in checks:
        values = fact.filter(F.col(column).isNotNull()).groupBy(
            F.col(column).cast("string").alias("key_value")
        ).agg(F.count(F.lit(1)).alias("fact_rows"))
        keys = keys.filter(F.col("k").isNotNull()).distinct()
        orphans = values.join(keys, values["key_value"] == keys["k"], "left_anti")
        parts.append(orphans.select(F.lit(column).alias("key_column"), "key_value", "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_reconciliation(fact: DataFrame, dim_datetime: DataFrame, daily: DataFrame,
                        hourly: DataFrame, location: DataFrame) -> DataFrame:
    """Five consistency checks between the marts, the dimension and the fact.

    Each input contributes tagged one-row aggregates (expected or actual
    side of a check); grouping by check name pairs them up.
    """
    def side(df: DataFrame, which: str, pairs: list[tuple[str, F.Column]]) -> DataFrame:
        structs = [F.struct(F.lit(name).alias("check_name"), value.cast("double").alias("v"))
                   for name, value in pairs]
        agg = df.agg(F.array(*structs).alias("a"))
        return agg.select(F.explode("a").alias("r")).select(
            F.col("r.check_name").alias("check_name"),
            (F.col("r.v") if which == "expected" else F.lit(None).cast("double")).alias("expected"),
            (F.col("r.v") if which == "actual" else F.lit(None).cast("double")).alias("actual"),
        )

    rows = F.count(F.lit(1))
    dates = F.count_distinct(F.col("datetime_timestamp").cast("date")) + F.max(
        F.col("datetime_timestamp").isNull().cast("int"))
    parts = [
        side(fact, "expected", [("daily_count", rows), ("hourly_count", rows),
                                ("location_count", F.count("pickup_location_id")),
                                ("daily_revenue", F.sum("total_amount"))]),
        side(daily, "actual", [("daily_count", F.sum("trip_count")),
                               ("daily_revenue", F.sum("total_revenue"))]),
        side(hourly, "actual", [("hourly_count", F.sum("trip_count"))]),
        side(location, "actual", [("location_count", F.sum("trip_count"))]),
        side(dim_datetime, "actual", [("datetime_hours", rows)]),
        side(dim_datetime, "expected", [("datetime_hours", F.coalesce(dates, F.lit(0)) * 24)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("check_name").agg(
        F.coalesce(F.max("expected"), F.lit(0.0)).alias("expected"),
        F.coalesce(F.max("actual"), F.lit(0.0)).alias("actual"),
    )
    e, a = F.col("expected"), F.col("actual")
    passed = (a == e) | (F.abs(a - e) <= F.lit(1e-9) * F.greatest(F.abs(e), F.abs(a)))
    return out.select("check_name", "expected", "actual", passed.alias("passed")).orderBy("check_name")


# staged-row audits -------------------------------------------------------

# Fact filter reasons, in the order they are checked.
INVALID_REASONS: list[str] = [
    "null_pickup", "null_dropoff", "dropoff_not_after_pickup", "distance_not_positive",
    "total_not_positive",
]


def first_invalid_reason() -> F.Column:
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    dist, total = F.col("trip_distance"), F.col("total_amount")
    return (
        F.when(pu.isNull(), F.lit("null_pickup"))
        .when(do.isNull(), F.lit("null_dropoff"))
        .when(~(do > pu), F.lit("dropoff_not_after_pickup"))
        .when(dist.isNull() | F.isnan(dist) | ~(dist > 0), F.lit("distance_not_positive"))
        .when(total.isNull() | F.isnan(total) | ~(total > 0), F.lit("total_not_positive"))
    )


def invalid_trip_reasons(staged: DataFrame) -> DataFrame:
    r = first_invalid_reason()
    return staged.select("source_month", r.alias("reason")).filter(F.col("reason").isNotNull()) \
        .groupBy("source_month", "reason").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy("source_month", "reason")


def _zone_out_of_range(c: str) -> F.Column:
    return F.col(c).isNotNull() & ((F.col(c) < 1) | (F.col(c) > 265))


def value_range_violations(staged: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Rows breaking each plausibility rule, per month; a row may break several.

    ``rate_codes`` is the fixed list of known rate codes (column ``code``),
    broadcast to mark unknown codes.
    """
    known = F.broadcast(rate_codes.select(F.col("code").alias("known_code")).distinct())
    j = staged.join(known, staged["RatecodeID"] == known["known_code"], "left")
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rules = [
        ("zero_passengers", F.col("passenger_count") == 0),
        ("long_duration", do > F.timestamp_add("HOUR", F.lit(24), pu)),
        ("long_distance", F.col("trip_distance") > 1000),
        ("zone_out_of_range", _zone_out_of_range("PULocationID") | _zone_out_of_range("DOLocationID")),
        ("unknown_rate_code", F.col("RatecodeID").isNotNull() & F.col("known_code").isNull()),
        ("negative_total", F.col("total_amount") < 0),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    broken = j.select("source_month", F.explode(F.array_compact(flags)).alias("rule"))
    return broken.groupBy("source_month", "rule").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy("source_month", "rule")


def dedupe_exact_rows(staged: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct row over ``columns`` with its number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN, and is
    partially aggregated, so repeated rows collapse before the shuffle.
    """
    return staged.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def month_mismatch_rows(staged: DataFrame) -> DataFrame:
    pm = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    rows = staged.select("source_month", pm.alias("pickup_month"), "tpep_pickup_datetime") \
        .filter(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("source_month")))
    return rows.groupBy("source_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    ).orderBy("source_month", "pickup_month")


def duplicate_trip_ids(valid: DataFrame) -> DataFrame:
    """Groups of valid rows sharing one trip id: vendor, pickup time and zone digits."""
    digits = F.concat(F.col("PULocationID").cast("string"), F.col("DOLocationID").cast("string"))
    keyed = valid.filter(
        F.col("VendorID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    ).select(
        F.col("VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        digits.alias("zone_digits"),
        F.struct("PULocationID", "DOLocationID").alias("route"),
    )
    return keyed.groupBy("vendor_id", "pickup_datetime", "zone_digits").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("route").alias("distinct_routes"),
    ).filter(F.col("occurrences") >= 2)


def column_null_profile(conformed: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Nulls and NaN per month and declared column, in one pass.

    ``columns`` lists (name, Spark type name).  One aggregation per month
    counts every column at once; the counts are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, dtype in columns:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n__{name}"))
        nan = F.count_if(F.isnan(F.col(name))) if dtype == "double" else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"nan__{name}"))
    per = conformed.groupBy("source_month").agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"n__{name}").alias("null_rows"),
                 F.col(f"nan__{name}").cast("bigint").alias("nan_rows"))
        for name, _ in columns
    ])
    out = per.select("source_month", "rows", F.explode(cells).alias("c")).select(
        "source_month", "c.column_name", "rows", "c.null_rows", "c.nan_rows"
    )
    return out.withColumn("null_share", F.col("null_rows") / F.col("rows")).orderBy(
        "source_month", "column_name"
    )
