"""Reports over the trip fact, the marts and the valid source rows.

Every report aggregates trips first, with partial aggregation before the
shuffle, and applies windows or joins only to aggregated rows (one per
date, zone, hour or route), never to raw trips.  A heavy zone therefore
costs one pre-aggregated row per task, not a third of the data in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.columns import borough_by_ranges, day_of_week
from farelane.schema import DROPOFF, PICKUP


def _count() -> Column:
    return F.count(F.lit(1))


def pickup_hour(fact: DataFrame) -> Column:
    """Pickup hour 0-23 from the fact's yyyyMMddHH key."""
    return F.substring(fact["pickup_datetime_id"], 9, 2).cast("bigint")


# dashboard tiles --------------------------------------------------------


def daily_trip_counts(daily: DataFrame) -> DataFrame:
    return daily.select("pickup_date", "trip_count").orderBy("pickup_date")


def trips_by_borough(location: DataFrame) -> DataFrame:
    return location.groupBy("borough").agg(F.sum("trip_count").cast("bigint").alias("trip_count")) \
        .orderBy(F.desc("trip_count"), "borough")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Total trips, revenue, revenue per trip and mean distance in one row."""
    agg = fact.agg(
        _count().alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return agg.select(
        "total_trips",
        "total_revenue",
        (F.col("total_revenue") / F.when(F.col("total_trips") > 0, F.col("total_trips"))).alias(
            "revenue_per_trip"
        ),
        "avg_distance",
    )


def revenue_share_by_borough(location: DataFrame) -> DataFrame:
    per = location.groupBy("borough").agg(F.sum("total_revenue").alias("total_revenue"))
    total = Window.partitionBy()
    # One row per borough: a handful of rows, so a global window is bounded.
    return per.select(
        "borough", "total_revenue",
        (F.col("total_revenue") / F.sum("total_revenue").over(total)).alias("revenue_share"),
    ).orderBy(F.desc("total_revenue"))


# trip profiles ----------------------------------------------------------


def revenue_by_payment_type(valid: DataFrame, labels: DataFrame) -> DataFrame:
    """Per payment type (null as a value): trips, revenue, tips, mean fare, label.

    ``labels`` holds distinct (code, label) pairs of the payment codes; it
    is a fixed lookup, so it is broadcast.
    """
    per = valid.groupBy("payment_type").agg(
        _count().alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tip"),
        F.avg("fare_amount").alias("avg_fare"),
    )
    lab = F.broadcast(labels.groupBy("code").agg(F.min("label").alias("label")))
    joined = per.join(lab, per["payment_type"] == lab["code"], "left")
    return joined.select("payment_type", "label", "trip_count", "total_revenue", "total_tip",
                         "avg_fare").orderBy("payment_type")


def trips_by_rate_code(valid: DataFrame) -> DataFrame:
    return valid.groupBy("RatecodeID").agg(
        _count().alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
    ).orderBy("RatecodeID")


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Average trips per day for each weekday and pickup hour.

    ``days`` counts distinct fact dates of that weekday, including dates
    whose trips all fall in other hours.
    """
    per = fact.groupBy(day_of_week("pickup_date").alias("weekday"),
                       pickup_hour(fact).alias("hour")).agg(_count().alias("trip_count"))
    days = fact.select("pickup_date").distinct().groupBy(
        day_of_week("pickup_date").alias("weekday")
    ).agg(_count().alias("days"))
    joined = per.join(days, "weekday")
    return joined.select(
        "weekday", "hour", "trip_count", "days",
        (F.col("trip_count") / F.col("days")).alias("avg_trips_per_day"),
    ).orderBy("weekday", "hour")


# Distance bands in miles, lower bound included, upper excluded.
DISTANCE_BANDS: list[tuple[float, float | None, str]] = [
    (0, 1, "0-1"), (1, 2, "1-2"), (2, 5, "2-5"), (5, 10, "5-10"), (10, 20, "10-20"),
    (20, None, "20+"),
]


def distance_band(c: Column) -> Column:
    out = None
    for lo, hi, label in DISTANCE_BANDS:
        cond = (c >= lo) if hi is None else ((c >= lo) & (c < hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def distance_band_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy(distance_band(F.col("trip_distance")).alias("distance_band")).agg(
        _count().alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.sum("total_amount").alias("total_revenue"),
    )


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("passenger_count").agg(_count().alias("trip_count"))
    return per.select(
        "passenger_count", "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy())).alias("share"),
    ).orderBy("passenger_count")


def weekend_vs_weekday_summary(fact: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Weekend against weekday: trips per day, means and revenue.

    The fact is aggregated per hour key first; the dimension's key is
    unique, so joining aggregated rows gives the same answer.
    """
    per_key = fact.groupBy("pickup_datetime_id", "pickup_date").agg(
        _count().alias("n"),
        F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
        F.sum("tip_amount").alias("tip_sum"), F.count("tip_amount").alias("tip_n"),
        F.sum("total_amount").alias("revenue"),
    )
    dim = dim_datetime.select("datetime_id", "is_weekend")
    joined = per_key.join(dim, per_key["pickup_datetime_id"] == dim["datetime_id"])
    out = joined.groupBy("is_weekend").agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.count_distinct("pickup_date").alias("days"),
        (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
        (F.sum("tip_sum") / F.sum("tip_n")).alias("avg_tip"),
        F.sum("revenue").alias("total_revenue"),
    )
    return out.select(
        "is_weekend", "trip_count", "days",
        (F.col("trip_count") / F.col("days")).alias("trips_per_day"),
        "avg_fare", "avg_tip", "total_revenue",
    ).orderBy("is_weekend")


def monthly_kpi_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.date_format("pickup_date", "yyyy-MM").alias("month")).agg(
        _count().alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_distance").alias("avg_distance"),
    ).orderBy("month")


def avg_speed_by_hour(valid: DataFrame) -> DataFrame:
    """Trips, distance, exact elapsed hours and mean speed per pickup hour."""
    seconds = F.unix_micros(F.col(DROPOFF).cast("timestamp")) - F.unix_micros(
        F.col(PICKUP).cast("timestamp")
    )
    per = valid.groupBy(F.hour(PICKUP).cast("bigint").alias("hour")).agg(
        _count().alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        (F.sum(seconds) / F.lit(3_600_000_000.0)).alias("total_hours"),
    )
    return per.select(
        "hour", "trip_count", "total_distance", "total_hours",
        (F.col("total_distance") / F.col("total_hours")).alias("avg_speed_mph"),
    ).orderBy("hour")


def tip_rate_by_borough_hour(valid: DataFrame) -> DataFrame:
    """Card trips: tip as a share of fare per placeholder borough and hour."""
    card = valid.filter(F.col("payment_type") == 1)
    per = card.groupBy(
        borough_by_ranges("PULocationID").alias("borough"),
        F.hour(PICKUP).cast("bigint").alias("hour"),
    ).agg(
        _count().alias("card_trips"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("fare_amount").alias("total_fare"),
    )
    return per.select(
        "borough", "hour", "card_trips", "total_tip", "total_fare",
        (F.col("total_tip") / F.when(F.col("total_fare") != 0, F.col("total_fare"))).alias("tip_rate"),
    ).orderBy("borough", "hour")


# routes and zones -------------------------------------------------------


def od_route_matrix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count().alias("trip_count"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
    )


def route_counts(fact: DataFrame) -> DataFrame:
    """Trips per route among fact rows with both zones present."""
    return (
        fact.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(_count().alias("trip_count"))
    )


def top_routes_per_borough(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest routes within each placeholder pickup borough.

    Ranked over per-route counts, so each window partition holds at most
    one row per route of its borough.
    """
    routes = route_counts(fact).withColumn("borough", borough_by_ranges("pickup_location_id"))
    w = Window.partitionBy("borough").orderBy(
        F.desc("trip_count"), "pickup_location_id", "dropoff_location_id"
    )
    ranked = routes.withColumn("route_rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("route_rank") <= k).select(
        "borough", "route_rank", "pickup_location_id", "dropoff_location_id", "trip_count"
    ).orderBy("borough", "route_rank")


def busiest_hour_per_zone(fact: DataFrame) -> DataFrame:
    """Per pickup zone, the hour with most trips (earliest on ties)."""
    per = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy(
        "pickup_location_id", pickup_hour(fact).alias("hour")
    ).agg(_count().alias("n"))
    best = per.groupBy("pickup_location_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").cast("bigint").alias("zone_trips"),
    )
    return best.select(
        "pickup_location_id",
        (-F.col("best.neg_hour")).alias("busiest_hour"),
        F.col("best.n").alias("hour_trips"),
        "zone_trips",
    ).orderBy("pickup_location_id")


def zone_daily_rank(fact: DataFrame) -> DataFrame:
    """Rank of each pickup zone by trips per date; ties share a rank."""
    per = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy(
        "pickup_date", "pickup_location_id"
    ).agg(_count().alias("trip_count"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trip_count"))
    return per.withColumn("zone_rank", F.rank().over(w).cast("bigint")).orderBy(
        "pickup_date", "zone_rank", "pickup_location_id"
    )


def pickup_dropoff_flow_balance(fact: DataFrame) -> DataFrame:
    """Per zone: trips starting there, ending there and the net inflow."""
    ends = fact.select(
        F.explode(F.array(
            F.struct(F.col("pickup_location_id").alias("zone_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col("dropoff_location_id").alias("zone_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
        )).alias("e")
    ).select("e.*").filter(F.col("zone_id").isNotNull())
    per = ends.groupBy("zone_id").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs")
    )
    return per.withColumn("net_inflow", F.col("dropoffs") - F.col("pickups")).orderBy("zone_id")


def borough_flow_matrix(fact: DataFrame, dim_lookup: DataFrame) -> DataFrame:
    """Trips and revenue from pickup borough to dropoff borough (lookup names).

    Aggregated per zone pair first; the zone dimension then labels at most
    one row per pair.
    """
    per_pair = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count().alias("n"), F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n"),
    )
    pu = dim_lookup.select(F.col("location_id").alias("pu_id"), F.col("borough").alias("pu_b"))
    do = dim_lookup.select(F.col("location_id").alias("do_id"), F.col("borough").alias("do_b"))
    j = per_pair.join(pu, per_pair["pickup_location_id"] == pu["pu_id"], "left") \
        .join(do, per_pair["dropoff_location_id"] == do["do_id"], "left")
    out = j.groupBy(
        F.coalesce("pu_b", F.lit("Unknown")).alias("pickup_borough"),
        F.coalesce("do_b", F.lit("Unknown")).alias("dropoff_borough"),
    ).agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"),
    )
    return out.orderBy("pickup_borough", "dropoff_borough")


def trips_by_lookup_borough(fact: DataFrame, dim_lookup: DataFrame) -> DataFrame:
    per_zone = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy("pickup_location_id").agg(
        _count().alias("n"), F.sum("total_amount").alias("revenue")
    )
    j = per_zone.join(dim_lookup, per_zone["pickup_location_id"] == dim_lookup["location_id"])
    return j.groupBy("borough").agg(
        F.sum("n").cast("bigint").alias("trip_count"), F.sum("revenue").alias("total_revenue")
    ).orderBy(F.desc("trip_count"))


# time series ------------------------------------------------------------


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day trips and revenue per mart date.

    Each mart date contributes to itself and the six following days; the
    sums are grouped by target date, which stays distributed instead of
    ordering every date in one window partition.
    """
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", 6))).alias("target"),
        "trip_count", "total_revenue",
    )
    sums = spread.groupBy("target").agg(
        F.sum("trip_count").cast("bigint").alias("trips_7d"),
        F.sum("total_revenue").alias("revenue_7d"),
        _count().alias("days_present"),
    )
    dates = daily.select("pickup_date")
    return dates.join(sums, dates["pickup_date"] == sums["target"]).select(
        "pickup_date", "trips_7d", "revenue_7d", "days_present"
    ).orderBy("pickup_date")


def daily_revenue_change(daily: DataFrame) -> DataFrame:
    cur = daily.select("pickup_date", F.col("total_revenue").alias("revenue"))
    prev = daily.select(F.date_add("pickup_date", 1).alias("next_date"),
                        F.col("total_revenue").alias("prev_revenue"))
    j = cur.join(prev, cur["pickup_date"] == prev["next_date"], "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return j.select(
        "pickup_date", "revenue", "prev_revenue", change.alias("change"),
        (change / F.when(F.col("prev_revenue") != 0, F.col("prev_revenue"))).alias("change_pct"),
    ).orderBy("pickup_date")


def month_over_month_zone_growth(fact: DataFrame,
                                 months: tuple[str, ...] = ("2023-01", "2023-02", "2023-03")) -> DataFrame:
    """Trips per zone and month, zeros included, with growth over the month before."""
    month = F.date_format("pickup_date", "yyyy-MM")
    scoped = fact.filter(F.col("pickup_location_id").isNotNull() & month.isin(list(months)))
    per = scoped.groupBy("pickup_location_id", month.alias("month")).agg(_count().alias("trip_count"))
    zones = per.select("pickup_location_id").distinct()
    grid = zones.select("pickup_location_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    filled = grid.join(per, ["pickup_location_id", "month"], "left").select(
        "pickup_location_id", "month", F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count")
    )
    order = {m: i for i, m in enumerate(months)}
    idx = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])
    cur = filled.withColumn("i", idx[F.col("month")])
    prev = cur.select("pickup_location_id", (F.col("i") + 1).alias("i"),
                      F.col("trip_count").alias("prev_trip_count"))
    j = cur.join(prev, ["pickup_location_id", "i"], "left")
    growth = (F.col("trip_count") - F.col("prev_trip_count")) / F.when(
        F.col("prev_trip_count") != 0, F.col("prev_trip_count")
    )
    return j.select("pickup_location_id", "month", "trip_count", "prev_trip_count",
                    growth.alias("growth")).orderBy("pickup_location_id", "month")


# percentiles and outliers ----------------------------------------------


def _nearest_rank(col: str, p: float) -> Column:
    """Smallest value with at least a share p of the group at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def duration_percentiles_by_zone(fact: DataFrame) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile duration per pickup zone.

    percentile_disc keeps a count per distinct value, merged across tasks,
    so a heavy zone costs memory per distinct duration, not per trip.
    """
    return fact.filter(F.col("pickup_location_id").isNotNull()).groupBy("pickup_location_id").agg(
        _count().alias("trips"),
        _nearest_rank("trip_duration_minutes", 0.5).cast("bigint").alias("p50_minutes"),
        _nearest_rank("trip_duration_minutes", 0.9).cast("bigint").alias("p90_minutes"),
        _nearest_rank("trip_duration_minutes", 0.99).cast("bigint").alias("p99_minutes"),
    ).orderBy("pickup_location_id")


def fare_outliers_by_route(fact: DataFrame, min_trips: int = 20, factor: float = 5.0) -> DataFrame:
    """Fact trips whose fare exceeds ``factor`` times their route's median fare."""
    routed = fact.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    stats = routed.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count().alias("route_trips"),
        _nearest_rank("fare_amount", 0.5).alias("route_median_fare"),
    ).filter((F.col("route_trips") >= min_trips) & (F.col("route_median_fare") > 0))
    j = routed.join(stats, ["pickup_location_id", "dropoff_location_id"])
    return j.filter(F.col("fare_amount") > factor * F.col("route_median_fare")).select(
        "trip_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime_id",
        "fare_amount", "route_median_fare", "route_trips",
    )


def zone_pair_duration_outliers(fact: DataFrame, min_trips: int = 20, factor: int = 5) -> DataFrame:
    """Fact trips that took over ``factor`` times their route's median duration,
    such as those of a meter left running."""
    route = ["pickup_location_id", "dropoff_location_id"]
    routed = fact.filter(F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull())
    usual = routed.groupBy(*route).agg(
        _nearest_rank("trip_duration_minutes", 0.5).cast("bigint").alias("route_median_minutes"),
        _count().alias("route_trips"),
    ).filter((F.col("route_trips") >= min_trips) & (F.col("route_median_minutes") > 0))
    return routed.join(usual, route).filter(
        F.col("trip_duration_minutes") > factor * F.col("route_median_minutes")).select(
        "trip_id", *route, "pickup_datetime_id", "trip_duration_minutes", "route_median_minutes", "route_trips")


def payment_type_mix_by_hour(valid: DataFrame) -> DataFrame:
    """Shares of trips paid by card, in cash and otherwise per hour of pickup."""
    kind = F.coalesce("payment_type", F.lit(0))
    return valid.groupBy(F.hour(PICKUP).cast("bigint").alias("hour")).agg(
        _count().alias("trip_count"),
        (F.count_if(kind == 1) / _count()).alias("card_share"),
        (F.count_if(kind == 2) / _count()).alias("cash_share"),
        (F.count_if(~kind.isin(1, 2)) / _count()).alias("other_share"),
    ).orderBy("hour")


# estimates and samples --------------------------------------------------


def approx_distinct_routes_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct zone pairs per date (nulls count)."""
    # Hashes skip nulls, so without the flags (5, null) and (null, 5) are alike.
    zones = ["pickup_location_id", "dropoff_location_id"]
    route = F.struct(*zones, *[F.col(zone).isNull().alias(f"no_{zone}") for zone in zones])
    return fact.groupBy("pickup_date").agg(
        F.approx_count_distinct(route, rsd).alias("approx_routes"),
        _count().alias("trips"),
    ).orderBy("pickup_date")


def approx_fare_quantiles_by_zone(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fare quantiles per zone from a mergeable sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    per = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy("pickup_location_id").agg(
        _count().alias("trips"), q.alias("q")
    )
    return per.select(
        "pickup_location_id", "trips",
        F.col("q")[0].alias("p50_fare"), F.col("q")[1].alias("p90_fare"), F.col("q")[2].alias("p99_fare"),
    ).orderBy("pickup_location_id")


def approx_top_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent routes.

    Route counts are exact (partially aggregated; a route is at most one
    row per task), and the top k is taken without a global sort.
    """
    return route_counts(fact).select(
        "pickup_location_id", "dropoff_location_id", F.col("trip_count").alias("approx_trips")
    ).orderBy(F.desc("approx_trips"), "pickup_location_id", "dropoff_location_id").limit(k)


def stratified_day_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``, whatever its date.

    The draw hashes ``row_position``, the row's place in its input file, so the
    same files and seed give the same rows however Spark splits the files.
    """
    draw = F.pmod(F.xxhash64("row_position", F.lit(seed)), F.lit(1_000_000))
    return rows.filter(draw < round(fraction * 1_000_000)).drop("row_position")


# airports and vendors ---------------------------------------------------

AIRPORT_SERVICE_ZONES = ["Airport", "EWR"]


def airport_trip_summary(fact: DataFrame, dim_lookup: DataFrame) -> DataFrame:
    """Trips to and from airport zones per pickup date.

    A zone is an airport when its lookup service zone is Airport or EWR.
    'from_airport' counts trips picked up there, 'to_airport' trips dropped
    off there; a trip between two airports counts in both.  Trips are
    aggregated per date and zone pair before the (small) lookup is joined.
    """
    per_pair = fact.groupBy("pickup_date", "pickup_location_id", "dropoff_location_id").agg(
        _count().alias("n"), F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n"),
    )
    airports = dim_lookup.filter(F.col("service_zone").isin(AIRPORT_SERVICE_ZONES)).select(
        F.col("location_id").alias("airport_id"))
    pu = airports.select(F.col("airport_id").alias("pu_airport"))
    do = airports.select(F.col("airport_id").alias("do_airport"))
    j = per_pair.join(pu, per_pair["pickup_location_id"] == pu["pu_airport"], "left") \
        .join(do, per_pair["dropoff_location_id"] == do["do_airport"], "left")
    directions = F.array_compact(F.array(
        F.when(F.col("pu_airport").isNotNull(), F.lit("from_airport")),
        F.when(F.col("do_airport").isNotNull(), F.lit("to_airport")),
    ))
    flows = j.select("pickup_date", F.explode(directions).alias("direction"), "n", "revenue",
                     "fare_sum", "fare_n", "dist_sum", "dist_n")
    return flows.groupBy("pickup_date", "direction").agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
        (F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"),
    ).orderBy("pickup_date", "direction")


def vendor_monthly_share(valid: DataFrame, labels: DataFrame) -> DataFrame:
    """Per pickup month and vendor (null as a value): trips, revenue, label and
    the vendor's share of the month's trips."""
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    per = valid.groupBy(month.alias("month"), F.col("VendorID").alias("vendor_id")).agg(
        _count().alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
    totals = per.groupBy("month").agg(F.sum("trip_count").alias("month_trips"))
    lab = F.broadcast(labels.groupBy("code").agg(F.min("label").alias("label")))
    j = per.join(totals, "month").join(lab, per["vendor_id"] == lab["code"], "left")
    return j.select(
        "month", "vendor_id", "label", "trip_count", "total_revenue",
        (F.col("trip_count") / F.col("month_trips")).alias("trip_share"),
    ).orderBy("month", "vendor_id")


# settlements and subtotals ---------------------------------------------------

CHARGE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "Airport_fee", "total_amount"]


def charge_settlement(charges: list[DataFrame]) -> DataFrame:
    """Per monthly file and charge part: what was charged, what reversed, what remains.

    Each frame holds the rows of one file: ``source_month`` and those charge parts
    that the file has.  All parts are summed in one pass over a file, and only the
    sums are turned into rows.  A part that a month's files lack is null.
    """
    sums = []
    for rows in charges:
        cells = []
        for part in CHARGE_PARTS:
            amount = F.when(~F.isnan(part), F.col(part)) if part in rows.columns else F.lit(None).cast("double")
            known = F.lit(0.0) if part in rows.columns else F.lit(None).cast("double")
            cells.append(F.struct(F.lit(part).alias("charge_part"),
                                  F.coalesce(F.sum(F.when(amount > 0, amount)), known).alias("charged"),
                                  F.coalesce(F.sum(F.when(amount < 0, amount)), known).alias("reversed")))
        sums.append(rows.groupBy("source_month").agg(F.array(*cells).alias("cells"))
                    .select("source_month", F.inline("cells")))
    every = reduce(DataFrame.unionByName, sums)
    return every.groupBy("source_month", "charge_part").agg(
        F.sum("charged").alias("charged"), F.sum("reversed").alias("reversed"),
    ).withColumn("net", F.col("charged") + F.col("reversed")).orderBy("source_month", "charge_part")


def revenue_subtotals(valid: DataFrame, dim_lookup: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough, month and payment type, with all subtotals.

    Trips are added up per zone first, so the eight groupings expand a few
    thousand rows and not every trip.  Flags tell a total from a null value.
    """
    keys = ["borough", "month", "payment_type"]
    per_zone = valid.groupBy("PULocationID", F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"),
                             "payment_type").agg(_count().alias("n"), F.sum("total_amount").alias("revenue"))
    named = per_zone.join(dim_lookup, per_zone["PULocationID"] == dim_lookup["location_id"], "left").select(
        F.coalesce("borough", F.lit("Unknown")).alias("borough"), "month", "payment_type", "n", "revenue")
    flags = [(F.grouping(key) == 1).alias(f"all_{key}s") for key in keys]
    return named.cube(*keys).agg(*flags, F.sum("n").alias("trip_count"), F.sum("revenue").alias("total_revenue"))
