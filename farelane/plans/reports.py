"""Report and audit jobs of (spark, data_dir).

Reports over the fact, marts and staged rows are lazy plans over the raw
files (see ``farelane.plans.inputs``), so each compiles into scans with
pushed-down filters and aggregate-first shuffles; nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.predicates import fact_valid, non_negative
from farelane.operators import demand, durations, graph, occupancy, quality, reports
from farelane.operators import marts
from farelane.operators.marts import mart_daily_trips, mart_hourly_trips, mart_location_trips
from farelane.operators.star import fact_trips
from farelane.plans.inputs import (
    datetime_rows,
    fact_rows,
    lookup_zone_rows,
    raw_rows,
    source_rows,
    staged_rows,
    trip_codes,
    zone_rows,
)
from farelane.schema import DECLARED_COLUMNS, DECLARED_NAMES, DEFAULT_MONTHS, SOURCE_MONTH
from farelane.session import prepare, shared_dir
from farelane.sources.files import TripInputs, charge_columns, conform_trip_files, stored_layout


def _in(data_dir: str) -> TripInputs:
    return TripInputs.from_dir(data_dir)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(spark, _in(data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_rows(spark, _in(data_dir)).filter(fact_valid())


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_daily_trips(_fact(spark, data_dir))


def _location(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_location_trips(_fact(spark, data_dir), zone_rows(spark, _in(data_dir)))


# dashboard --------------------------------------------------------------


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_counts(_daily(spark, data_dir))


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_borough(_location(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(_fact(spark, data_dir))


def revenue_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share_by_borough(_location(spark, data_dir))


# profiles ---------------------------------------------------------------


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_payment_type(_valid(spark, data_dir),
                                           trip_codes(spark, _in(data_dir), "payment_type"))


def trips_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_rate_code(_valid(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_fact(spark, data_dir))


def distance_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_band_summary(_fact(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passenger_count_distribution(_fact(spark, data_dir))


def weekend_vs_weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday_summary(_fact(spark, data_dir), datetime_rows(spark, _in(data_dir)))


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_kpi_summary(_fact(spark, data_dir))


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_speed_by_hour(_valid(spark, data_dir))


def tip_rate_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_rate_by_borough_hour(_valid(spark, data_dir))


# routes and zones -------------------------------------------------------


def od_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.od_route_matrix(_fact(spark, data_dir))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_per_borough(_fact(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hour_per_zone(_fact(spark, data_dir))


def zone_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_daily_rank(_fact(spark, data_dir))


def pickup_dropoff_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_dropoff_flow_balance(_fact(spark, data_dir))


def build_dim_zones_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_zone_rows(spark, _in(data_dir)).orderBy("location_id")


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(_fact(spark, data_dir), lookup_zone_rows(spark, _in(data_dir)))


def trips_by_lookup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_lookup_borough(_fact(spark, data_dir), lookup_zone_rows(spark, _in(data_dir)))


def mart_location_trips_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_location_trips_named(_fact(spark, data_dir), lookup_zone_rows(spark, _in(data_dir)))


# time series ------------------------------------------------------------


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7day_revenue(_daily(spark, data_dir))


def daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue_change(_daily(spark, data_dir))


def month_over_month_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_over_month_zone_growth(_fact(spark, data_dir))


# percentiles, outliers, estimates ---------------------------------------


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_percentiles_by_zone(_fact(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_outliers_by_route(_fact(spark, data_dir))


def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_routes_per_day(_fact(spark, data_dir))


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles_by_zone(_fact(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_routes(_fact(spark, data_dir))


def stratified_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent of the fact's trips of each pickup date."""
    prepare(spark)
    raw = conform_trip_files(spark, list(_in(data_dir).trip_files), DEFAULT_MONTHS, position=True)
    return fact_trips(reports.stratified_day_sample(raw.filter(non_negative("fare_amount"))))


def zone_pair_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_duration_outliers(_fact(spark, data_dir))


def payment_type_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_mix_by_hour(_valid(spark, data_dir))


# audits -----------------------------------------------------------------


def fact_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(data_dir)
    return quality.fact_foreign_key_orphans(fact_rows(spark, i), datetime_rows(spark, i), zone_rows(spark, i))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(data_dir)
    fact = fact_rows(spark, i)
    dim_dt = datetime_rows(spark, i)
    return quality.mart_reconciliation(
        fact, dim_dt, mart_daily_trips(fact), mart_hourly_trips(fact, dim_dt),
        mart_location_trips(fact, zone_rows(spark, i)),
    )


def invalid_trip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_trip_reasons(staged_rows(spark, _in(data_dir)))


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_range_violations(staged_rows(spark, _in(data_dir)),
                                          trip_codes(spark, _in(data_dir), "RatecodeID"))


def dedupe_exact_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_exact_rows(staged_rows(spark, _in(data_dir)), [*DECLARED_NAMES, SOURCE_MONTH])


def month_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.month_mismatch_rows(staged_rows(spark, _in(data_dir)))


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_ids(_valid(spark, data_dir)).orderBy(
        "vendor_id", "pickup_datetime", "zone_digits")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [(name, dtype.simpleString()) for name, dtype in DECLARED_COLUMNS]
    return quality.column_null_profile(raw_rows(spark, _in(data_dir)), cols)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's stored layout against the declared columns.

    Layouts come from file footers; the months of each file come from a
    distinct over its month column, one row per month.
    """
    prepare(spark)
    rows = []
    declared = {name.lower(): (name, dtype.simpleString()) for name, dtype in DECLARED_COLUMNS}
    for path in _in(data_dir).trip_files:
        layout = [(n, t) for n, t in stored_layout(spark, path) if n.lower() != SOURCE_MONTH]
        months = [r[0] for r in spark.read.parquet(path).select(SOURCE_MONTH).distinct().collect()]
        by_lower = {n.lower(): (n, t) for n, t in layout}
        for month in months:
            for name, dtype in DECLARED_COLUMNS:
                found = by_lower.get(name.lower())
                if found is None:
                    rows.append((month, name, None, None, dtype.simpleString(), "missing"))
                    continue
                sname, stype = found
                if stype != dtype.simpleString():
                    status = "cast"
                elif sname != name:
                    status = "case"
                else:
                    status = "same"
                rows.append((month, name, sname, stype, dtype.simpleString(), status))
            for sname, stype in layout:
                if sname.lower() not in declared:
                    rows.append((month, sname, sname, stype, None, "extra"))
    schema = ("source_month string, column_name string, stored_name string, stored_type string, "
              "declared_type string, status string")
    return spark.createDataFrame(rows, schema).orderBy("source_month", "column_name")


# demand and graph -------------------------------------------------------


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_in(data_dir).zone_lookup).select("LocationID").distinct()


def zone_hour_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_hour_demand_grid(_fact(spark, data_dir), _zones(spark, data_dir))


def demand_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = demand.zone_hour_demand_grid(_fact(spark, data_dir), _zones(spark, data_dir))
    return demand.demand_spike_hours(grid)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_demand_forecast(_fact(spark, data_dir), _zones(spark, data_dir))


def high_demand_zone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.high_demand_zone_classifier(_fact(spark, data_dir), _zones(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.zone_flow_rank(_fact(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_trip_summary(_fact(spark, data_dir), lookup_zone_rows(spark, _in(data_dir)))


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_monthly_share(_valid(spark, data_dir), trip_codes(spark, _in(data_dir), "VendorID"))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date and hour, the most trips under way at one moment."""
    return occupancy.peak_trips_under_way(_valid(spark, data_dir))


def charge_settlement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file and charge part, what was charged and reversed, before any filter."""
    prepare(spark)
    return reports.charge_settlement(
        [charge_columns(spark, path, reports.CHARGE_PARTS) for path in _in(data_dir).trip_files])


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by pickup borough, month and payment type, with all subtotals."""
    return reports.revenue_subtotals(_valid(spark, data_dir), lookup_zone_rows(spark, _in(data_dir)))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """March's trips with the durations that January and February let expect."""
    fact = _fact(spark, data_dir)
    past = fact.where("pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'")
    march = fact.where("pickup_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'")
    return durations.predict_durations(past, march).select(
        "trip_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime_id",
        F.col("trip_duration_minutes").alias("actual_minutes"), "predicted_minutes")
