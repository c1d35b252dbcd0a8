"""Each job's rows equal the DuckDB statement that states them."""

from __future__ import annotations

import pytest

from farelane.plans import feed, ingest, reference_sql as sql, reports, star
from farelane.plans import feed_reference_sql as feed_sql
from tests.compare import assert_same_rows

CASES = [
    (ingest.stage_monthly_trips, sql.STAGED_ROWS_SQL),
    (ingest.conform_trip_schema, sql.CONFORMED_ROWS_SQL),
    (ingest.file_row_counts, sql.FILE_ROW_COUNTS_SQL),
    (ingest.quarantine_rejected_fares, sql.REJECTED_FARES_SQL),
    (ingest.ingest_trip_months, sql.SOURCE_ROWS_SQL),
    (ingest.scan_trip_date_range, sql.DATE_RANGE_ROWS_SQL),
    (star.build_dim_datetime, sql.DIM_DATETIME_SQL),
    (star.build_dim_zones, sql.DIM_ZONES_SQL),
    (star.build_fact_trips, sql.FACT_TRIPS_SQL),
    (star.build_mart_daily_trips, sql.MART_DAILY_SQL),
    (star.build_mart_hourly_trips, sql.MART_HOURLY_SQL),
    (star.build_mart_location_trips, sql.MART_LOCATION_SQL),
    (star.build_star_schema, sql.STAR_TABLE_COUNTS_SQL),
    (star.run_model_tests, sql.KEY_TESTS_SQL),
    (star.refresh_all, sql.REFRESH_TABLE_COUNTS_SQL),
    (reports.build_dim_zones_from_lookup, sql.DIM_ZONES_FROM_LOOKUP_SQL),
    (reports.mart_location_trips_named, sql.MART_LOCATION_NAMED_SQL),
    (reports.daily_trip_counts, sql.DAILY_TRIP_COUNTS_SQL),
    (reports.trips_by_borough, sql.TRIPS_BY_BOROUGH_SQL),
    (reports.kpi_summary, sql.KPI_SUMMARY_SQL),
    (reports.revenue_share_by_borough, sql.REVENUE_SHARE_BY_BOROUGH_SQL),
    (reports.revenue_by_payment_type, sql.REVENUE_BY_PAYMENT_TYPE_SQL),
    (reports.trips_by_rate_code, sql.TRIPS_BY_RATE_CODE_SQL),
    (reports.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE_SQL),
    (reports.distance_band_summary, sql.DISTANCE_BAND_SUMMARY_SQL),
    (reports.passenger_count_distribution, sql.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (reports.weekend_vs_weekday_summary, sql.WEEKEND_VS_WEEKDAY_SQL),
    (reports.monthly_kpi_summary, sql.MONTHLY_KPI_SUMMARY_SQL),
    (reports.avg_speed_by_hour, sql.AVG_SPEED_BY_HOUR_SQL),
    (reports.tip_rate_by_borough_hour, sql.TIP_RATE_BY_BOROUGH_HOUR_SQL),
    (reports.od_route_matrix, sql.OD_ROUTE_MATRIX_SQL),
    (reports.top_routes_per_borough, sql.TOP_ROUTES_PER_BOROUGH_SQL),
    (reports.busiest_hour_per_zone, sql.BUSIEST_HOUR_PER_ZONE_SQL),
    (reports.zone_daily_rank, sql.ZONE_DAILY_RANK_SQL),
    (reports.pickup_dropoff_flow_balance, sql.FLOW_BALANCE_SQL),
    (reports.borough_flow_matrix, sql.BOROUGH_FLOW_MATRIX_SQL),
    (reports.trips_by_lookup_borough, sql.TRIPS_BY_LOOKUP_BOROUGH_SQL),
    (reports.rolling_7day_revenue, sql.ROLLING_7DAY_REVENUE_SQL),
    (reports.daily_revenue_change, sql.DAILY_REVENUE_CHANGE_SQL),
    (reports.month_over_month_zone_growth, sql.MONTH_OVER_MONTH_ZONE_GROWTH_SQL),
    (reports.duration_percentiles_by_zone, sql.DURATION_PERCENTILES_BY_ZONE_SQL),
    (reports.fare_outliers_by_route, sql.FARE_OUTLIERS_BY_ROUTE_SQL),
    (reports.zone_pair_duration_outliers, sql.DURATION_OUTLIERS_BY_ROUTE_SQL),
    (reports.payment_type_mix_by_hour, sql.PAYMENT_MIX_BY_HOUR_SQL),
    (reports.approx_top_routes, sql.TOP_ROUTES_SQL),
    (reports.peak_trips_under_way, sql.PEAK_TRIPS_UNDER_WAY_SQL),
    (reports.charge_settlement_by_month, sql.CHARGE_SETTLEMENT_SQL),
    (reports.revenue_subtotals, sql.REVENUE_SUBTOTALS_SQL),
    (feed.feed_outages, feed_sql.FEED_OUTAGES_SQL),
    (feed.feed_file_matches, feed_sql.FEED_FILE_MATCHES_SQL),
    (reports.invalid_trip_reasons, sql.INVALID_TRIP_REASONS_SQL),
    (reports.value_range_violations, sql.VALUE_RANGE_VIOLATIONS_SQL),
    (reports.dedupe_exact_trip_rows, sql.EXACT_ROW_COPIES_SQL),
    (reports.month_mismatch_rows, sql.MONTH_MISMATCH_ROWS_SQL),
    (reports.duplicate_trip_ids, sql.DUPLICATE_TRIP_IDS_SQL),
    (reports.fact_foreign_key_orphans, sql.FACT_KEY_ORPHANS_SQL),
    (reports.column_null_profile, sql.COLUMN_NULL_PROFILE_SQL),
    (reports.mart_reconciliation, sql.MART_RECONCILIATION_SQL),
    (reports.zone_hour_demand_grid, sql.ZONE_HOUR_DEMAND_GRID_SQL),
    (reports.demand_spike_hours, sql.DEMAND_SPIKE_HOURS_SQL),
    (reports.airport_trip_summary, sql.AIRPORT_TRIP_SUMMARY_SQL),
    (reports.vendor_monthly_share, sql.VENDOR_MONTHLY_SHARE_SQL),
    (feed.stream_ingest_trip_messages, feed_sql.INGESTED_MESSAGES_SQL),
    (feed.stream_quarantine_bad_messages, feed_sql.QUARANTINED_MESSAGES_SQL),
    (feed.stream_dedupe_resent_trips, feed_sql.FIRST_SENDS_SQL),
    (feed.stream_fact_append, feed_sql.STREAMED_FACT_SQL),
    (feed.stream_daily_revenue_upsert, feed_sql.STREAMED_DAILY_REVENUE_SQL),
    (feed.stream_zone_window_counts, feed_sql.ZONE_WINDOW_COUNTS_SQL),
    (feed.stream_late_message_report, feed_sql.LATE_MESSAGE_REPORT_SQL),
    (feed.stream_publish_lag_stats, feed_sql.PUBLISH_LAG_STATS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, statement):
    df = job(spark, sf_dir)
    expected = duck.execute(statement)
    names = [d[0] for d in expected.description]
    assert df.columns == names
    assert_same_rows(df.collect(), expected.fetchall(), job.__name__)


ODD_CASES = [
    (ingest.stage_monthly_trips, sql.STAGED_ROWS_SQL),
    (star.build_fact_trips, sql.FACT_TRIPS_SQL),
    (star.build_mart_hourly_trips, sql.MART_HOURLY_SQL),
    (reports.build_dim_zones_from_lookup, sql.DIM_ZONES_FROM_LOOKUP_SQL),
    (reports.revenue_by_payment_type, sql.REVENUE_BY_PAYMENT_TYPE_SQL),
    (reports.dedupe_exact_trip_rows, sql.EXACT_ROW_COPIES_SQL),
    (reports.duplicate_trip_ids, sql.DUPLICATE_TRIP_IDS_SQL),
    (feed.stream_quarantine_bad_messages, feed_sql.QUARANTINED_MESSAGES_SQL),
    (feed.stream_dedupe_resent_trips, feed_sql.FIRST_SENDS_SQL),
]


@pytest.mark.parametrize("job,statement", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_tables(spark, job, statement):
    import os

    from tests.conftest import data_root, duck_for

    odd_dir = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    df = job(spark, odd_dir)
    expected = duck_for(odd_dir).execute(statement)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall(), job.__name__)
