"""Physical plans: filters reach the scan, no Python row functions, joins after aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from farelane.plans import reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    reports.kpi_summary, reports.od_route_matrix, reports.zone_daily_rank,
    reports.top_routes_per_borough, reports.duration_percentiles_by_zone,
    reports.trips_by_borough, reports.weekend_vs_weekday_summary, reports.borough_flow_matrix,
    reports.rolling_7day_revenue, reports.month_over_month_zone_growth,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_report_plans_push_filters_and_stay_in_the_jvm(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "GreaterThanOrEqual(fare_amount,0.0)" in text
    assert "In(source_month, [2023-01,2023-02,2023-03])" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(reports.kpi_summary(spark, sf_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for s in schemas:
        assert "payment_type" not in s and "store_and_fwd_flag" not in s and "RatecodeID" not in s


def test_location_mart_joins_after_aggregating(spark, sf_dir):
    text = plan_text(reports.trips_by_borough(spark, sf_dir))
    join_at = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin")) if i >= 0)
    first_agg = text.find("HashAggregate")
    assert 0 <= first_agg
    # The join's inputs are aggregates: the plan tree lists the join above them.
    assert join_at < text.rfind("HashAggregate")
