"""Jobs without a fixed SQL answer, checked against brute force or held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.plans import incremental, reports
from farelane.plans.inputs import fact_rows
from farelane.sources.files import TripInputs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def fact_list(spark, sf_dir):
    return fact_rows(spark, TripInputs.from_dir(sf_dir)).collect()


def test_approx_distinct_routes_within_five_percent(spark, sf_dir, fact_list):
    exact = defaultdict(set)
    trips = Counter()
    for r in fact_list:
        exact[r["pickup_date"]].add((r["pickup_location_id"], r["dropoff_location_id"]))
        trips[r["pickup_date"]] += 1
    for row in reports.approx_distinct_routes_per_day(spark, sf_dir).collect():
        n = len(exact[row["pickup_date"]])
        assert abs(row["approx_routes"] - n) <= 0.05 * n
        assert row["trips"] == trips[row["pickup_date"]]


def test_approx_fare_quantiles_rank_error(spark, sf_dir, fact_list):
    fares = defaultdict(list)
    for r in fact_list:
        if r["pickup_location_id"] is not None:
            fares[r["pickup_location_id"]].append(r["fare_amount"])
    for row in reports.approx_fare_quantiles_by_zone(spark, sf_dir).collect():
        vals = sorted(fares[row["pickup_location_id"]])
        n = len(vals)
        assert row["trips"] == n
        for p, col in ((0.5, "p50_fare"), (0.9, "p90_fare"), (0.99, "p99_fare")):
            v = row[col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_routes(spark, sf_dir, fact_list):
    counts = Counter((r["pickup_location_id"], r["dropoff_location_id"]) for r in fact_list
                     if r["pickup_location_id"] is not None and r["dropoff_location_id"] is not None)
    total = sum(counts.values())
    got = reports.approx_top_routes(spark, sf_dir).collect()
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    picked = {(r[0], r[1]) for r in got}
    for r in got:
        assert abs(r["approx_trips"] - counts[(r[0], r[1])]) <= 0.001 * total
    for route, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert route in picked


def test_stratified_sample_bounds_and_repeatability(spark, sf_dir, fact_list):
    per_date = Counter(r["pickup_date"] for r in fact_list)
    first = reports.stratified_day_sample(spark, sf_dir).collect()
    # The draw doesn't depend on how the files are split into tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        second = reports.stratified_day_sample(spark, sf_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(tuple(r) for r in first) == Counter(tuple(r) for r in second)
    kept = Counter(r["pickup_date"] for r in first)
    for d, n in per_date.items():
        assert abs(kept[d] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    available = Counter(tuple(r) for r in fact_list)
    for row, c in Counter(tuple(r) for r in first).items():
        assert c <= available[row]


def test_flow_rank_matches_dense_solution(spark, sf_dir, fact_list):
    edges = Counter((r["pickup_location_id"], r["dropoff_location_id"]) for r in fact_list
                    if r["pickup_location_id"] is not None and r["dropoff_location_id"] is not None)
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    a = np.eye(n) - 0.85 * p.T
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    r = r / r.sum()
    got = {row["zone_id"]: row for row in reports.zone_flow_rank(spark, sf_dir).collect()}
    assert set(got) == set(nodes)
    for z in nodes:
        assert got[z]["flow_rank"] == pytest.approx(r[idx[z]], rel=1e-6, abs=1e-9)
        assert got[z]["out_trips"] == int(out[idx[z]])
        assert got[z]["in_trips"] == int(m[:, idx[z]].sum())


def test_forecast_beats_same_hour_last_week(spark, sf_dir):
    rows = reports.hourly_demand_forecast(spark, sf_dir)
    assert rows.count() == 265 * 31 * 24
    assert rows.filter(F.col("predicted_trips") < 0).count() == 0
    grid = reports.zone_hour_demand_grid(spark, sf_dir)
    actual = {(r[0], r[1], r[2]): r[3] for r in grid.collect()}
    import datetime as dt
    err_model = err_base = 0.0
    for r in rows.collect():
        key = (r["pickup_location_id"], r["pickup_date"], r["hour"])
        week_ago = actual.get((key[0], key[1] - dt.timedelta(days=7), key[2]), 0)
        assert r["actual_trips"] == actual.get(key, 0)
        err_model += abs(r["predicted_trips"] - r["actual_trips"])
        err_base += abs(week_ago - r["actual_trips"])
    assert err_model <= err_base


def test_classifier_beats_same_hour_last_week(spark, sf_dir):
    rows = reports.high_demand_zone_classifier(spark, sf_dir).collect()
    threshold = rows[0]["high_threshold"]
    grid = {(r[0], r[1], r[2]): r[3] for r in reports.zone_hour_demand_grid(spark, sf_dir).collect()}
    import datetime as dt
    right_model = right_base = 0
    for r in rows:
        week_ago = grid.get((r["pickup_location_id"], r["pickup_date"] - dt.timedelta(days=7), r["hour"]), 0)
        right_model += r["predicted_high"] == r["actual_high"]
        right_base += (week_ago >= threshold) == r["actual_high"]
    assert right_model >= right_base


def test_incremental_merge_equals_full_rebuild(spark, sf_dir, duck):
    from farelane.plans import reference_sql as sql
    merged = incremental.incremental_fact_merge(spark, sf_dir)
    assert_same_rows(merged.collect(), duck.execute(sql.FACT_TRIPS_SQL).fetchall(), "merge")
    daily = incremental.incremental_mart_refresh(spark, sf_dir)
    assert_same_rows(daily.collect(), duck.execute(sql.MART_DAILY_SQL).fetchall(), "mart refresh")


def test_incremental_refresh_rewrites_only_touched_days(spark, sf_dir, duck, tmp_path):
    import glob
    import os

    from farelane.plans import reference_sql as sql
    from farelane.plans.star import read_model
    from farelane.sources.lake import Lake

    inputs = TripInputs.from_dir(sf_dir)
    lake = Lake(spark, str(tmp_path / "lake"))
    incremental.start_fact(spark, inputs, lake, incremental.FIRST)
    incremental.start_marts(lake)

    def files(name):
        return {p: os.path.getmtime(p) for p in glob.glob(f"{lake.path(name)}/*/*.parquet")}

    before = files("fact_trips")
    assert before
    dates = incremental.merge_and_refresh(spark, inputs, lake, "2023-03", incremental.ALL)
    after = files("fact_trips")
    touched = {f"pickup_date={d.isoformat()}" for d in dates}
    for path, mtime in before.items():
        if os.path.basename(os.path.dirname(path)) not in touched:
            assert after.get(path) == mtime, path
    assert_same_rows(read_model(lake, "mart_hourly_trips").collect(),
                     duck.execute(sql.MART_HOURLY_SQL).fetchall(), "hourly refresh")
    assert_same_rows(read_model(lake, "mart_daily_trips").collect(),
                     duck.execute(sql.MART_DAILY_SQL).fetchall(), "daily refresh")
    again = incremental.merge_and_refresh(spark, inputs, lake, "2023-03", incremental.ALL)
    assert again == dates
    assert_same_rows(read_model(lake, "fact_trips").collect(),
                     duck.execute(sql.FACT_TRIPS_SQL).fetchall(), "repeated merge")
