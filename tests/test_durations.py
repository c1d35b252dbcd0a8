"""Duration estimates: better than one value for all, and defined for every trip."""

from __future__ import annotations

import math
from statistics import median

import pytest

from farelane.operators.durations import predict_durations
from farelane.plans.inputs import fact_rows
from farelane.plans.reports import trip_duration_model
from farelane.sources.files import TripInputs


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir"])
def test_error_is_lower_than_that_of_the_median(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = fact_rows(spark, TripInputs.from_dir(data_dir)).select("pickup_date", "trip_duration_minutes").collect()
    usual = median(m for d, m in fact if "2023-01-01" <= str(d) <= "2023-02-28")
    rows = trip_duration_model(spark, data_dir).collect()
    assert len(rows) == sum("2023-03-01" <= str(d) <= "2023-03-31" for d, _ in fact)
    assert all(r.predicted_minutes >= 0 and math.isfinite(r.predicted_minutes) for r in rows)
    errors = sum(abs(r.actual_minutes - r.predicted_minutes) for r in rows)
    assert errors < 0.96 * sum(abs(r.actual_minutes - usual) for r in rows)


def test_new_zones_and_nulls_get_the_overall_estimate(spark):
    columns = ("pickup_location_id long, dropoff_location_id long, pickup_date date, pickup_datetime_id string, "
               "passenger_count long, trip_duration_minutes long")
    # Made up for the test: trips from zone 1 take 40 minutes, from zone 2 they take 10.
    past = spark.createDataFrame([(z, 3, None, "2023010108", 1, m) for z, m in ((1, 40), (2, 10))] * 500, columns)
    asked = spark.createDataFrame([(1, 3, None, "2023030108", 1, 0), (2, 9, None, "2023030108", None, 0),
                                   (7, 8, None, None, 1, 0), (None, None, None, None, None, 0)], columns)
    got = {r.pickup_location_id: r.predicted_minutes for r in predict_durations(past, asked).collect()}
    assert 35 < got[1] < 42 and 9 < got[2] < 12
    assert got[7] == pytest.approx(math.sqrt(41 * 11) - 1, rel=0.01) == got[None]
    assert {r.predicted_minutes for r in predict_durations(past.limit(0), asked).collect()} == {0.0}
