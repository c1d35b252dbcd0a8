"""DuckDB statements stating what each job returns, for tests.

They run over views named after the input tables (trip_records,
legacy_trip_records, zone_lookup, trip_codes).  Each constant is one
complete statement; shared row sets are common table expressions.
DuckDB differs from Spark in places, handled here: Sunday is day 0,
NaN compares above every number, and ``||`` (not ``concat``) yields null
when any part is null.
"""

from __future__ import annotations

_DECLARED = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge"""

# Every input row in the declared layout: the legacy file's zoned times
# become UTC wall-clock times, its doubles whole numbers, its int ids bigint.
_RAW = f"""raw AS (
  SELECT {_DECLARED}, source_month FROM trip_records
  UNION ALL
  SELECT CAST(vendorid AS BIGINT), timezone('UTC', tpep_pickup_datetime),
    timezone('UTC', tpep_dropoff_datetime), CAST(passenger_count AS BIGINT), trip_distance,
    CAST(RatecodeID AS BIGINT), store_and_fwd_flag, CAST(PULocationID AS BIGINT),
    CAST(DOLocationID AS BIGINT), CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount,
    CAST(NULL AS DOUBLE) AS congestion_surcharge, source_month
  FROM legacy_trip_records
)"""

_STAGED = """staged AS (
  SELECT * FROM raw
  WHERE source_month IN ('2023-01', '2023-02', '2023-03')
    AND fare_amount >= 0 AND NOT isnan(fare_amount)
)"""

_SOURCE = f"""source AS (SELECT {_DECLARED} FROM staged)"""

_VALID = """valid AS (
  SELECT * FROM source
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND trip_distance > 0 AND NOT isnan(trip_distance)
    AND total_amount > 0 AND NOT isnan(total_amount)
)"""

_FACT = """fact AS (
  SELECT
    strftime(tpep_pickup_datetime, '%Y%m%d%H%M%S') || '_' || CAST(CAST('0x' || substr(md5(
      CAST(VendorID AS VARCHAR) || CAST(tpep_pickup_datetime AS VARCHAR) || '+00'
      || CAST(PULocationID AS VARCHAR) || CAST(DOLocationID AS VARCHAR)), 1, 16) AS UBIGINT) AS VARCHAR)
      AS trip_id,
    strftime(tpep_pickup_datetime, '%Y%m%d%H') AS pickup_datetime_id,
    strftime(tpep_dropoff_datetime, '%Y%m%d%H') AS dropoff_datetime_id,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 60000000 AS BIGINT)
      AS trip_duration_minutes
  FROM valid
)"""

_DIM_DATETIME = """dates AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d FROM source
  UNION SELECT CAST(tpep_dropoff_datetime AS DATE) FROM source
),
dim_datetime AS (
  SELECT
    strftime(CAST(d AS TIMESTAMP) + to_hours(h.hour), '%Y%m%d%H') AS datetime_id,
    CAST(h.hour AS BIGINT) AS hour,
    CAST(day(d) AS BIGINT) AS day, CAST(month(d) AS BIGINT) AS month,
    CAST(year(d) AS BIGINT) AS year, CAST(dayofweek(d) + 1 AS BIGINT) AS weekday,
    coalesce(dayofweek(d) IN (0, 6), false) AS is_weekend,
    CAST(d AS TIMESTAMP) + to_hours(h.hour) AS datetime_timestamp
  FROM dates, (SELECT range AS hour FROM range(24)) h
)"""

_PLACEHOLDER_BOROUGH = """CASE WHEN {c} BETWEEN 1 AND 50 THEN 'Manhattan'
    WHEN {c} BETWEEN 51 AND 100 THEN 'Brooklyn' WHEN {c} BETWEEN 101 AND 150 THEN 'Queens'
    WHEN {c} BETWEEN 151 AND 200 THEN 'Bronx' ELSE 'Staten Island' END"""

_DIM_ZONES = f"""zone_ids AS (
  SELECT PULocationID AS location_id FROM source UNION SELECT DOLocationID FROM source
),
dim_zones AS (
  SELECT location_id, {_PLACEHOLDER_BOROUGH.format(c='location_id')} AS borough,
    'Zone ' || CAST(location_id AS VARCHAR) AS zone
  FROM zone_ids
)"""

_LOOKUP_DIM = """lookup AS (
  SELECT CAST(LocationID AS BIGINT) AS LocationID,
    CASE lower(trim(Borough, ' \t\n\r'))
      WHEN 'manhattan' THEN 'Manhattan' WHEN 'brooklyn' THEN 'Brooklyn' WHEN 'queens' THEN 'Queens'
      WHEN 'bronx' THEN 'Bronx' WHEN 'staten island' THEN 'Staten Island' WHEN 'ewr' THEN 'EWR'
      WHEN 'unknown' THEN 'Unknown' ELSE trim(Borough, ' \t\n\r') END AS b,
    trim(Zone, ' \t\n\r') AS z, service_zone AS s
  FROM zone_lookup
),
lookup_ids AS (
  SELECT PULocationID AS location_id FROM source UNION SELECT DOLocationID FROM source
),
dim_lookup AS (
  SELECT location_id, coalesce(b, 'Unknown') AS borough, z AS zone, s AS service_zone
  FROM lookup_ids LEFT JOIN lookup ON location_id = LocationID
)"""

_MEASURES = """count(*) AS trip_count, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
  avg(tip_amount) AS avg_tip, avg(total_amount) AS avg_total, sum(total_amount) AS total_revenue"""

_DAILY = f"""daily AS (SELECT pickup_date, {_MEASURES} FROM fact GROUP BY pickup_date)"""

_LOCATION = f"""location AS (
  SELECT pickup_location_id, borough, zone, {_MEASURES}
  FROM fact JOIN dim_zones ON pickup_location_id = location_id
  GROUP BY pickup_location_id, borough, zone
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (_RAW, _STAGED, _SOURCE, _VALID, _FACT)

STAGED_ROWS_SQL = _with(_RAW, _STAGED) + f"SELECT {_DECLARED}, source_month FROM staged"

SOURCE_ROWS_SQL = _with(_RAW, _STAGED, _SOURCE) + "SELECT * FROM source"

CONFORMED_ROWS_SQL = _with(_RAW) + "SELECT * FROM raw"

FILE_ROW_COUNTS_SQL = _with(_RAW) + """SELECT source_month, count(*) AS raw_rows,
  count(*) FILTER (WHERE fare_amount >= 0 AND NOT isnan(fare_amount)) AS kept_rows
FROM raw GROUP BY source_month ORDER BY source_month"""

REJECTED_FARES_SQL = _with(_RAW) + f"""SELECT {_DECLARED}, source_month,
  CASE WHEN fare_amount IS NULL THEN 'null_fare' WHEN isnan(fare_amount) THEN 'nan_fare'
    ELSE 'negative_fare' END AS reject_reason
FROM raw WHERE source_month IN ('2023-01', '2023-02', '2023-03')
  AND (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0)"""

DATE_RANGE_ROWS_SQL = _with(_RAW, _STAGED, _SOURCE) + """SELECT * FROM source
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2023-02-01' AND DATE '2023-02-07'"""

DIM_DATETIME_SQL = _with(_RAW, _STAGED, _SOURCE, _DIM_DATETIME) + "SELECT * FROM dim_datetime"

DIM_ZONES_SQL = _with(_RAW, _STAGED, _SOURCE, _DIM_ZONES) + "SELECT * FROM dim_zones"

DIM_ZONES_FROM_LOOKUP_SQL = _with(_RAW, _STAGED, _SOURCE, _LOOKUP_DIM) + "SELECT * FROM dim_lookup ORDER BY location_id"

FACT_TRIPS_SQL = _with(*_BASE) + "SELECT * FROM fact"

MART_DAILY_SQL = _with(*_BASE, _DAILY) + "SELECT * FROM daily ORDER BY pickup_date"

MART_HOURLY_SQL = _with(*_BASE, _DIM_DATETIME) + f"""SELECT year, month, day, hour AS hour_of_day,
  CAST(datetime_timestamp AS DATE) AS pickup_date, {_MEASURES}, is_weekend
FROM fact JOIN dim_datetime ON pickup_datetime_id = datetime_id
GROUP BY year, month, day, hour, CAST(datetime_timestamp AS DATE), is_weekend
ORDER BY year, month, day, hour_of_day"""

MART_LOCATION_SQL = _with(*_BASE, _DIM_ZONES, _LOCATION) + """SELECT * FROM location
ORDER BY trip_count DESC, pickup_location_id"""

MART_LOCATION_NAMED_SQL = _with(*_BASE, _LOOKUP_DIM) + f"""SELECT pickup_location_id, borough, zone,
  service_zone, {_MEASURES}
FROM fact JOIN dim_lookup ON pickup_location_id = location_id
GROUP BY pickup_location_id, borough, zone, service_zone ORDER BY trip_count DESC, pickup_location_id"""

STAR_TABLE_COUNTS_SQL = _with(*_BASE, _DIM_DATETIME, _DIM_ZONES, _DAILY, _LOCATION) + """SELECT * FROM (
  SELECT 'dim_datetime' AS table_name, count(*) AS row_count FROM dim_datetime
  UNION ALL SELECT 'dim_zones', count(*) FROM dim_zones
  UNION ALL SELECT 'fact_trips', count(*) FROM fact
  UNION ALL SELECT 'mart_daily_trips', count(*) FROM daily
  UNION ALL SELECT 'mart_hourly_trips', count(DISTINCT pickup_datetime_id) FROM fact
  UNION ALL SELECT 'mart_location_trips', count(*) FROM location
)"""

REFRESH_TABLE_COUNTS_SQL = _with(*_BASE, _DIM_DATETIME, _DIM_ZONES, _DAILY, _LOCATION) + """SELECT * FROM (
  SELECT 'staged_trips' AS table_name, count(*) AS row_count FROM staged
  UNION ALL SELECT 'source_trips', count(*) FROM source
  UNION ALL SELECT 'dim_datetime', count(*) FROM dim_datetime
  UNION ALL SELECT 'dim_zones', count(*) FROM dim_zones
  UNION ALL SELECT 'fact_trips', count(*) FROM fact
  UNION ALL SELECT 'mart_daily_trips', count(*) FROM daily
  UNION ALL SELECT 'mart_hourly_trips', count(DISTINCT pickup_datetime_id) FROM fact
  UNION ALL SELECT 'mart_location_trips', count(*) FROM location
)"""

KEY_TESTS_SQL = _with(*_BASE, _DIM_DATETIME, _DIM_ZONES) + """SELECT model, column_name, test, failures,
  failures = 0 AS passed FROM (
  SELECT 'dim_zones' AS model, 'location_id' AS column_name, 'unique' AS test,
    (SELECT count(*) FROM (SELECT location_id FROM dim_zones WHERE location_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_zones', 'location_id', 'not_null',
    (SELECT count(*) FROM dim_zones WHERE location_id IS NULL)
  UNION ALL SELECT 'dim_datetime', 'datetime_id', 'unique',
    (SELECT count(*) FROM (SELECT datetime_id FROM dim_datetime WHERE datetime_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_datetime', 'datetime_id', 'not_null',
    (SELECT count(*) FROM dim_datetime WHERE datetime_id IS NULL)
  UNION ALL SELECT 'fact_trips', 'trip_id', 'unique',
    (SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_trips', 'trip_id', 'not_null',
    (SELECT count(*) FROM fact WHERE trip_id IS NULL)
) t"""

DAILY_TRIP_COUNTS_SQL = _with(*_BASE, _DAILY) + "SELECT pickup_date, trip_count FROM daily ORDER BY pickup_date"

TRIPS_BY_BOROUGH_SQL = _with(*_BASE, _DIM_ZONES, _LOCATION) + """SELECT borough,
  CAST(sum(trip_count) AS BIGINT) AS trip_count FROM location GROUP BY borough ORDER BY trip_count DESC, borough"""

KPI_SUMMARY_SQL = _with(*_BASE) + """SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
  sum(total_amount) / nullif(count(*), 0) AS revenue_per_trip, avg(trip_distance) AS avg_distance FROM fact"""

REVENUE_SHARE_BY_BOROUGH_SQL = _with(*_BASE, _DIM_ZONES, _LOCATION) + """SELECT borough,
  sum(total_revenue) AS total_revenue, sum(total_revenue) / sum(sum(total_revenue)) OVER () AS revenue_share
FROM location GROUP BY borough ORDER BY total_revenue DESC"""

REVENUE_BY_PAYMENT_TYPE_SQL = _with(*_BASE) + """, labels AS (
  SELECT code, min(trim(label, ' \t\n\r')) AS label FROM trip_codes
  WHERE code_set = 'payment_type' GROUP BY code
)
SELECT payment_type, label, count(*) AS trip_count, sum(total_amount) AS total_revenue,
  sum(tip_amount) AS total_tip, avg(fare_amount) AS avg_fare
FROM valid LEFT JOIN labels ON payment_type = code
GROUP BY payment_type, label ORDER BY payment_type NULLS FIRST"""

TRIPS_BY_RATE_CODE_SQL = _with(*_BASE) + """SELECT RatecodeID, count(*) AS trip_count,
  avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue
FROM valid GROUP BY RatecodeID ORDER BY RatecodeID NULLS FIRST"""

WEEKDAY_HOUR_PROFILE_SQL = _with(*_BASE) + """, per AS (
  SELECT dayofweek(pickup_date) + 1 AS weekday, CAST(substr(pickup_datetime_id, 9, 2) AS BIGINT) AS hour,
    count(*) AS trip_count FROM fact GROUP BY 1, 2
), days AS (
  SELECT dayofweek(pickup_date) + 1 AS weekday, count(DISTINCT pickup_date) AS days FROM fact GROUP BY 1
)
SELECT CAST(per.weekday AS BIGINT) AS weekday, hour, trip_count, days,
  trip_count / days AS avg_trips_per_day
FROM per JOIN days USING (weekday) ORDER BY weekday, hour"""

DISTANCE_BAND_SUMMARY_SQL = _with(*_BASE) + """SELECT CASE
    WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5'
    WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS distance_band,
  count(*) AS trip_count, avg(fare_amount) AS avg_fare,
  avg(trip_duration_minutes) AS avg_duration_minutes, sum(total_amount) AS total_revenue
FROM fact GROUP BY 1"""

PASSENGER_COUNT_DISTRIBUTION_SQL = _with(*_BASE) + """SELECT passenger_count, count(*) AS trip_count,
  count(*) / sum(count(*)) OVER () AS share FROM fact GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST"""

WEEKEND_VS_WEEKDAY_SQL = _with(*_BASE, _DIM_DATETIME) + """SELECT is_weekend, count(*) AS trip_count,
  count(DISTINCT pickup_date) AS days, count(*) / count(DISTINCT pickup_date) AS trips_per_day,
  avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, sum(total_amount) AS total_revenue
FROM fact JOIN dim_datetime ON pickup_datetime_id = datetime_id GROUP BY is_weekend ORDER BY is_weekend"""

MONTHLY_KPI_SUMMARY_SQL = _with(*_BASE) + """SELECT strftime(pickup_date, '%Y-%m') AS month,
  count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
  avg(tip_amount) AS avg_tip, avg(trip_distance) AS avg_distance FROM fact GROUP BY 1 ORDER BY 1"""

AVG_SPEED_BY_HOUR_SQL = _with(*_BASE) + """SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour,
  count(*) AS trip_count, sum(trip_distance) AS total_distance,
  sum(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0 AS total_hours,
  sum(trip_distance) / (sum(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0)
    AS avg_speed_mph
FROM valid GROUP BY 1 ORDER BY 1"""

TIP_RATE_BY_BOROUGH_HOUR_SQL = _with(*_BASE) + f"""SELECT {_PLACEHOLDER_BOROUGH.format(c='PULocationID')} AS borough,
  CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour, count(*) AS card_trips,
  sum(tip_amount) AS total_tip, sum(fare_amount) AS total_fare,
  sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
FROM valid WHERE payment_type = 1 GROUP BY 1, 2 ORDER BY 1, 2"""

OD_ROUTE_MATRIX_SQL = _with(*_BASE) + """SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
  avg(trip_duration_minutes) AS avg_duration_minutes, avg(fare_amount) AS avg_fare,
  sum(total_amount) AS total_revenue FROM fact GROUP BY 1, 2"""

TOP_ROUTES_PER_BOROUGH_SQL = _with(*_BASE) + f""", routes AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count FROM fact
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT {_PLACEHOLDER_BOROUGH.format(c='pickup_location_id')} AS borough, *,
    row_number() OVER (PARTITION BY {_PLACEHOLDER_BOROUGH.format(c='pickup_location_id')}
      ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id) AS route_rank
  FROM routes
)
SELECT borough, CAST(route_rank AS BIGINT) AS route_rank, pickup_location_id, dropoff_location_id, trip_count
FROM ranked WHERE route_rank <= 10 ORDER BY borough, route_rank"""

BUSIEST_HOUR_PER_ZONE_SQL = _with(*_BASE) + """, per AS (
  SELECT pickup_location_id, CAST(substr(pickup_datetime_id, 9, 2) AS BIGINT) AS hour, count(*) AS n
  FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
)
SELECT pickup_location_id, arg_max(hour, n * 100 - hour) AS busiest_hour, max(n) AS hour_trips,
  CAST(sum(n) AS BIGINT) AS zone_trips FROM per GROUP BY 1 ORDER BY 1"""

ZONE_DAILY_RANK_SQL = _with(*_BASE) + """SELECT pickup_date, pickup_location_id, count(*) AS trip_count,
  CAST(rank() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC) AS BIGINT) AS zone_rank
FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 4, 2"""

FLOW_BALANCE_SQL = _with(*_BASE) + """, ends AS (
  SELECT pickup_location_id AS zone_id, 1 AS p, 0 AS d FROM fact
  UNION ALL SELECT dropoff_location_id, 0, 1 FROM fact
)
SELECT zone_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(sum(d) - sum(p) AS BIGINT) AS net_inflow FROM ends WHERE zone_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

BOROUGH_FLOW_MATRIX_SQL = _with(*_BASE, _LOOKUP_DIM) + """SELECT coalesce(p.borough, 'Unknown') AS pickup_borough,
  coalesce(d.borough, 'Unknown') AS dropoff_borough, count(*) AS trip_count,
  sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance
FROM fact LEFT JOIN dim_lookup p ON pickup_location_id = p.location_id
  LEFT JOIN dim_lookup d ON dropoff_location_id = d.location_id
GROUP BY 1, 2 ORDER BY 1, 2"""

TRIPS_BY_LOOKUP_BOROUGH_SQL = _with(*_BASE, _LOOKUP_DIM) + """SELECT borough, count(*) AS trip_count,
  sum(total_amount) AS total_revenue FROM fact JOIN dim_lookup ON pickup_location_id = location_id
GROUP BY 1 ORDER BY trip_count DESC"""

ROLLING_7DAY_REVENUE_SQL = _with(*_BASE, _DAILY) + """SELECT a.pickup_date,
  CAST(sum(b.trip_count) AS BIGINT) AS trips_7d, sum(b.total_revenue) AS revenue_7d, count(*) AS days_present
FROM daily a JOIN daily b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1 ORDER BY 1"""

DAILY_REVENUE_CHANGE_SQL = _with(*_BASE, _DAILY) + """SELECT a.pickup_date, a.total_revenue AS revenue,
  b.total_revenue AS prev_revenue, a.total_revenue - b.total_revenue AS change,
  (a.total_revenue - b.total_revenue) / nullif(b.total_revenue, 0) AS change_pct
FROM daily a LEFT JOIN daily b ON b.pickup_date = a.pickup_date - INTERVAL 1 DAY ORDER BY 1"""

MONTH_OVER_MONTH_ZONE_GROWTH_SQL = _with(*_BASE) + """, per AS (
  SELECT pickup_location_id, strftime(pickup_date, '%Y-%m') AS month, count(*) AS n FROM fact
  WHERE pickup_location_id IS NOT NULL AND strftime(pickup_date, '%Y-%m') IN ('2023-01', '2023-02', '2023-03')
  GROUP BY 1, 2
), grid AS (
  SELECT z.pickup_location_id, m.month, m.i FROM (SELECT DISTINCT pickup_location_id FROM per) z,
    (VALUES ('2023-01', 0), ('2023-02', 1), ('2023-03', 2)) m(month, i)
), filled AS (
  SELECT g.pickup_location_id, g.month, g.i, CAST(coalesce(per.n, 0) AS BIGINT) AS trip_count
  FROM grid g LEFT JOIN per USING (pickup_location_id, month)
)
SELECT a.pickup_location_id, a.month, a.trip_count, b.trip_count AS prev_trip_count,
  (a.trip_count - b.trip_count) / nullif(b.trip_count, 0) AS growth
FROM filled a LEFT JOIN filled b ON a.pickup_location_id = b.pickup_location_id AND b.i = a.i - 1
ORDER BY 1, 2"""

DURATION_PERCENTILES_BY_ZONE_SQL = _with(*_BASE) + """SELECT pickup_location_id, count(*) AS trips,
  CAST(quantile_disc(trip_duration_minutes, 0.5) AS BIGINT) AS p50_minutes,
  CAST(quantile_disc(trip_duration_minutes, 0.9) AS BIGINT) AS p90_minutes,
  CAST(quantile_disc(trip_duration_minutes, 0.99) AS BIGINT) AS p99_minutes
FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

FARE_OUTLIERS_BY_ROUTE_SQL = _with(*_BASE) + """, routed AS (
  SELECT * FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), stats AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
    quantile_disc(fare_amount, 0.5) AS route_median_fare FROM routed GROUP BY 1, 2
)
SELECT trip_id, pickup_location_id, dropoff_location_id, pickup_datetime_id, fare_amount,
  route_median_fare, route_trips
FROM routed JOIN stats USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 20 AND route_median_fare > 0 AND fare_amount > 5 * route_median_fare"""

DURATION_OUTLIERS_BY_ROUTE_SQL = _with(*_BASE) + """, routed AS (
  SELECT * FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), usual AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
    quantile_disc(trip_duration_minutes, 0.5) AS route_median_minutes FROM routed GROUP BY 1, 2
)
SELECT trip_id, pickup_location_id, dropoff_location_id, pickup_datetime_id, trip_duration_minutes,
  route_median_minutes, route_trips
FROM routed JOIN usual USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 20 AND route_median_minutes > 0 AND trip_duration_minutes > 5 * route_median_minutes"""

PAYMENT_MIX_BY_HOUR_SQL = _with(*_BASE) + """SELECT hour(tpep_pickup_datetime) AS hour, count(*) AS trip_count,
  avg(CASE WHEN payment_type = 1 THEN 1 ELSE 0 END) AS card_share,
  avg(CASE WHEN payment_type = 2 THEN 1 ELSE 0 END) AS cash_share,
  avg(CASE WHEN payment_type IN (1, 2) THEN 0 ELSE 1 END) AS other_share
FROM valid GROUP BY 1 ORDER BY 1"""

TOP_ROUTES_SQL = _with(*_BASE) + """SELECT pickup_location_id, dropoff_location_id, count(*) AS approx_trips
FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20"""

INVALID_TRIP_REASONS_SQL = _with(_RAW, _STAGED) + """, r AS (
  SELECT source_month, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
    WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
    WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'dropoff_not_after_pickup'
    WHEN trip_distance IS NULL OR isnan(trip_distance) OR NOT (trip_distance > 0) THEN 'distance_not_positive'
    WHEN total_amount IS NULL OR isnan(total_amount) OR NOT (total_amount > 0) THEN 'total_not_positive'
  END AS reason FROM staged
)
SELECT source_month, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

VALUE_RANGE_VIOLATIONS_SQL = _with(_RAW, _STAGED) + """, known AS (
  SELECT DISTINCT code FROM trip_codes WHERE code_set = 'RatecodeID'
), flags AS (
  SELECT source_month, 'zero_passengers' AS rule FROM staged WHERE passenger_count = 0
  UNION ALL SELECT source_month, 'long_duration' FROM staged
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR
  UNION ALL SELECT source_month, 'long_distance' FROM staged WHERE trip_distance > 1000
  UNION ALL SELECT source_month, 'zone_out_of_range' FROM staged
    WHERE (PULocationID IS NOT NULL AND (PULocationID < 1 OR PULocationID > 265))
       OR (DOLocationID IS NOT NULL AND (DOLocationID < 1 OR DOLocationID > 265))
  UNION ALL SELECT source_month, 'unknown_rate_code' FROM staged
    WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (SELECT code FROM known)
  UNION ALL SELECT source_month, 'negative_total' FROM staged WHERE total_amount < 0
)
SELECT source_month, rule, count(*) AS rows FROM flags GROUP BY 1, 2 ORDER BY 1, 2"""

EXACT_ROW_COPIES_SQL = _with(_RAW, _STAGED) + f"""SELECT {_DECLARED}, source_month, count(*) AS copies
FROM staged GROUP BY ALL"""

MONTH_MISMATCH_ROWS_SQL = _with(_RAW, _STAGED) + """SELECT source_month,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM staged WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2 ORDER BY 1, 2"""

DUPLICATE_TRIP_IDS_SQL = _with(*_BASE) + """SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
  CAST(PULocationID AS VARCHAR) || CAST(DOLocationID AS VARCHAR) AS zone_digits, count(*) AS occurrences,
  count(DISTINCT (PULocationID, DOLocationID)) AS distinct_routes
FROM valid WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2 ORDER BY 1, 2, 3"""

FACT_KEY_ORPHANS_SQL = _with(*_BASE, _DIM_DATETIME, _DIM_ZONES) + """SELECT * FROM (
  SELECT 'pickup_datetime_id' AS key_column, pickup_datetime_id AS key_value, count(*) AS fact_rows FROM fact
  WHERE pickup_datetime_id IS NOT NULL AND pickup_datetime_id NOT IN
    (SELECT datetime_id FROM dim_datetime WHERE datetime_id IS NOT NULL) GROUP BY 1, 2
  UNION ALL SELECT 'dropoff_datetime_id', dropoff_datetime_id, count(*) FROM fact
  WHERE dropoff_datetime_id IS NOT NULL AND dropoff_datetime_id NOT IN
    (SELECT datetime_id FROM dim_datetime WHERE datetime_id IS NOT NULL) GROUP BY 1, 2
  UNION ALL SELECT 'pickup_location_id', CAST(pickup_location_id AS VARCHAR), count(*) FROM fact
  WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN
    (SELECT location_id FROM dim_zones WHERE location_id IS NOT NULL) GROUP BY 1, 2
  UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR), count(*) FROM fact
  WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN
    (SELECT location_id FROM dim_zones WHERE location_id IS NOT NULL) GROUP BY 1, 2
)"""

# Declared columns and whether each is a double (NaN is counted for doubles).
_PROFILED = [
    ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", False), ("trip_distance", True), ("RatecodeID", False),
    ("store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
    ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
    ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
    ("total_amount", True), ("congestion_surcharge", True),
]

COLUMN_NULL_PROFILE_SQL = _with(_RAW) + "SELECT *, null_rows / rows AS null_share FROM (\n" + "\n  UNION ALL ".join(
    f"SELECT source_month, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if is_double else "CAST(0 AS BIGINT)")
    + " AS nan_rows FROM raw GROUP BY source_month"
    for c, is_double in _PROFILED
) + "\n) ORDER BY source_month, column_name"

MART_RECONCILIATION_SQL = _with(*_BASE, _DIM_DATETIME, _DIM_ZONES, _DAILY, _LOCATION) + """, checks AS (
  SELECT 'daily_count' AS check_name, (SELECT count(*) FROM fact)::DOUBLE AS expected,
    (SELECT coalesce(sum(trip_count), 0) FROM daily)::DOUBLE AS actual
  UNION ALL SELECT 'hourly_count', (SELECT count(*) FROM fact)::DOUBLE,
    (SELECT count(*) FROM fact JOIN dim_datetime ON pickup_datetime_id = datetime_id)::DOUBLE
  UNION ALL SELECT 'location_count', (SELECT count(pickup_location_id) FROM fact)::DOUBLE,
    (SELECT coalesce(sum(trip_count), 0) FROM location)::DOUBLE
  UNION ALL SELECT 'daily_revenue', (SELECT coalesce(sum(total_amount), 0) FROM fact)::DOUBLE,
    (SELECT coalesce(sum(total_revenue), 0) FROM daily)::DOUBLE
  UNION ALL SELECT 'datetime_hours', (SELECT 24 * count(*) FROM (SELECT DISTINCT d FROM dates))::DOUBLE,
    (SELECT count(*) FROM dim_datetime)::DOUBLE
)
SELECT check_name, expected, actual,
  actual = expected OR abs(actual - expected) <= 1e-9 * greatest(abs(actual), abs(expected)) AS passed
FROM checks ORDER BY check_name"""

_GRID = """span AS (
  SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM fact
  WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
cells AS (
  SELECT pickup_location_id, pickup_date, CAST(substr(pickup_datetime_id, 9, 2) AS BIGINT) AS hour,
    count(*) AS n
  FROM fact, span WHERE pickup_location_id IS NOT NULL AND pickup_date BETWEEN span.lo AND span.hi
  GROUP BY 1, 2, 3
),
grid AS (
  SELECT CAST(z.LocationID AS BIGINT) AS pickup_location_id, CAST(g.d AS DATE) AS pickup_date,
    CAST(h.hour AS BIGINT) AS hour
  FROM (SELECT DISTINCT LocationID FROM zone_lookup) z, span,
    generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d), (SELECT range AS hour FROM range(24)) h
),
filled AS (
  SELECT g.pickup_location_id, g.pickup_date, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count
  FROM grid g LEFT JOIN cells c USING (pickup_location_id, pickup_date, hour)
)"""

ZONE_HOUR_DEMAND_GRID_SQL = _with(*_BASE, _GRID) + "SELECT * FROM filled ORDER BY 1, 2, 3"

DEMAND_SPIKE_HOURS_SQL = _with(*_BASE, _GRID) + """, stats AS (
  SELECT pickup_location_id, hour, avg(trip_count) AS mean_count, stddev_pop(trip_count) AS sd_count,
    CAST(count(*) AS HUGEINT) AS n, CAST(sum(trip_count) AS HUGEINT) AS s,
    CAST(sum(trip_count * trip_count) AS HUGEINT) AS q
  FROM filled GROUP BY 1, 2
)
SELECT f.pickup_location_id, f.pickup_date, f.hour, f.trip_count, s.mean_count, s.sd_count
FROM filled f JOIN stats s USING (pickup_location_id, hour)
WHERE s.n * s.q - s.s * s.s > 0 AND s.n * f.trip_count - s.s > 0
  AND (s.n * f.trip_count - s.s) * (s.n * f.trip_count - s.s) > 9 * (s.n * s.q - s.s * s.s)
ORDER BY 1, 2, 3"""

AIRPORT_TRIP_SUMMARY_SQL = _with(*_BASE, _LOOKUP_DIM) + """, airports AS (
  SELECT location_id FROM dim_lookup WHERE service_zone IN ('Airport', 'EWR')
), flows AS (
  SELECT pickup_date, 'from_airport' AS direction, total_amount, fare_amount, trip_distance FROM fact
  WHERE pickup_location_id IN (SELECT location_id FROM airports)
  UNION ALL SELECT pickup_date, 'to_airport', total_amount, fare_amount, trip_distance FROM fact
  WHERE dropoff_location_id IN (SELECT location_id FROM airports)
)
SELECT pickup_date, direction, count(*) AS trip_count, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM flows GROUP BY 1, 2 ORDER BY 1, 2"""

VENDOR_MONTHLY_SHARE_SQL = _with(*_BASE) + """, labels AS (
  SELECT code, min(trim(label, ' \t\n\r')) AS label FROM trip_codes WHERE code_set = 'VendorID' GROUP BY code
), per AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, VendorID AS vendor_id, count(*) AS trip_count,
    sum(total_amount) AS total_revenue FROM valid GROUP BY 1, 2
)
SELECT month, vendor_id, label, trip_count, total_revenue,
  trip_count / sum(trip_count) OVER (PARTITION BY month) AS trip_share
FROM per LEFT JOIN labels ON vendor_id = code ORDER BY 1, 2"""

PEAK_TRIPS_UNDER_WAY_SQL = _with(_RAW, _STAGED, _SOURCE, _VALID) + """, hours AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS pickups FROM valid GROUP BY 1),
moments AS (
  SELECT h, h AS m FROM hours UNION
  SELECT date_trunc('hour', tpep_pickup_datetime), tpep_pickup_datetime FROM valid),
levels AS (
  SELECT h, m, count(*) AS n FROM moments JOIN valid ON tpep_pickup_datetime <= m AND tpep_dropoff_datetime > m
  GROUP BY 1, 2)
SELECT CAST(h AS DATE) AS pickup_date, CAST(hour(h) AS BIGINT) AS hour, any_value(pickups) AS pickups,
  max(n) AS peak_trips
FROM levels JOIN hours USING (h) GROUP BY h"""

_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "congestion_surcharge", "Airport_fee", "total_amount"]

CHARGE_SETTLEMENT_SQL = "WITH parts AS (" + " UNION ALL ".join(
    f"SELECT source_month, '{part}' AS charge_part, {part} AS amount, true AS known FROM trip_records UNION ALL "
    + (f"SELECT source_month, '{part}', {part}, true FROM legacy_trip_records" if part != "congestion_surcharge"
       else f"SELECT source_month, '{part}', NULL, false FROM legacy_trip_records")
    for part in _CHARGES) + """), sums AS (
  SELECT source_month, charge_part,
    CASE WHEN bool_or(known) THEN coalesce(sum(amount) FILTER (amount > 0 AND NOT isnan(amount)), 0) END AS charged,
    CASE WHEN bool_or(known) THEN coalesce(sum(amount) FILTER (amount < 0), 0) END AS reversed
  FROM parts GROUP BY 1, 2)
SELECT *, charged + reversed AS net FROM sums"""

REVENUE_SUBTOTALS_SQL = _with(_RAW, _STAGED, _SOURCE, _VALID, _LOOKUP_DIM) + """, named AS (
  SELECT coalesce(borough, 'Unknown') AS borough, strftime(tpep_pickup_datetime, '%Y-%m') AS month, payment_type,
    total_amount
  FROM valid LEFT JOIN dim_lookup ON PULocationID = location_id)
SELECT borough, month, payment_type, grouping(borough) = 1 AS all_boroughs, grouping(month) = 1 AS all_months,
  grouping(payment_type) = 1 AS all_payment_types, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM named GROUP BY CUBE (borough, month, payment_type)"""
