"""DuckDB statements stating what each streaming job stores, for tests.

They read ``trip_messages`` as one table: the streams' results do not
depend on how the feed is split into batches.
"""

from __future__ import annotations

_DISTINCT = """distinct_messages AS (
  SELECT * FROM trip_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time) = 1
)"""

# The JSON object text of a message, or null; nested CASE keeps DuckDB from
# parsing text that is not valid JSON.
_OBJECT = """CASE WHEN coalesce(json_valid(payload), false)
    THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END"""

_REASON = f"""CASE WHEN payload IS NULL THEN 'null_payload' WHEN payload = '' THEN 'empty_payload'
    WHEN ({_OBJECT}) IS NULL THEN 'invalid_json' END"""

_PARSED = f"""parsed AS (
  SELECT message_id, publish_time, attributes.producer AS producer,
    attributes.schema_version AS schema_version,
    TRY_CAST(json_object->>'vendor_id' AS BIGINT) AS vendor_id,
    TRY_CAST(json_object->>'pickup_at' AS TIMESTAMP) AS pickup_at,
    TRY_CAST(json_object->>'dropoff_at' AS TIMESTAMP) AS dropoff_at,
    TRY_CAST(json_object->>'pu_location_id' AS BIGINT) AS pu_location_id,
    TRY_CAST(json_object->>'do_location_id' AS BIGINT) AS do_location_id,
    TRY_CAST(json_object->>'passenger_count' AS BIGINT) AS passenger_count,
    TRY_CAST(json_object->>'trip_distance' AS DOUBLE) AS trip_distance,
    TRY_CAST(json_object->>'fare_amount' AS DOUBLE) AS fare_amount,
    TRY_CAST(json_object->>'tip_amount' AS DOUBLE) AS tip_amount,
    TRY_CAST(json_object->>'total_amount' AS DOUBLE) AS total_amount,
    TRY_CAST(json_object->>'payment_type' AS BIGINT) AS payment_type,
    TRY_CAST(json_object->>'congestion_surcharge' AS DOUBLE) AS congestion_surcharge,
    payload
  FROM (SELECT *, {_OBJECT} AS json_object FROM distinct_messages) WHERE json_object IS NOT NULL
)"""

_FIRST_SENDS = """first_sends AS (
  SELECT * EXCLUDE (prev_time) FROM (
    SELECT *, lag(publish_time) OVER (PARTITION BY payload ORDER BY publish_time, message_id) AS prev_time
    FROM parsed
  ) WHERE prev_time IS NULL OR epoch_us(publish_time) - epoch_us(prev_time) > 600000000
)"""

_VALID = """valid AS (
  SELECT * FROM first_sends
  WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at > pickup_at
    AND trip_distance > 0 AND NOT isnan(trip_distance) AND total_amount > 0 AND NOT isnan(total_amount)
    AND fare_amount >= 0 AND NOT isnan(fare_amount)
)"""

_COLUMNS = """message_id, publish_time, producer, schema_version, vendor_id, pickup_at, dropoff_at,
  pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
  payment_type, congestion_surcharge"""

_LAG = "(epoch_us(publish_time) - epoch_us(dropoff_at)) / 1000000.0"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


INGESTED_MESSAGES_SQL = _with(_DISTINCT, _PARSED) + f"SELECT {_COLUMNS} FROM parsed ORDER BY message_id"

QUARANTINED_MESSAGES_SQL = _with(_DISTINCT) + f"""SELECT message_id, publish_time, {_REASON} AS reason, payload
FROM distinct_messages WHERE ({_REASON}) IS NOT NULL ORDER BY message_id"""

FIRST_SENDS_SQL = _with(_DISTINCT, _PARSED, _FIRST_SENDS) + f"SELECT {_COLUMNS} FROM first_sends ORDER BY message_id"

STREAMED_FACT_SQL = _with(_DISTINCT, _PARSED, _FIRST_SENDS, _VALID) + """SELECT
  strftime(pickup_at, '%Y%m%d%H%M%S') || '_' || CAST(CAST('0x' || substr(md5(
    CAST(vendor_id AS VARCHAR) || CAST(pickup_at AS VARCHAR) || '+00'
    || CAST(pu_location_id AS VARCHAR) || CAST(do_location_id AS VARCHAR)), 1, 16) AS UBIGINT) AS VARCHAR)
    AS trip_id,
  strftime(pickup_at, '%Y%m%d%H') AS pickup_datetime_id, strftime(dropoff_at, '%Y%m%d%H') AS dropoff_datetime_id,
  pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id, passenger_count, trip_distance,
  fare_amount, tip_amount, total_amount, CAST(pickup_at AS DATE) AS pickup_date,
  CAST((epoch_us(dropoff_at) - epoch_us(pickup_at)) // 60000000 AS BIGINT) AS trip_duration_minutes
FROM valid"""

STREAMED_DAILY_REVENUE_SQL = _with(_DISTINCT, _PARSED, _FIRST_SENDS, _VALID) + """SELECT
  CAST(pickup_at AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare FROM valid GROUP BY 1 ORDER BY 1"""

ZONE_WINDOW_COUNTS_SQL = _with(_DISTINCT, _PARSED, _FIRST_SENDS) + """, w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, pickup_at) AS window_start, pu_location_id, total_amount, publish_time
  FROM first_sends WHERE pickup_at IS NOT NULL AND pu_location_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, pu_location_id, count(*) AS trips,
  sum(total_amount) AS revenue
FROM w WHERE publish_time <= window_start + INTERVAL 75 MINUTE
GROUP BY 1, 2, 3 ORDER BY 1, 3"""

LATE_MESSAGE_REPORT_SQL = _with(_DISTINCT, _PARSED) + f"""SELECT CAST(publish_time AS DATE) AS publish_date,
  CASE WHEN {_LAG} < 0 THEN 'before_dropoff' WHEN {_LAG} < 60 THEN 'on_time'
    WHEN {_LAG} < 3600 THEN 'delayed' WHEN {_LAG} < 86400 THEN 'late' ELSE 'very_late' END AS lag_class,
  count(*) AS messages
FROM parsed WHERE dropoff_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

PUBLISH_LAG_STATS_SQL = _with(_DISTINCT, _PARSED) + f"""SELECT producer, CAST(publish_time AS DATE) AS publish_date,
  count(*) AS messages, quantile_disc({_LAG}, 0.5) AS p50_lag_seconds,
  quantile_disc({_LAG}, 0.95) AS p95_lag_seconds, max({_LAG}) AS max_lag_seconds
FROM parsed WHERE dropoff_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

FEED_OUTAGES_SQL = """WITH sent AS (
  SELECT DISTINCT attributes.producer AS producer, publish_time FROM trip_messages WHERE attributes.producer IS NOT NULL),
silences AS (
  SELECT producer, publish_time AS last_sent_at,
    lead(publish_time) OVER (PARTITION BY producer ORDER BY publish_time) AS resumed_at FROM sent),
lengths AS (
  SELECT *, hour(last_sent_at) AS h, epoch_us(coalesce(resumed_at, (SELECT max(publish_time) FROM trip_messages)))
    - epoch_us(last_sent_at) AS us FROM silences),
usual AS (SELECT producer, h, quantile_disc(us, 0.5) AS usual FROM lengths WHERE resumed_at IS NOT NULL GROUP BY 1, 2)
SELECT producer, last_sent_at, resumed_at, us / 1e6 AS silence_seconds, usual / 1e6 AS usual_seconds
FROM lengths JOIN usual USING (producer, h) WHERE us > 10 * usual"""

_GAP = "abs(epoch_us(file_at) - epoch_us(feed_at))"

FEED_FILE_MATCHES_SQL = _with(_DISTINCT, _PARSED, _FIRST_SENDS) + f""", feed AS (
  SELECT vendor_id AS v, pu_location_id AS p, do_location_id AS d, pickup_at AS feed_at, count(*) AS feed_trips
  FROM first_sends GROUP BY ALL),
file AS (
  SELECT VendorID AS v, PULocationID AS p, DOLocationID AS d, tpep_pickup_datetime AS file_at, count(*) AS file_rows
  FROM trip_records WHERE source_month = '2023-03' GROUP BY ALL),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY v, p, d, feed_at ORDER BY {_GAP}, file_at) AS of_feed,
    row_number() OVER (PARTITION BY v, p, d, file_at ORDER BY {_GAP}, feed_at) AS of_file
  FROM feed JOIN file USING (v, p, d) WHERE feed_at IS NOT NULL AND file_at IS NOT NULL),
matches AS (SELECT * FROM pairs WHERE of_feed = 1 AND of_file = 1)
SELECT 'both' AS found_in, v AS vendor_id, p AS pickup_location_id, d AS dropoff_location_id,
  feed_at AS feed_pickup_at, file_at AS file_pickup_at, (epoch_us(file_at) - epoch_us(feed_at)) / 1e6 AS gap_seconds,
  feed_trips, file_rows FROM matches
UNION ALL
SELECT 'feed', v, p, d, feed_at, NULL, NULL, feed_trips, 0 FROM feed ANTI JOIN matches USING (v, p, d, feed_at)
UNION ALL
SELECT 'file', v, p, d, NULL, file_at, NULL, 0, file_rows FROM file ANTI JOIN matches USING (v, p, d, file_at)"""
