-- Not-null checks.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
),
stg AS (
  SELECT CAST(VENDORID AS INTEGER) AS vendor_id,
         TPEP_PICKUP_DATETIME AS pickup_datetime,
         TPEP_DROPOFF_DATETIME AS dropoff_datetime,
         date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) AS trip_duration_min,
         TRIP_DISTANCE AS trip_distance, TOTAL_AMOUNT AS total_amount,
         TIP_AMOUNT AS tip_amount, FARE_AMOUNT AS fare_amount,
         round(CAST((TIP_AMOUNT / NULLIF(FARE_AMOUNT, 0) * 100) AS DECIMAL(28,8)), 2)::DOUBLE AS tip_pct,
         CAST(PULOCATIONID AS INTEGER) AS pu_location_id,
         CAST(DOLOCATIONID AS INTEGER) AS do_location_id,
         CAST(PASSENGER_COUNT AS INTEGER) AS passenger_count,
         CAST(PAYMENT_TYPE AS VARCHAR) AS payment_type,
         CAST(RATECODEID AS INTEGER) AS ratecode_id,
         MTA_TAX AS mta_tax, EXTRA AS extra, TOLLS_AMOUNT AS tolls_amount,
         IMPROVEMENT_SURCHARGE AS improvement_surcharge,
         CONGESTION_SURCHARGE AS congestion_surcharge, AIRPORT_FEE AS airport_fee,
         CAST(TPEP_PICKUP_DATETIME AS DATE) AS trip_date,
         CAST(hour(TPEP_PICKUP_DATETIME) AS INTEGER) AS pickup_hour,
         CAST(month(TPEP_PICKUP_DATETIME) AS INTEGER) AS pickup_month,
         TIMESTAMP '2026-06-01 00:00:00' AS ingestion_ts
  FROM raw
  WHERE TOTAL_AMOUNT >= 0
    AND TRIP_DISTANCE BETWEEN 0.1 AND 100
    AND TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME
    AND date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) BETWEEN 1 AND 1440
    AND CAST(TPEP_PICKUP_DATETIME AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-11-30'
    AND PULOCATIONID IS NOT NULL AND DOLOCATIONID IS NOT NULL
    AND PASSENGER_COUNT BETWEEN 1 AND 6
),
fact AS (
  SELECT trip_date AS date_fk, pu_location_id AS pu_location_fk, do_location_id AS do_location_fk,
         CAST(payment_type AS INTEGER) AS payment_type_fk, ratecode_id AS ratecode_fk,
         vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
         trip_duration_min, fare_amount, tip_amount, tip_pct, total_amount, mta_tax, extra,
         tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
  FROM stg
),
dim_location AS (
  SELECT DISTINCT z AS location_id, 'Zone ' || CAST(z AS VARCHAR) AS zone_name, CASE WHEN z BETWEEN 1 AND 69 THEN 'Manhattan' WHEN z BETWEEN 70 AND 133 THEN 'Brooklyn'
              WHEN z BETWEEN 134 AND 199 THEN 'Queens' WHEN z BETWEEN 200 AND 235 THEN 'Bronx'
              WHEN z BETWEEN 236 AND 263 THEN 'Staten Island' ELSE 'Unknown' END AS borough
  FROM (SELECT pu_location_id AS z FROM stg UNION SELECT do_location_id FROM stg)
),
dim_date AS (
  SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
         CAST(day(date_id) AS INTEGER) AS day, CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
         strftime(date_id, '%a') AS day_name, strftime(date_id, '%b') AS month_name,
         CAST(weekofyear(date_id) AS INTEGER) AS week_of_year, CAST(quarter(date_id) AS INTEGER) AS quarter,
         dayofweek(date_id) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT trip_date AS date_id FROM stg)
),
payments AS (SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown')) t(payment_type_id, payment_type_label)),
rates AS (SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')) t(ratecode_id, rate_description)),
daily AS (SELECT trip_date, round(CAST((sum(total_amount)) AS DECIMAL(28,8)), 2)::DOUBLE AS total_revenue FROM stg GROUP BY trip_date),
zones AS (SELECT pu_location_id AS pickup_zone FROM stg GROUP BY 1),
hourly AS (SELECT pickup_hour, trip_date, round(CAST((avg(trip_distance)) AS DECIMAL(28,8)), 2)::DOUBLE AS avg_distance FROM stg GROUP BY 1, 2),
r AS (
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('trip_distance' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE trip_distance IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('passenger_count' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE passenger_count IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('total_amount' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE total_amount IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('pu_location_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE pu_location_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('do_location_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE do_location_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('trip_date' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE trip_date IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('pickup_datetime' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE pickup_datetime IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('dropoff_datetime' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE dropoff_datetime IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('trip_duration_min' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE trip_duration_min IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'clean_trips' AS table_name, 'not_null' AS check_name, CAST('pickup_hour' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM stg WHERE pickup_hour IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'daily_summary' AS table_name, 'not_null' AS check_name, CAST('trip_date' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM daily WHERE trip_date IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'zone_analysis' AS table_name, 'not_null' AS check_name, CAST('pickup_zone' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM zones WHERE pickup_zone IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'hourly_patterns' AS table_name, 'not_null' AS check_name, CAST('trip_date' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM hourly WHERE trip_date IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'hourly_patterns' AS table_name, 'not_null' AS check_name, CAST('pickup_hour' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM hourly WHERE pickup_hour IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, CAST('date_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_date WHERE date_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, CAST('year' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_date WHERE year IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, CAST('month' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_date WHERE month IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, CAST('is_weekend' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_date WHERE is_weekend IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_location' AS table_name, 'not_null' AS check_name, CAST('location_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_location WHERE location_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_location' AS table_name, 'not_null' AS check_name, CAST('borough' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_location WHERE borough IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_payment_type' AS table_name, 'not_null' AS check_name, CAST('payment_type_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM payments WHERE payment_type_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_payment_type' AS table_name, 'not_null' AS check_name, CAST('payment_type_label' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM payments WHERE payment_type_label IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_rate_code' AS table_name, 'not_null' AS check_name, CAST('ratecode_id' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM rates WHERE ratecode_id IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'dim_rate_code' AS table_name, 'not_null' AS check_name, CAST('rate_description' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM rates WHERE rate_description IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('date_fk' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE date_fk IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('pu_location_fk' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE pu_location_fk IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('do_location_fk' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE do_location_fk IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('payment_type_fk' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE payment_type_fk IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('ratecode_fk' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE ratecode_fk IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('total_amount' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE total_amount IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
UNION ALL
SELECT 'fact_trips' AS table_name, 'not_null' AS check_name, CAST('trip_distance' AS VARCHAR) AS column_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE trip_distance IS NULL) AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS observed
)
SELECT table_name, check_name, column_name, severity, failures, observed, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM r;
