-- Implausible tip percentages.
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
)
SELECT * FROM stg WHERE tip_pct IS NOT NULL AND (tip_pct < 0 OR tip_pct > 100);
