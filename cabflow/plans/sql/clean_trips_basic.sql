-- Documented staging.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
)
SELECT VENDORID, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) AS TRIP_DURATION_MIN, TRIP_DISTANCE, TOTAL_AMOUNT, TIP_AMOUNT, FARE_AMOUNT, round(CAST((TIP_AMOUNT / NULLIF(FARE_AMOUNT, 0) * 100) AS DECIMAL(28,8)), 2)::DOUBLE AS TIP_PCT, PULOCATIONID, DOLOCATIONID, PASSENGER_COUNT, PAYMENT_TYPE, RATECODEID, MTA_TAX, EXTRA, TOLLS_AMOUNT, IMPROVEMENT_SURCHARGE, CONGESTION_SURCHARGE, AIRPORT_FEE, CAST(TPEP_PICKUP_DATETIME AS DATE) AS TRIP_DATE, CAST(hour(TPEP_PICKUP_DATETIME) AS INTEGER) AS PICKUP_HOUR, CAST(month(TPEP_PICKUP_DATETIME) AS INTEGER) AS PICKUP_MONTH FROM raw WHERE TOTAL_AMOUNT >= 0 AND TRIP_DISTANCE BETWEEN 0.1 AND 100 AND TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME AND PULOCATIONID IS NOT NULL AND DOLOCATIONID IS NOT NULL;
