-- Draft staging.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
)
SELECT VENDORID AS vendorid, TPEP_PICKUP_DATETIME AS tpep_pickup_datetime, TPEP_DROPOFF_DATETIME AS tpep_dropoff_datetime, PULOCATIONID AS pulocationid, DOLOCATIONID AS dolocationid, PASSENGER_COUNT AS passenger_count, TRIP_DISTANCE AS trip_distance, FARE_AMOUNT AS fare_amount, EXTRA AS extra, MTA_TAX AS mta_tax, TIP_AMOUNT AS tip_amount, TOLLS_AMOUNT AS tolls_amount, IMPROVEMENT_SURCHARGE AS improvement_surcharge, TOTAL_AMOUNT AS total_amount, CONGESTION_SURCHARGE AS congestion_surcharge, AIRPORT_FEE AS airport_fee, date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) AS trip_duration_min, CASE WHEN date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) > 0 THEN round(CAST((TRIP_DISTANCE / date_diff('minute', TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME) * 60) AS DECIMAL(28,8)), 2)::DOUBLE END AS avg_speed_mph, CASE WHEN TOTAL_AMOUNT > 0 THEN round(CAST((TIP_AMOUNT / TOTAL_AMOUNT * 100) AS DECIMAL(28,8)), 2)::DOUBLE END AS tip_percent, date_trunc('hour', TPEP_PICKUP_DATETIME) AS pickup_hour, date_trunc('day', TPEP_PICKUP_DATETIME) AS pickup_day, date_trunc('month', TPEP_PICKUP_DATETIME) AS pickup_month FROM raw WHERE TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME AND TRIP_DISTANCE BETWEEN 0.1 AND 100 AND FARE_AMOUNT >= 0 AND TOTAL_AMOUNT >= 0 AND PULOCATIONID IS NOT NULL AND DOLOCATIONID IS NOT NULL AND PASSENGER_COUNT BETWEEN 1 AND 6;
