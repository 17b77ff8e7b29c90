-- Defect shares of the raw table.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
),
c AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE VENDORID IS NULL OR TPEP_PICKUP_DATETIME IS NULL OR TPEP_DROPOFF_DATETIME IS NULL OR PASSENGER_COUNT IS NULL OR TRIP_DISTANCE IS NULL OR RATECODEID IS NULL OR STORE_AND_FWD_FLAG IS NULL OR PULOCATIONID IS NULL OR DOLOCATIONID IS NULL OR PAYMENT_TYPE IS NULL OR FARE_AMOUNT IS NULL OR EXTRA IS NULL OR MTA_TAX IS NULL OR TIP_AMOUNT IS NULL OR TOLLS_AMOUNT IS NULL OR IMPROVEMENT_SURCHARGE IS NULL OR TOTAL_AMOUNT IS NULL OR CONGESTION_SURCHARGE IS NULL OR AIRPORT_FEE IS NULL) AS missing_rows,
  count(*) FILTER (WHERE FARE_AMOUNT < 0 OR TOTAL_AMOUNT < 0) AS negative_amount_rows,
  count(*) FILTER (WHERE TRIP_DISTANCE = 0) AS zero_distance_rows,
  count(*) FILTER (WHERE TRIP_DISTANCE > 1000) AS over_1000_mile_rows FROM raw)
SELECT total_rows, missing_rows, missing_rows / NULLIF(total_rows, 0) AS missing_share, negative_amount_rows, negative_amount_rows / NULLIF(total_rows, 0) AS negative_amount_share, zero_distance_rows, zero_distance_rows / NULLIF(total_rows, 0) AS zero_distance_share, over_1000_mile_rows, over_1000_mile_rows / NULLIF(total_rows, 0) AS over_1000_mile_share FROM c;
