-- Span of the raw table.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
)
SELECT min(TPEP_PICKUP_DATETIME) AS first_pickup, max(TPEP_PICKUP_DATETIME) AS last_pickup, count(DISTINCT strftime(TPEP_PICKUP_DATETIME, '%Y-%m')) AS month_count FROM raw;
