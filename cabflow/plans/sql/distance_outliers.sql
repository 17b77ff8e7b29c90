-- Raw trips beyond the 99th percentile of distance.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME,
                    make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME)
  FROM raw_trips
),
q AS (SELECT quantile_cont(TRIP_DISTANCE, 0.99) AS threshold FROM raw)
SELECT raw.*, q.threshold FROM raw, q WHERE raw.TRIP_DISTANCE > q.threshold;
