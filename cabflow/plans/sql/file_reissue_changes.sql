-- Trips unchanged, changed, removed and added by each second delivery.
WITH rows AS (
  SELECT t.source_file, t.file_row, CAST(t.VENDORID AS BIGINT) AS VENDORID, t.TPEP_PICKUP_DATETIME AS TPEP_PICKUP_DATETIME, t.TPEP_DROPOFF_DATETIME AS TPEP_DROPOFF_DATETIME, CAST(t.PASSENGER_COUNT AS BIGINT) AS PASSENGER_COUNT, CASE WHEN isnan(t.TRIP_DISTANCE) THEN NULL ELSE CAST(t.TRIP_DISTANCE AS DOUBLE) END AS TRIP_DISTANCE, CAST(t.RATECODEID AS BIGINT) AS RATECODEID, t.STORE_AND_FWD_FLAG AS STORE_AND_FWD_FLAG, CAST(t.PULOCATIONID AS BIGINT) AS PULOCATIONID, CAST(t.DOLOCATIONID AS BIGINT) AS DOLOCATIONID, CAST(t.PAYMENT_TYPE AS BIGINT) AS PAYMENT_TYPE, CASE WHEN isnan(t.FARE_AMOUNT) THEN NULL ELSE CAST(t.FARE_AMOUNT AS DOUBLE) END AS FARE_AMOUNT, CASE WHEN isnan(t.EXTRA) THEN NULL ELSE CAST(t.EXTRA AS DOUBLE) END AS EXTRA, CASE WHEN isnan(t.MTA_TAX) THEN NULL ELSE CAST(t.MTA_TAX AS DOUBLE) END AS MTA_TAX, CASE WHEN isnan(t.TIP_AMOUNT) THEN NULL ELSE CAST(t.TIP_AMOUNT AS DOUBLE) END AS TIP_AMOUNT, CASE WHEN isnan(t.TOLLS_AMOUNT) THEN NULL ELSE CAST(t.TOLLS_AMOUNT AS DOUBLE) END AS TOLLS_AMOUNT, CASE WHEN isnan(t.IMPROVEMENT_SURCHARGE) THEN NULL ELSE CAST(t.IMPROVEMENT_SURCHARGE AS DOUBLE) END AS IMPROVEMENT_SURCHARGE, CASE WHEN isnan(t.TOTAL_AMOUNT) THEN NULL ELSE CAST(t.TOTAL_AMOUNT AS DOUBLE) END AS TOTAL_AMOUNT, CASE WHEN isnan(t.CONGESTION_SURCHARGE) THEN NULL ELSE CAST(t.CONGESTION_SURCHARGE AS DOUBLE) END AS CONGESTION_SURCHARGE, CASE WHEN isnan(t.AIRPORT_FEE) THEN NULL ELSE CAST(t.AIRPORT_FEE AS DOUBLE) END AS AIRPORT_FEE, CASE WHEN isnan(t.CBD_CONGESTION_FEE) THEN NULL ELSE CAST(t.CBD_CONGESTION_FEE AS DOUBLE) END AS CBD_CONGESTION_FEE FROM trip_files t
),
kept AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY source_file, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, VENDORID, PULOCATIONID, DOLOCATIONID, PASSENGER_COUNT, TOTAL_AMOUNT, TRIP_DISTANCE ORDER BY file_row) = 1
),
pairs AS (
  SELECT file_name AS v2, replace(file_name, '_v2', '_v1') AS v1, year_month FROM landing_files WHERE version = 2
),
o AS (SELECT p.v2, k.* FROM kept k JOIN pairs p ON k.source_file = p.v1),
n AS (SELECT p.v2, k.* FROM kept k JOIN pairs p ON k.source_file = p.v2),
j AS (
  SELECT coalesce(o.v2, n.v2) AS v2, o.v2 IS NOT NULL AS has_o, n.v2 IS NOT NULL AS has_n,
    o.RATECODEID IS NOT DISTINCT FROM n.RATECODEID AND o.STORE_AND_FWD_FLAG IS NOT DISTINCT FROM n.STORE_AND_FWD_FLAG AND o.PAYMENT_TYPE IS NOT DISTINCT FROM n.PAYMENT_TYPE AND o.FARE_AMOUNT IS NOT DISTINCT FROM n.FARE_AMOUNT AND o.EXTRA IS NOT DISTINCT FROM n.EXTRA AND o.MTA_TAX IS NOT DISTINCT FROM n.MTA_TAX AND o.TIP_AMOUNT IS NOT DISTINCT FROM n.TIP_AMOUNT AND o.TOLLS_AMOUNT IS NOT DISTINCT FROM n.TOLLS_AMOUNT AND o.IMPROVEMENT_SURCHARGE IS NOT DISTINCT FROM n.IMPROVEMENT_SURCHARGE AND o.CONGESTION_SURCHARGE IS NOT DISTINCT FROM n.CONGESTION_SURCHARGE AND o.AIRPORT_FEE IS NOT DISTINCT FROM n.AIRPORT_FEE AND o.CBD_CONGESTION_FEE IS NOT DISTINCT FROM n.CBD_CONGESTION_FEE AS same
  FROM o FULL OUTER JOIN n ON o.v2 = n.v2 AND o.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM n.TPEP_PICKUP_DATETIME AND o.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM n.TPEP_DROPOFF_DATETIME AND o.VENDORID IS NOT DISTINCT FROM n.VENDORID AND o.PULOCATIONID IS NOT DISTINCT FROM n.PULOCATIONID AND o.DOLOCATIONID IS NOT DISTINCT FROM n.DOLOCATIONID AND o.PASSENGER_COUNT IS NOT DISTINCT FROM n.PASSENGER_COUNT AND o.TOTAL_AMOUNT IS NOT DISTINCT FROM n.TOTAL_AMOUNT AND o.TRIP_DISTANCE IS NOT DISTINCT FROM n.TRIP_DISTANCE
),
c AS (
  SELECT v2, count(*) FILTER (WHERE has_o AND has_n AND same) AS unchanged_rows,
    count(*) FILTER (WHERE has_o AND has_n AND NOT same) AS changed_rows,
    count(*) FILTER (WHERE has_o AND NOT has_n) AS removed_rows,
    count(*) FILTER (WHERE has_n AND NOT has_o) AS added_rows
  FROM j GROUP BY v2
)
SELECT p.v2 AS file_name, p.year_month, coalesce(c.unchanged_rows, 0) AS unchanged_rows,
  coalesce(c.changed_rows, 0) AS changed_rows, coalesce(c.removed_rows, 0) AS removed_rows,
  coalesce(c.added_rows, 0) AS added_rows
FROM pairs p LEFT JOIN c ON c.v2 = p.v2;
