-- Raw table after loading every landing file in name order.
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY file_name) AS seq, list_transform(columns, lambda c: upper(c)) AS cols
  FROM landing_files 
),
rows AS (
  SELECT f.seq, f.cols, t.source_file, t.file_row, CAST(t.VENDORID AS BIGINT) AS VENDORID, t.TPEP_PICKUP_DATETIME AS TPEP_PICKUP_DATETIME, t.TPEP_DROPOFF_DATETIME AS TPEP_DROPOFF_DATETIME, CAST(t.PASSENGER_COUNT AS BIGINT) AS PASSENGER_COUNT, CASE WHEN isnan(t.TRIP_DISTANCE) THEN NULL ELSE CAST(t.TRIP_DISTANCE AS DOUBLE) END AS TRIP_DISTANCE, CAST(t.RATECODEID AS BIGINT) AS RATECODEID, t.STORE_AND_FWD_FLAG AS STORE_AND_FWD_FLAG, CAST(t.PULOCATIONID AS BIGINT) AS PULOCATIONID, CAST(t.DOLOCATIONID AS BIGINT) AS DOLOCATIONID, CAST(t.PAYMENT_TYPE AS BIGINT) AS PAYMENT_TYPE, CASE WHEN isnan(t.FARE_AMOUNT) THEN NULL ELSE CAST(t.FARE_AMOUNT AS DOUBLE) END AS FARE_AMOUNT, CASE WHEN isnan(t.EXTRA) THEN NULL ELSE CAST(t.EXTRA AS DOUBLE) END AS EXTRA, CASE WHEN isnan(t.MTA_TAX) THEN NULL ELSE CAST(t.MTA_TAX AS DOUBLE) END AS MTA_TAX, CASE WHEN isnan(t.TIP_AMOUNT) THEN NULL ELSE CAST(t.TIP_AMOUNT AS DOUBLE) END AS TIP_AMOUNT, CASE WHEN isnan(t.TOLLS_AMOUNT) THEN NULL ELSE CAST(t.TOLLS_AMOUNT AS DOUBLE) END AS TOLLS_AMOUNT, CASE WHEN isnan(t.IMPROVEMENT_SURCHARGE) THEN NULL ELSE CAST(t.IMPROVEMENT_SURCHARGE AS DOUBLE) END AS IMPROVEMENT_SURCHARGE, CASE WHEN isnan(t.TOTAL_AMOUNT) THEN NULL ELSE CAST(t.TOTAL_AMOUNT AS DOUBLE) END AS TOTAL_AMOUNT, CASE WHEN isnan(t.CONGESTION_SURCHARGE) THEN NULL ELSE CAST(t.CONGESTION_SURCHARGE AS DOUBLE) END AS CONGESTION_SURCHARGE, CASE WHEN isnan(t.AIRPORT_FEE) THEN NULL ELSE CAST(t.AIRPORT_FEE AS DOUBLE) END AS AIRPORT_FEE, CASE WHEN isnan(t.CBD_CONGESTION_FEE) THEN NULL ELSE CAST(t.CBD_CONGESTION_FEE AS DOUBLE) END AS CBD_CONGESTION_FEE
  FROM trip_files t JOIN files f ON t.source_file = f.file_name
),
kept AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY source_file, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, VENDORID, PULOCATIONID, DOLOCATIONID, PASSENGER_COUNT, TOTAL_AMOUNT, TRIP_DISTANCE ORDER BY file_row) = 1
),
upd AS (
  SELECT TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, VENDORID, PULOCATIONID, DOLOCATIONID, PASSENGER_COUNT, TOTAL_AMOUNT, TRIP_DISTANCE,
    arg_max_null(RATECODEID, CASE WHEN list_contains(cols, 'RATECODEID') THEN seq END) AS v_RATECODEID, max(CASE WHEN list_contains(cols, 'RATECODEID') THEN seq END) AS s_RATECODEID,
    arg_max_null(STORE_AND_FWD_FLAG, CASE WHEN list_contains(cols, 'STORE_AND_FWD_FLAG') THEN seq END) AS v_STORE_AND_FWD_FLAG, max(CASE WHEN list_contains(cols, 'STORE_AND_FWD_FLAG') THEN seq END) AS s_STORE_AND_FWD_FLAG,
    arg_max_null(PAYMENT_TYPE, CASE WHEN list_contains(cols, 'PAYMENT_TYPE') THEN seq END) AS v_PAYMENT_TYPE, max(CASE WHEN list_contains(cols, 'PAYMENT_TYPE') THEN seq END) AS s_PAYMENT_TYPE,
    arg_max_null(FARE_AMOUNT, CASE WHEN list_contains(cols, 'FARE_AMOUNT') THEN seq END) AS v_FARE_AMOUNT, max(CASE WHEN list_contains(cols, 'FARE_AMOUNT') THEN seq END) AS s_FARE_AMOUNT,
    arg_max_null(EXTRA, CASE WHEN list_contains(cols, 'EXTRA') THEN seq END) AS v_EXTRA, max(CASE WHEN list_contains(cols, 'EXTRA') THEN seq END) AS s_EXTRA,
    arg_max_null(MTA_TAX, CASE WHEN list_contains(cols, 'MTA_TAX') THEN seq END) AS v_MTA_TAX, max(CASE WHEN list_contains(cols, 'MTA_TAX') THEN seq END) AS s_MTA_TAX,
    arg_max_null(TIP_AMOUNT, CASE WHEN list_contains(cols, 'TIP_AMOUNT') THEN seq END) AS v_TIP_AMOUNT, max(CASE WHEN list_contains(cols, 'TIP_AMOUNT') THEN seq END) AS s_TIP_AMOUNT,
    arg_max_null(TOLLS_AMOUNT, CASE WHEN list_contains(cols, 'TOLLS_AMOUNT') THEN seq END) AS v_TOLLS_AMOUNT, max(CASE WHEN list_contains(cols, 'TOLLS_AMOUNT') THEN seq END) AS s_TOLLS_AMOUNT,
    arg_max_null(IMPROVEMENT_SURCHARGE, CASE WHEN list_contains(cols, 'IMPROVEMENT_SURCHARGE') THEN seq END) AS v_IMPROVEMENT_SURCHARGE, max(CASE WHEN list_contains(cols, 'IMPROVEMENT_SURCHARGE') THEN seq END) AS s_IMPROVEMENT_SURCHARGE,
    arg_max_null(CONGESTION_SURCHARGE, CASE WHEN list_contains(cols, 'CONGESTION_SURCHARGE') THEN seq END) AS v_CONGESTION_SURCHARGE, max(CASE WHEN list_contains(cols, 'CONGESTION_SURCHARGE') THEN seq END) AS s_CONGESTION_SURCHARGE,
    arg_max_null(AIRPORT_FEE, CASE WHEN list_contains(cols, 'AIRPORT_FEE') THEN seq END) AS v_AIRPORT_FEE, max(CASE WHEN list_contains(cols, 'AIRPORT_FEE') THEN seq END) AS s_AIRPORT_FEE,
    arg_max_null(CBD_CONGESTION_FEE, CASE WHEN list_contains(cols, 'CBD_CONGESTION_FEE') THEN seq END) AS v_CBD_CONGESTION_FEE, max(CASE WHEN list_contains(cols, 'CBD_CONGESTION_FEE') THEN seq END) AS s_CBD_CONGESTION_FEE
  FROM kept WHERE NOT (TPEP_PICKUP_DATETIME IS NULL OR TPEP_DROPOFF_DATETIME IS NULL OR VENDORID IS NULL OR PULOCATIONID IS NULL OR DOLOCATIONID IS NULL OR PASSENGER_COUNT IS NULL OR TOTAL_AMOUNT IS NULL OR TRIP_DISTANCE IS NULL)
  GROUP BY TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, VENDORID, PULOCATIONID, DOLOCATIONID, PASSENGER_COUNT, TOTAL_AMOUNT, TRIP_DISTANCE
),
raw AS (SELECT VENDORID, make_timestamp(TPEP_PICKUP_DATETIME) AS TPEP_PICKUP_DATETIME, make_timestamp(TPEP_DROPOFF_DATETIME) AS TPEP_DROPOFF_DATETIME, PASSENGER_COUNT, TRIP_DISTANCE, RATECODEID, STORE_AND_FWD_FLAG, PULOCATIONID, DOLOCATIONID, PAYMENT_TYPE, FARE_AMOUNT, EXTRA, MTA_TAX, TIP_AMOUNT, TOLLS_AMOUNT, IMPROVEMENT_SURCHARGE, TOTAL_AMOUNT, CONGESTION_SURCHARGE, AIRPORT_FEE, CAST(NULL AS DOUBLE) AS CBD_CONGESTION_FEE, INGESTION_TS FROM raw_trips),
t_keyed AS (SELECT * FROM raw WHERE NOT (TPEP_PICKUP_DATETIME IS NULL OR TPEP_DROPOFF_DATETIME IS NULL OR VENDORID IS NULL OR PULOCATIONID IS NULL OR DOLOCATIONID IS NULL OR PASSENGER_COUNT IS NULL OR TOTAL_AMOUNT IS NULL OR TRIP_DISTANCE IS NULL)),
merged AS (
  SELECT t.VENDORID, t.TPEP_PICKUP_DATETIME, t.TPEP_DROPOFF_DATETIME, t.PASSENGER_COUNT, t.TRIP_DISTANCE, CASE WHEN u.s_RATECODEID IS NOT NULL THEN u.v_RATECODEID ELSE t.RATECODEID END AS RATECODEID, CASE WHEN u.s_STORE_AND_FWD_FLAG IS NOT NULL THEN u.v_STORE_AND_FWD_FLAG ELSE t.STORE_AND_FWD_FLAG END AS STORE_AND_FWD_FLAG, t.PULOCATIONID, t.DOLOCATIONID, CASE WHEN u.s_PAYMENT_TYPE IS NOT NULL THEN u.v_PAYMENT_TYPE ELSE t.PAYMENT_TYPE END AS PAYMENT_TYPE, CASE WHEN u.s_FARE_AMOUNT IS NOT NULL THEN u.v_FARE_AMOUNT ELSE t.FARE_AMOUNT END AS FARE_AMOUNT, CASE WHEN u.s_EXTRA IS NOT NULL THEN u.v_EXTRA ELSE t.EXTRA END AS EXTRA, CASE WHEN u.s_MTA_TAX IS NOT NULL THEN u.v_MTA_TAX ELSE t.MTA_TAX END AS MTA_TAX, CASE WHEN u.s_TIP_AMOUNT IS NOT NULL THEN u.v_TIP_AMOUNT ELSE t.TIP_AMOUNT END AS TIP_AMOUNT, CASE WHEN u.s_TOLLS_AMOUNT IS NOT NULL THEN u.v_TOLLS_AMOUNT ELSE t.TOLLS_AMOUNT END AS TOLLS_AMOUNT, CASE WHEN u.s_IMPROVEMENT_SURCHARGE IS NOT NULL THEN u.v_IMPROVEMENT_SURCHARGE ELSE t.IMPROVEMENT_SURCHARGE END AS IMPROVEMENT_SURCHARGE, t.TOTAL_AMOUNT, CASE WHEN u.s_CONGESTION_SURCHARGE IS NOT NULL THEN u.v_CONGESTION_SURCHARGE ELSE t.CONGESTION_SURCHARGE END AS CONGESTION_SURCHARGE, CASE WHEN u.s_AIRPORT_FEE IS NOT NULL THEN u.v_AIRPORT_FEE ELSE t.AIRPORT_FEE END AS AIRPORT_FEE, CASE WHEN u.s_CBD_CONGESTION_FEE IS NOT NULL THEN u.v_CBD_CONGESTION_FEE ELSE t.CBD_CONGESTION_FEE END AS CBD_CONGESTION_FEE, t.INGESTION_TS FROM t_keyed t LEFT JOIN upd u ON t.TPEP_PICKUP_DATETIME = u.TPEP_PICKUP_DATETIME AND t.TPEP_DROPOFF_DATETIME = u.TPEP_DROPOFF_DATETIME AND t.VENDORID = u.VENDORID AND t.PULOCATIONID = u.PULOCATIONID AND t.DOLOCATIONID = u.DOLOCATIONID AND t.PASSENGER_COUNT = u.PASSENGER_COUNT AND t.TOTAL_AMOUNT = u.TOTAL_AMOUNT AND t.TRIP_DISTANCE = u.TRIP_DISTANCE
),
inserted AS (
  SELECT u.VENDORID, u.TPEP_PICKUP_DATETIME, u.TPEP_DROPOFF_DATETIME, u.PASSENGER_COUNT, u.TRIP_DISTANCE, CASE WHEN u.s_RATECODEID IS NOT NULL THEN u.v_RATECODEID END AS RATECODEID, CASE WHEN u.s_STORE_AND_FWD_FLAG IS NOT NULL THEN u.v_STORE_AND_FWD_FLAG END AS STORE_AND_FWD_FLAG, u.PULOCATIONID, u.DOLOCATIONID, CASE WHEN u.s_PAYMENT_TYPE IS NOT NULL THEN u.v_PAYMENT_TYPE END AS PAYMENT_TYPE, CASE WHEN u.s_FARE_AMOUNT IS NOT NULL THEN u.v_FARE_AMOUNT END AS FARE_AMOUNT, CASE WHEN u.s_EXTRA IS NOT NULL THEN u.v_EXTRA END AS EXTRA, CASE WHEN u.s_MTA_TAX IS NOT NULL THEN u.v_MTA_TAX END AS MTA_TAX, CASE WHEN u.s_TIP_AMOUNT IS NOT NULL THEN u.v_TIP_AMOUNT END AS TIP_AMOUNT, CASE WHEN u.s_TOLLS_AMOUNT IS NOT NULL THEN u.v_TOLLS_AMOUNT END AS TOLLS_AMOUNT, CASE WHEN u.s_IMPROVEMENT_SURCHARGE IS NOT NULL THEN u.v_IMPROVEMENT_SURCHARGE END AS IMPROVEMENT_SURCHARGE, u.TOTAL_AMOUNT, CASE WHEN u.s_CONGESTION_SURCHARGE IS NOT NULL THEN u.v_CONGESTION_SURCHARGE END AS CONGESTION_SURCHARGE, CASE WHEN u.s_AIRPORT_FEE IS NOT NULL THEN u.v_AIRPORT_FEE END AS AIRPORT_FEE, CASE WHEN u.s_CBD_CONGESTION_FEE IS NOT NULL THEN u.v_CBD_CONGESTION_FEE END AS CBD_CONGESTION_FEE, TIMESTAMP '2026-06-01 00:00:00' AS INGESTION_TS FROM upd u
  WHERE NOT EXISTS (SELECT 1 FROM t_keyed t WHERE t.TPEP_PICKUP_DATETIME = u.TPEP_PICKUP_DATETIME AND t.TPEP_DROPOFF_DATETIME = u.TPEP_DROPOFF_DATETIME AND t.VENDORID = u.VENDORID AND t.PULOCATIONID = u.PULOCATIONID AND t.DOLOCATIONID = u.DOLOCATIONID AND t.PASSENGER_COUNT = u.PASSENGER_COUNT AND t.TOTAL_AMOUNT = u.TOTAL_AMOUNT AND t.TRIP_DISTANCE = u.TRIP_DISTANCE)
),
t_loose AS (SELECT * FROM raw WHERE TPEP_PICKUP_DATETIME IS NULL OR TPEP_DROPOFF_DATETIME IS NULL OR VENDORID IS NULL OR PULOCATIONID IS NULL OR DOLOCATIONID IS NULL OR PASSENGER_COUNT IS NULL OR TOTAL_AMOUNT IS NULL OR TRIP_DISTANCE IS NULL),
loose_ins AS (SELECT VENDORID, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, PASSENGER_COUNT, TRIP_DISTANCE, CASE WHEN list_contains(cols, 'RATECODEID') THEN RATECODEID END AS RATECODEID, CASE WHEN list_contains(cols, 'STORE_AND_FWD_FLAG') THEN STORE_AND_FWD_FLAG END AS STORE_AND_FWD_FLAG, PULOCATIONID, DOLOCATIONID, CASE WHEN list_contains(cols, 'PAYMENT_TYPE') THEN PAYMENT_TYPE END AS PAYMENT_TYPE, CASE WHEN list_contains(cols, 'FARE_AMOUNT') THEN FARE_AMOUNT END AS FARE_AMOUNT, CASE WHEN list_contains(cols, 'EXTRA') THEN EXTRA END AS EXTRA, CASE WHEN list_contains(cols, 'MTA_TAX') THEN MTA_TAX END AS MTA_TAX, CASE WHEN list_contains(cols, 'TIP_AMOUNT') THEN TIP_AMOUNT END AS TIP_AMOUNT, CASE WHEN list_contains(cols, 'TOLLS_AMOUNT') THEN TOLLS_AMOUNT END AS TOLLS_AMOUNT, CASE WHEN list_contains(cols, 'IMPROVEMENT_SURCHARGE') THEN IMPROVEMENT_SURCHARGE END AS IMPROVEMENT_SURCHARGE, TOTAL_AMOUNT, CASE WHEN list_contains(cols, 'CONGESTION_SURCHARGE') THEN CONGESTION_SURCHARGE END AS CONGESTION_SURCHARGE, CASE WHEN list_contains(cols, 'AIRPORT_FEE') THEN AIRPORT_FEE END AS AIRPORT_FEE, CASE WHEN list_contains(cols, 'CBD_CONGESTION_FEE') THEN CBD_CONGESTION_FEE END AS CBD_CONGESTION_FEE, TIMESTAMP '2026-06-01 00:00:00' AS INGESTION_TS FROM kept WHERE TPEP_PICKUP_DATETIME IS NULL OR TPEP_DROPOFF_DATETIME IS NULL OR VENDORID IS NULL OR PULOCATIONID IS NULL OR DOLOCATIONID IS NULL OR PASSENGER_COUNT IS NULL OR TOTAL_AMOUNT IS NULL OR TRIP_DISTANCE IS NULL),
loaded AS (SELECT * FROM merged UNION ALL SELECT * FROM inserted UNION ALL SELECT * FROM t_loose UNION ALL SELECT * FROM loose_ins)
SELECT * FROM loaded;
