-- Landing rows with raw names and types.
SELECT source_file AS SOURCE_FILE, file_row AS FILE_ROW, CAST(VendorID AS BIGINT) AS VENDORID,
  tpep_pickup_datetime AS TPEP_PICKUP_DATETIME, tpep_dropoff_datetime AS TPEP_DROPOFF_DATETIME,
  passenger_count AS PASSENGER_COUNT, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS TRIP_DISTANCE,
  RatecodeID AS RATECODEID, store_and_fwd_flag AS STORE_AND_FWD_FLAG, CAST(PULocationID AS BIGINT) AS PULOCATIONID,
  CAST(DOLocationID AS BIGINT) AS DOLOCATIONID, payment_type AS PAYMENT_TYPE,
  CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS FARE_AMOUNT,
  CASE WHEN isnan(extra) THEN NULL ELSE extra END AS EXTRA, CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS MTA_TAX,
  CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS TIP_AMOUNT,
  CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS TOLLS_AMOUNT,
  CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS IMPROVEMENT_SURCHARGE,
  CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS TOTAL_AMOUNT,
  CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS CONGESTION_SURCHARGE,
  CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS AIRPORT_FEE,
  CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END AS CBD_CONGESTION_FEE
FROM trip_files;
