-- First row of each business key per file.
SELECT source_file, min(file_row) AS file_row FROM trip_files GROUP BY source_file, tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID, DOLocationID, passenger_count, total_amount, trip_distance;
