-- Rows outside each file's month.
SELECT l.file_name, l.year_month, count(t.source_file) AS total_rows,
  count(*) FILTER (WHERE strftime(t.tpep_pickup_datetime, '%Y-%m') < l.year_month) AS earlier_rows,
  count(*) FILTER (WHERE strftime(t.tpep_pickup_datetime, '%Y-%m') > l.year_month) AS later_rows,
  count(*) FILTER (WHERE t.source_file IS NOT NULL AND t.tpep_pickup_datetime IS NULL) AS null_pickup_rows
FROM landing_files l LEFT JOIN trip_files t ON t.source_file = l.file_name GROUP BY 1, 2;
