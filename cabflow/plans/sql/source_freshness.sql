-- Age of the newest load on 2024-10-01.
WITH n AS (SELECT max(INGESTION_TS) AS newest_load FROM raw_trips)
SELECT newest_load, date_diff('microsecond', newest_load, TIMESTAMP '2024-10-01 00:00:00') / 86400e6 AS age_days, CASE WHEN newest_load IS NULL THEN 'error' WHEN date_diff('microsecond', newest_load, TIMESTAMP '2024-10-01 00:00:00') / 86400e6 <= 35 THEN 'pass' WHEN date_diff('microsecond', newest_load, TIMESTAMP '2024-10-01 00:00:00') / 86400e6 <= 60 THEN 'warn' ELSE 'error' END AS status FROM n;
