-- Expected months with no arrived file by 2025-06-15.
WITH e AS (SELECT strftime(d, '%Y-%m') AS year_month FROM range(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d))
SELECT year_month FROM e WHERE year_month NOT IN (SELECT year_month FROM landing_files WHERE arrived_at <= TIMESTAMP '2025-06-15 00:00:00');
