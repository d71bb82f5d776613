-- First, last and distinct dates of history and horizon.
SELECT 'store_days' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates FROM store_days
UNION ALL
SELECT 'horizon_days' AS table_name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates FROM horizon_days
