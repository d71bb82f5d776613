-- Distinct non-null store ids per table, exact text.
SELECT 'store_days' AS table_name, count(DISTINCT store_id) AS n_stores FROM store_days
UNION ALL
SELECT 'horizon_days' AS table_name, count(DISTINCT store_id) AS n_stores FROM horizon_days
UNION ALL
SELECT 'store_meta' AS table_name, count(DISTINCT store_id) AS n_stores FROM store_meta
