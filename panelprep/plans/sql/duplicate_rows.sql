-- Rows minus distinct rows, nulls equal.
SELECT 'store_days' AS table_name, CAST((SELECT count(*) FROM store_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_days)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'horizon_days' AS table_name, CAST((SELECT count(*) FROM horizon_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM horizon_days)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'store_meta' AS table_name, CAST((SELECT count(*) FROM store_meta) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_meta)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'feed_lines' AS table_name, CAST((SELECT count(*) FROM feed_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_lines)) AS BIGINT) AS duplicate_rows
