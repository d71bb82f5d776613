-- Rows minus distinct key values, nulls equal.
SELECT 'store_days' AS table_name, 'store_id,date' AS key_columns, CAST((SELECT count(*) FROM store_days) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM store_days)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'horizon_days' AS table_name, 'store_id,date' AS key_columns, CAST((SELECT count(*) FROM horizon_days) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM horizon_days)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'store_meta' AS table_name, 'store_id' AS key_columns, CAST((SELECT count(*) FROM store_meta) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM store_meta)) AS BIGINT) AS duplicate_keys
